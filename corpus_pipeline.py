"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; its
result is written as Parquet and read again as the next stage's ``docs``.  All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglayers.llm import jobs, mixing, quality, similar_text
from loglayers.session import new_run_dir
from loglayers.sources.tables import load_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality draw rejects."""
    return quality.keep_good(docs, load_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return similar_text.one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of scarce sources until the token shares meet their targets."""
    return mixing.draw_mix(docs, jobs.mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokens into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the stored documents and return the placed pieces."""
    docs, folder = load_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
