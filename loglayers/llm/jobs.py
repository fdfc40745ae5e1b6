"""Ready-to-run corpus jobs over a folder of stored tables.

Each job takes a session and the folder holding ``documents``, ``labels``,
``embeddings`` and ``pages`` as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglayers.llm import (
    inner_products,
    merkle,
    mixing,
    near_vectors,
    packing,
    quality,
    repeated_lines,
    sharding,
    similar_text,
    token_matrix,
    tokens,
    url_rules,
    warc,
    whitening,
)
from loglayers.session import new_run_dir
from loglayers.sources.tables import load_table

#: Tokens in a training sequence.
SEQUENCE_TOKENS = 2048
#: A mix gives each source and language its share of all text, raised to this power: small ones gain some weight.
MIX_POWER = 0.8
#: Wanted shares of the languages in a mix by language.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}

#: Hosts and paths whose pages are taken or left; the longest fitting rule decides.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place every document's tokens into training sequences; one row per piece, with a checksum of its ids."""
    pieces = tokens.token_pieces(docs, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few training sequences as possible."""
    return pack_documents(load_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near copies: how many there are, and the first document of its class."""
    return similar_text.similar_documents(load_table(spark, tables_dir, "documents"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to documents labelled good, and whether the draw keeps it."""
    return quality.select_by_quality(
        load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often each document is drawn for both the sources and the languages of the texts to meet their target shares."""
    languages, sources = (mixing.tempered_shares(docs, column, MIX_POWER) for column in ("lang", "source"))
    return mixing.mix_documents(docs, docs, languages, sources)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents' draws for a mix by source."""
    return mix_sources(load_table(spark, tables_dir, "documents"))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is drawn for the languages to meet their target shares of tokens."""
    docs = load_table(spark, tables_dir, "documents")
    return mixing.mix_documents(docs, docs, LANGUAGE_TARGETS)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's near duplicates under the same label, and whether it stands for its component."""
    return near_vectors.near_vectors(load_table(spark, tables_dir, "embeddings"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in forty shards, and its shard once there is one more."""
    return sharding.shard_documents(load_table(spark, tables_dir, "documents"), sharding.even_tree(2, 4, 5))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest inner products for every twentieth embedding, on components in steps of 1/64."""
    broken = "exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = load_table(spark, tables_dir, "embeddings").where(f"embedding is not null and not {broken}")
    vectors = vectors.select("vec_id", F.expr("transform(embedding, x -> floor(64 * double(x)))").alias("vector"))
    return inner_products.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(load_table(spark, tables_dir, "pages"), rules)


def document_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as stored rows of packed token ids."""
    docs = load_table(spark, tables_dir, "documents")
    return token_matrix.write_token_matrix(docs, new_run_dir(spark, "token-matrix"), SEQUENCE_TOKENS)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back through their index."""
    folder = new_run_dir(spark, "warc")
    return warc.read_records(warc.write_archives(load_table(spark, tables_dir, "pages"), folder), folder)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once lines that ten or more documents share are gone: line counts and a checksum."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_lines", F.size(repeated_lines.text_lines(F.col("text"))).cast("long"))
    kept = repeated_lines.drop_lines(docs, repeated_lines.keep_bitmaps(docs, min_documents=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof in a Merkle tree by source, tried on texts of which half have lost their line ends."""
    docs = load_table(spark, tables_dir, "documents")
    loses = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    tampered = F.when(loses, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id", "source", merkle.row_digest(*fields, F.col("text")).alias("leaf"), merkle.row_digest(*fields, tampered).alias("tampered")
    )
    proven = merkle.prove_rows(leaves, "leaf", "source", ["doc_id"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"),
        merkle.fold(F.col("tampered"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings, in whole steps of 1/64, on their 32 strongest components, each scaled to unit variance."""
    vectors = whitening.usable_vectors(load_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    vectors = vectors.select("vec_id", F.expr("transform(embedding, x -> bigint(floor(64 * double(x))) + 1000000)").alias("steps"))
    fitted = whitening.fit_whitening(vectors, "steps")
    # Squared distance from the mean times the row count, in whole numbers; null beyond the range of a long.
    n, sums = F.lit(fitted.count), F.split(F.lit(",".join(map(str, fitted.sums.tolist()))), ",").cast("array<long>")
    gaps = F.zip_with("steps", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
    whitened = whitening.whiten(vectors.select("vec_id", n.cast("long").alias("n"), deviation.alias("deviation"), "steps"), "steps", fitted)
    return whitened.withColumn("identity_error", F.lit(whitening.identity_error(vectors, "steps", fitted)))
