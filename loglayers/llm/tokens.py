"""Turning texts into token ids in Arrow batches."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loglayers.llm.texthash import slices

#: How the byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that the vocabularies read as one token of its own, numbered after all ranks.
END_MARK = "<|endoftext|>"


def default_vocabulary() -> str:
    """The rank file of the 50,257-token vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """The encoder of a rank file (one base64 token and its rank a line), kept for the process."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(vocabulary), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})


@functools.cache
def patient_encoder(vocabulary: str) -> Tokenizer:
    """The same vocabulary, from the ``.json`` file beside the rank file: slower, but it reads every text."""
    return Tokenizer.from_file(os.path.splitext(vocabulary)[0] + ".json")


def token_ids(vocabulary: str, text: str | None) -> list[int]:
    """The ids of a text; a null text has none."""
    try:
        return encoder(vocabulary).encode(text or "", allowed_special="all")
    except ValueError:  # the fast encoder gives up on very long runs of white space
        return patient_encoder(vocabulary).encode(text, add_special_tokens=False).ids


def cuts(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: only longer ones are cut, and the first piece takes the remainder."""
    first = min(length, length % capacity or capacity)
    yield 0, first
    for start in range(first, length, capacity):
        yield start, capacity


def token_pieces(
    docs: DataFrame, capacity: int, end_id: int = 0, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document as token ids and ``end_id``, in pieces of ``capacity`` ids at most.

    Returns the id column, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  A null or
    empty text is the end id alone.  Null and repeated document ids stay.
    """
    vocabulary = vocabulary or default_vocabulary()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for k, text in enumerate(part.column(1)):
                    ids = np.array([*token_ids(vocabulary, text.as_py()), end_id], "<u4")
                    rows += [(k, i, s, n, ids[s : s + n].tobytes()) for i, (s, n) in enumerate(cuts(len(ids), capacity))]
                at, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(at)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    [id_col, "piece", "start", "length", "ids"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, piece int, start long, length long, ids binary"
    )
