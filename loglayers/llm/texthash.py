"""Hashing the words of many texts at once with numpy, inside Arrow batches.

Every function works on a whole batch: the UTF-8 bytes of all texts lie behind
each other, and one vectorised pass finds the words and hashes them.  The
hashes depend only on the bytes of a word, so they agree between machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_STEP = U64(0x9E3779B97F4A7C15)
_WHITE = [9, 10, 11, 12, 13, 32]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


#: One random 64-bit value for each byte.
_BYTE = mix(np.arange(1, 257, dtype=U64) * _STEP)


def whitespace_words() -> np.ndarray:
    """Byte classes for words between white space; case counts."""
    kinds = np.ones(256, np.uint8)
    kinds[_WHITE] = 0
    return kinds


def words_and_marks() -> np.ndarray:
    """Byte classes for runs of letters and digits, and runs of other marks."""
    kinds = np.full(256, 2, np.uint8)
    kinds[_WHITE] = 0
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        kinds[low:high] = 1
    return kinds


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part have about ``most_bytes`` at most; one longer text stays whole."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the bounds between them; a null text is empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_binary())])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray, fold_case: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word in order, and the bounds between the texts' words.

    ``kinds`` gives each byte's class: 0 separates words, and a word ends where
    the class changes.  ``fold_case`` reads A-Z as a-z.
    """
    if not len(data):
        return np.zeros(0, U64), np.zeros(len(bounds), np.int64)
    kind = kinds[data]
    change = np.ones(len(data), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(change)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    power = np.cumprod(np.full(int(lengths.max()), _STEP, U64))
    table = _BYTE.copy()
    if fold_case:
        table[65:91] = table[97:123]
    hashes = np.add.reduceat(table[data] * power[place], starts)
    word = kind[starts] != 0
    starts = starts[word]
    return mix(hashes[word]), np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and the bounds between the texts.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    kept = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(kept)])
    owner = np.repeat(np.arange(len(counts)), kept)
    first = np.arange(out[-1]) - out[owner] + bounds[owner]
    last = bounds[owner + 1] if len(owner) else first
    padded = np.append(hashes, np.zeros(words, U64))
    total = np.zeros(len(first), U64)
    for k in range(words):
        total = total * _STEP + np.where(first + k < last, padded[first + k], U64(0))
    return mix(total), out


def digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two 64-bit digests (rows) of each text's sequence of words."""
    place = (np.arange(len(hashes), dtype=np.int64) - np.repeat(bounds[:-1], np.diff(bounds))).astype(U64)
    sums = []
    for salt in (U64(0x632BE59BD9B4E019), U64(0xD6E8FEB86659FD93)):
        total = np.concatenate([[U64(0)], np.cumsum(mix(hashes + salt * (place + U64(1))))])
        sums.append(mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
    return np.stack(sums)
