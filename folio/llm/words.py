"""Words of many texts at once as numpy arrays: positions, 64-bit hashes, n-gram hashes.

The texts of a batch are joined with a line feed, which belongs to no word, so
that splitting and hashing run over one byte array instead of a Python loop.
Equal words always get equal hashes, on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**64 - 1, 256, np.uint64) | np.uint64(1)


def _alphabet(separators, fold_case: bool) -> np.ndarray:
    codes = _CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Letters and digits, A-Z as a-z; every byte of a non-ASCII character belongs to a word.
ALPHANUMERIC = _alphabet([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)], True)
#: Whatever stands between ASCII white space, unchanged.
SPACED = _alphabet([32, *range(9, 14)], False)

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        with np.errstate(over="ignore"):
            have = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            have[0] = 1
            have = np.cumprod(have, dtype=np.uint64)
        if n <= 2 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def range_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of codes[start:stop] for each pair; equal ranges of codes have equal hashes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _powers_of(_INVERSE, len(codes) + 1)[starts])


@dataclass
class Words:
    """Words of several texts. Word i is data[starts[i]:stops[i]]; text d holds words firsts[d] to firsts[d + 1]."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def ends(self) -> np.ndarray:
        """For each word, the index after the last word of its text."""
        return np.repeat(self.firsts[1:], np.diff(self.firsts))

    def grams(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on. Those that run past their text's end are meaningless."""
        i = np.arange(len(self.hashes))
        return range_hashes(self.hashes, i, np.minimum(i + n, len(i)))


def split_words(texts: list[bytes], alphabet: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Words of UTF-8 texts: the longest runs of bytes that the alphabet has codes for, and of one kind if kinds are given."""
    kinds = (alphabet != 0).astype(np.int8) if kinds is None else kinds
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts, stops, hashes, at = [], [], [], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data) and alphabet[data[end - 1]]:  # up to a separator, so that no word is cut
            end += 1
        codes = alphabet[data[at:end]]
        kind = np.zeros(len(codes) + 2, np.int8)
        kind[1:-1] = kinds[data[at:end]]
        turns = np.flatnonzero(kind[1:] != kind[:-1])
        begins_word = kind[turns[:-1] + 1] != 0
        s, e = turns[:-1][begins_word], turns[1:][begins_word]
        hashes.append(range_hashes(codes, s, e))
        starts.append(s + at)
        stops.append(e + at)
        at = end
    starts = np.concatenate(starts)
    return Words(data, starts, np.concatenate(stops), np.concatenate(hashes), np.searchsorted(starts, begins))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of x[i:i + width] for each i (fewer at the end)."""
    out, have = x.copy(), 1
    while have < width:
        step = min(have, width - have)
        out[:-step or None] = np.minimum(out[:-step], out[step:]) if step < len(out) else out[:0]
        if step >= len(out):
            return np.minimum.accumulate(x[::-1])[::-1]
        have += step
    return out


def chunks(batch: pa.RecordBatch, column: str = "text", max_rows: int = 1 << 30) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch with their texts in UTF-8 (null: empty), about CHUNK_BYTES or one long text each."""
    texts = batch.column(column).cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)) if len(texts) else []
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and (total + size > CHUNK_BYTES or i - start >= max_rows):
            yield batch.slice(start, i - start), [t or b"" for t in texts.slice(start, i - start).to_pylist()]
            start, total = i, 0
        total += size
    if start < len(texts):
        yield batch.slice(start), [t or b"" for t in texts.slice(start).to_pylist()]


def compressed(documents: DataFrame, *columns: str) -> DataFrame:
    """The columns and packed, the text under zstd (null: empty), for joins that must move whole texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdCompressor(1)
        for batch in batches:
            for rows, texts in chunks(batch):
                yield pa.RecordBatch.from_arrays(
                    [*map(rows.column, columns), pa.array([tool.compress(t) for t in texts], pa.binary())], [*columns, "packed"])

    fields = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns)
    return documents.select(*columns, "text").mapInArrow(pack, f"{fields}, packed binary")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of batches with a column packed, with their texts, about CHUNK_BYTES or one long text each."""
    tool = zstandard.ZstdDecompressor()
    for batch in batches:
        start, texts, total = 0, [], 0
        for i, packed in enumerate(batch.column("packed")):
            texts.append(tool.decompress(packed.as_py()))
            total += len(texts[-1])
            if total >= CHUNK_BYTES:
                yield batch.slice(start, i + 1 - start), texts
                start, texts, total = i + 1, [], 0
        if texts:
            yield batch.slice(start), texts
