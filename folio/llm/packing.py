"""Pack tokenised documents into training sequences of a fixed length.

Each partition keeps a fixed number of open sequences. A document's full
sequences are emitted at once; what is left of it goes to the open sequence
with the least room that still holds it. If none does, the fullest is filled
up with the document's next tokens and emitted, and the rest is placed again.
At the partition's end the open sequences are merged, so that at most one
sequence of a partition is not full. Memory is bounded by the open sequences
and the longest document; nothing is shuffled.

Added tokens of the vocabulary, such as <|endoftext|>, keep their own ids where a text names them.
Every document ends with an end token, so null and empty texts give one token.
Repeated rows are packed as often as they occur. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.llm.words import chunks

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 16
END_TOKEN = 0
CACHED_WORDS = 400_000

#: How this family of byte-level vocabularies splits a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT_SPACE = re.compile(r" (?:\s|\Z)")


class WordTokens(dict):
    """Token ids of words that follow a space, kept for later texts, as bytes of little-endian 32-bit integers.

    No token reaches across a single space before a word, so that a text's ids are its words' ids.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.encoding = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def text(self, text: str) -> bytes:
        if self.added.search(text):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        if _CUT_SPACE.search(text):  # runs of white space have tokens of their own
            return self.whole(text)
        first, *rest = text.split(" ")
        return b"".join(chain((self.whole(first),), map(self.__getitem__, rest)))


@cache
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


class OpenSequences:
    """The open sequences of one partition: each a list of pieces (document, start, ids) and its free room."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.open = size, most, []

    def add(self, document: int, start: int, ids: bytes) -> Iterator[list[tuple[int, int, bytes]]]:
        """Place tokens; gives the sequences that this closes."""
        while ids:
            n = len(ids) // 4
            if n >= self.size:
                yield [(document, start, ids[:4 * self.size])]
                start, ids = start + self.size, ids[4 * self.size:]
                continue
            fits = [s for s in self.open if s[0] >= n]
            if fits:
                best = min(fits, key=lambda s: s[0])
            elif len(self.open) < self.most:
                self.open.append(best := [self.size, []])
            else:
                best = min(self.open, key=lambda s: s[0])
            take = min(n, best[0])
            best[0] -= take
            best[1].append((document, start, ids[:4 * take]))
            start, ids = start + take, ids[4 * take:]
            if not best[0]:
                self.open.remove(best)
                yield best[1]

    def close(self) -> Iterator[list[tuple[int, int, bytes]]]:
        """Merge what is open: all sequences but the last are full."""
        pieces = [piece for room, pieces in sorted(self.open, key=lambda s: s[0]) for piece in pieces]
        self.open, self.most = [], 1
        for piece in pieces:
            yield from self.add(*piece)
        yield from (pieces for _, pieces in self.open)


def pack(documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces of sequences: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ids are the piece's token ids as little-endian 32-bit integers. A piece lies at offset in its
    sequence and begins after start tokens of its document, which has doc_tokens in all, the end
    token included. vocabulary is the path, on every executor, of a rank file of byte-level tokens;
    the .json file of the same name beside it lists the added tokens.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(vocabulary), np.array([END_TOKEN], "<u4").tobytes()
        open_, sequence = OpenSequences(size, open_sequences), TaskContext.get().partitionId() << 33
        ids_of, totals = {}, {}  # of the documents with pieces in open sequences

        def rows(closed) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in closed:
                offset = 0
                for document, start, ids in pieces:
                    out.append((ids_of[document], start, len(ids) // 4, ids, totals[document], sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            columns = list(zip(*out)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types, document = None, 0
        for batch in batches:
            types = types or [batch.column("doc_id").type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            for part, texts in chunks(batch):
                closed = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    ids = tokens.text(text.decode()) + end
                    ids_of[document], totals[document] = doc_id, len(ids) // 4
                    closed += open_.add(document, 0, ids)
                    document += 1
                yield rows(closed)
                held = {piece[0] for _, pieces in open_.open for piece in pieces}
                ids_of, totals = ({k: of[k] for k in held} for of in (ids_of, totals))
        if types:
            yield rows(open_.close())

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        place, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document of the folder's table, packed; ids_crc32 stands for each piece's ids."""
    return with_checksums(pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary or default_vocabulary()))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
