"""Turn documents into fill-in-the-middle examples, from texts stored as seekable compressed frames.

A text is stored as zstandard frames of about FRAME_BYTES, each readable on its own,
with the units and characters before it. A unit is a word with the white space before
it, or the white space at the end. To cut a text after some unit, only the frame with
that unit is decompressed; outputs and checksums are streamed from the frames in order.

Null texts are empty ones. Empty texts, and those that contain one of the marks, stay as they are,
as do those that the draw leaves out. The draw depends on doc_id alone, so that repeated rows get equal outputs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.llm.words import SPACED, chunks

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
SEED = 42

FRAMES = "array<struct<units: bigint, chars: bigint, data: binary>>"
_FRAME_TYPE = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a text end, in bytes."""
    inside = SPACED[np.frombuffer(text, np.uint8)] != 0
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def _n_chars(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def frames_of(text: bytes, size: int, tool: zstandard.ZstdCompressor) -> Iterator[dict]:
    """The text's frames: each holds whole units, at least one, and at most size bytes unless a single unit is longer."""
    ends, units, chars, at = unit_ends(text), 0, 0, 0
    while at < len(text):
        last = max(units + 1, int(np.searchsorted(ends, at + size, "right")))
        part = text[at:ends[last - 1]]
        yield {"units": units, "chars": chars, "data": tool.compress(part)}
        units, chars, at = last, chars + _n_chars(part), int(ends[last - 1])


def framed(documents: DataFrame, size: int = FRAME_BYTES) -> DataFrame:
    """doc_id, n_units and frames for each row of documents (doc_id, text)."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdCompressor(3)
        for batch in batches:
            for rows, texts in chunks(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(unit_ends(t)) for t in texts], pa.int64()),
                     pa.array([list(frames_of(t, size, tool)) for t in texts], _FRAME_TYPE)], ["doc_id", "n_units", "frames"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(store, f"doc_id {id_type}, n_units long, frames {FRAMES}")


class FramedText:
    """A text that is read frame by frame."""

    def __init__(self, frames: list[dict], tool: zstandard.ZstdDecompressor):
        self.frames, self.tool = frames, tool

    def frame(self, i: int) -> bytes:
        return self.tool.decompress(self.frames[i]["data"])

    def contains(self, marks: re.Pattern) -> bool:
        """Whether a mark occurs; marks hold no white space, so that none reaches across two frames."""
        return any(marks.search(self.frame(i)) for i in range(len(self.frames)))

    def place(self, units: int) -> tuple[int, int, int]:
        """Where so many units end: the frame, the byte in it, and the characters of the text before that."""
        if not units:
            return 0, 0, 0
        i = int(np.searchsorted([f["units"] for f in self.frames], units)) - 1
        data = self.frame(i)
        byte = int(unit_ends(data)[units - self.frames[i]["units"] - 1])
        return i, byte, self.frames[i]["chars"] + _n_chars(data[:byte])

    def between(self, start: tuple[int, int, int], stop: tuple[int, int, int] | None) -> Iterator[bytes]:
        """The text between two places, or from one to the end."""
        last = len(self.frames) - 1 if stop is None else stop[0]
        for i in range(start[0], last + 1):
            data = self.frame(i)
            yield data[start[1] if i == start[0] else 0:stop[1] if stop and i == last else len(data)]


def restored(output: bytes, form: str) -> bytes:
    """The text that an output was made from."""
    prefix, suffix, middle = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
    if form == "plain":
        return output
    head, _, last = output.partition(middle)
    if form == "psm":
        first, _, end = head.removeprefix(prefix).partition(suffix)
    else:
        end, _, first = head.removeprefix(suffix).partition(prefix)
    return first + last + end


def infill_examples(framed_documents: DataFrame, changed_percent: int = CHANGED_PERCENT,
                    suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED) -> DataFrame:
    """doc_id, n_units, form, prefix_chars, middle_chars, output, output_sha256 and restored_sha256 for each framed document.

    form is plain for an unchanged text, psm for prefix, suffix, middle, and spm for suffix, prefix, middle.
    restored_sha256 is the checksum of the text as rebuilt from the output.
    """
    marks = re.compile("|".join((PREFIX, SUFFIX, MIDDLE)).encode())

    def example(doc_id, n: int, text: FramedText):
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, two, changed, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
        if not n or changed % 100 >= changed_percent or text.contains(marks):
            return "plain", None, None, text.between((0, 0, 0), None)
        first, second = (text.place(units) for units in sorted((one % (n + 1), two % (n + 1))))
        parts = {PREFIX: ((0, 0, 0), first), SUFFIX: (second, None), MIDDLE: (first, second)}
        form = "spm" if order % 100 < suffix_first_percent else "psm"
        marked = (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE)
        pieces = (piece for mark in marked for piece in (mark.encode(), *text.between(*parts[mark])))
        return form, first[2], second[2] - first[2], pieces

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdDecompressor()
        for batch in batches:
            rows, held = [], 0
            for doc_id, n, frames in zip(*(batch.column(c) for c in ("doc_id", "n_units", "frames"))):
                form, prefix, middle, pieces = example(doc_id.as_py(), n.as_py(), FramedText(frames.as_py(), tool))
                digest, output = hashlib.sha256(), bytearray()
                for piece in pieces:
                    digest.update(piece)
                    output += piece
                rows.append((doc_id.as_py(), n.as_py(), form, prefix, middle, bytes(output), digest.hexdigest(),
                             hashlib.sha256(restored(bytes(output), form)).hexdigest()))
                held += len(output)
                if held > 1 << 22:
                    yield table(rows, batch)
                    rows, held = [], 0
            if rows:
                yield table(rows, batch)

    def table(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        types = [batch.column("doc_id").type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.string()]
        columns = [pa.array(column, type_) for column, type_ in zip(zip(*rows), types)]
        columns[5] = columns[5].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256"]
    id_type = framed_documents.schema["doc_id"].dataType.simpleString()
    return framed_documents.select("doc_id", "n_units", "frames").mapInArrow(
        build, f"doc_id {id_type}, n_units long, form string, prefix_chars long, middle_chars long, output string, "
               "output_sha256 string, restored_sha256 string")


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """A fill-in-the-middle example of every document of the folder's table; checksums stand for the texts."""
    examples = infill_examples(framed(spark.read.parquet(f"{folder}/documents.parquet")))
    return examples.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
