"""Near copies among documents, by a multi-index Hamming join of minwise signatures.

1. Equal shingle sets are one from here on. Each gets a signature of SYMBOLS bytes; two
   sets differ in a byte with a chance of one less their similarity.
2. Signatures are cut into CHUNKS. If two differ in at most DISTANCE bytes, they differ in
   at most DISTANCE / CHUNKS of them in some chunk, rounded down. So each set is filed under
   every choice of the other bytes of every chunk, and such pairs always meet.
   Sets that meet are linked if their signatures are so close. In places with more than
   SMALL_PLACE sets, all are held against one of them; those that may be close to a set unlike
   it are filed further, by the remaining chunks in the same way.
3. What links connect is a group. Its sets are compared in full in blocks, each with one set
   that all blocks share. Only sets outside the group's largest class then still have to be
   compared with other blocks, since a link between two classes has an end outside the largest.

Two sets of just the least similarity differ in more than DISTANCE bytes with a chance of 1 in
7000; all others within that distance are found.

A text of fewer words than a shingle is one shingle. Null texts and those without words have none and
are like no other. Rows that repeat both id and text are all kept or all dropped. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.llm.components import components
from folio.llm.scratch import stored
from folio.llm.words import SPACED, chunks, compressed, mix, range_hashes, split_words, unpacked

SHINGLE_WORDS = 2
PERCENT = 80
CHUNKS = 13
CHUNK_SYMBOLS = 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
DISTANCE = 25
#: Beyond so many chunks, those left may hold all of the differences that are allowed.
DEPTHS = CHUNKS - DISTANCE // CHUNK_SYMBOLS
SMALL_PLACE = 20_000
BLOCK_SETS = 500
FILTER_BITS = 25

_i = np.arange(SYMBOLS, dtype=np.uint64)
_MASKS, _FACTORS = mix(_i + np.uint64(1 << 40)), mix(_i + np.uint64(1 << 41)) | np.uint64(1)


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text."""
    words = split_words([t.lower() for t in texts], SPACED)  # bytes.lower changes A-Z only
    shingles = words.grams(shingle_words)
    whole = range_hashes(words.hashes, words.firsts[:-1], words.firsts[1:])
    return [np.unique(shingles[first:end - shingle_words + 1]) if end - first >= shingle_words else whole[i:i + min(1, end - first)]
            for i, (first, end) in enumerate(zip(words.firsts, words.firsts[1:]))]


def _signature(shingles: np.ndarray) -> bytes:
    least = np.full(SYMBOLS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[at:at + 4096, None] ^ _MASKS) * _FACTORS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(56)).astype("u1").tobytes()


def _signatures(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "u1").reshape(-1, SYMBOLS)


def _file(depth: int):
    """File sets one chunk further: under each choice of its bytes that leaves out as many as may differ there."""
    kept = CHUNK_SYMBOLS - DISTANCE // (CHUNKS - depth)
    choices = [(chunk, np.array(of) + chunk * CHUNK_SYMBOLS)
               for chunk in range(CHUNKS) for of in combinations(range(CHUNK_SYMBOLS), kept)]

    # The last bits of a path say which chunks it has used.
    bits = np.uint64((1 << CHUNKS) - 1)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = _signatures(batch.column("signature")).astype(np.uint64)
            path, sets = batch.column("path").to_numpy().view(np.uint64), batch.column("set").to_numpy()
            for chunk in range(CHUNKS):
                own = np.uint64(1 << chunk)
                free = np.flatnonzero(path & own == 0)
                if not len(free):
                    continue
                paths = []
                for number, (of, places) in enumerate(choices):
                    if of == chunk:
                        value = signatures[free][:, places] @ (np.uint64(256) ** np.arange(kept, dtype=np.uint64))
                        hashed = mix(mix(path[free] + np.uint64(number + 1)) ^ value)
                        paths.append((hashed & ~bits | path[free] & bits | own).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(paths)), pa.array(np.tile(sets[free], len(paths)))], ["path", "set"])

    return file


def _least_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest that the links a, b connect it with."""
    least, before = np.arange(n), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
    return least


def _classes(signatures: np.ndarray, distance: int) -> np.ndarray:
    """For each signature, the first one that steps of at most that distance connect it with."""
    of, left = np.zeros(len(signatures), np.int64), np.arange(len(signatures))
    while len(left):
        root, left = left[0], left[1:]
        of[root], reached = root, [root]
        while reached and len(left):
            close = (signatures[left] != signatures[reached.pop()]).sum(axis=1) <= distance
            of[left[close]] = root
            reached.extend(left[close])
            left = left[~close]
    return of


def _close_links(distance: int):
    """Links that connect all sets of a place whose signatures are close. Rows come sorted by path and set."""

    def links_of(path: np.ndarray, sets: np.ndarray, signatures: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, path[1:] != path[:-1])) if len(path) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(path)))
        small = np.repeat(sizes <= 32, sizes)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for apart in range(1, 32):  # all pairs of small places at once
            one = np.flatnonzero(small[apart:] & (path[apart:] == path[:-apart]))
            if not len(one):
                break
            for at in range(0, len(one), 1 << 15):
                some = one[at:at + (1 << 15)]
                some = some[(signatures[some] != signatures[some + apart]).sum(axis=1) <= distance]
                a.append(some)
                b.append(some + apart)
        first = _least_connected(len(path), np.concatenate(a), np.concatenate(b))
        for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
            first[start:start + size] = start + _classes(signatures[start:start + size], distance)
        linked = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(sets[linked]), pa.array(sets[first[linked]])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SYMBOLS), "u1")
        for batch in batches:
            now = batch.column("path").to_numpy(), batch.column("set").to_numpy(), _signatures(batch.column("signature"))
            rows = [np.concatenate(x) for x in zip(held, now)]
            last = np.searchsorted(rows[0], rows[0][-1:])[0] if len(rows[0]) else 0  # its place may go on in the next batch
            yield links_of(*(x[:last] for x in rows))
            held = [x[last:] for x in rows]
        yield links_of(*held)

    return link


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many bytes signature and first_signature differ."""
    for batch in batches:
        apart = (_signatures(batch.column("signature")) != _signatures(batch.column("first_signature"))).sum(axis=1)
        yield batch.drop_columns(["first_signature"]).append_column("apart", pa.array(apart, pa.int32()))


def close_sets(sets: DataFrame) -> DataFrame:
    """Links a, b that connect all pairs of sets (set, signature) whose signatures differ in at most DISTANCE bytes."""
    place, links = "path long, set long", None
    unfiled = sets.select("set", "signature", F.lit(0).cast("long").alias("path"))
    for depth in range(DEPTHS):
        places = unfiled.mapInArrow(_file(depth), place).repartition("path")  # moved once, for sizes and rows alike
        sizes = places.groupBy("path").agg(F.count("*").alias("size"), F.min("set").alias("first")).where("size > 1")
        met = stored(places.join(sizes, "path"), "met")
        small = F.lit(True) if depth == DEPTHS - 1 else F.col("size") <= SMALL_PLACE
        found = stored(met.where(small).select("path", "set").join(sets, "set").repartition("path").sortWithinPartitions("path", "set")
                       .mapInArrow(_close_links(DISTANCE), "a long, b long").distinct(), "close")
        links = found if links is None else links.union(found)
        large = met.where(~small)
        if large.isEmpty():
            break
        firsts = large.select("first").distinct().join(sets.toDF("first", "first_signature"), "first")
        held = stored(large.join(sets, "set").join(firsts, "first").select("path", "set", "first", "signature", "first_signature")
                      .mapInArrow(_apart, place + ", first long, signature binary, apart int"), "held")
        links = links.union(held.where((F.col("apart") <= DISTANCE) & (F.col("set") != F.col("first"))).select("set", "first").distinct())
        # What is close to a set unlike the first one is itself at least this far from the first.
        far = held.where(F.col("apart") > DISTANCE).groupBy("path").agg((F.min("apart") - DISTANCE).alias("least"))
        unfiled = stored(held.join(far, "path").where(F.col("apart") >= F.col("least")).select("set", "signature", "path"), "unfiled")
        if unfiled.isEmpty():
            break
    return links


def _full_links(percent: int, shingle_words: int):
    """Links between the left and right sets of each block, by all of their shingles. Rows come sorted by block."""

    def links_of(rows: list[tuple], texts: list[bytes]) -> pa.RecordBatch:
        order = sorted(range(len(rows)), key=lambda i: rows[i][0])
        sets, left, right = (np.array(c) for c in zip(*(rows[i] for i in order)))
        shingles = shingle_sets([texts[i] for i in order], shingle_words)
        size = np.array([len(s) for s in shingles])
        _, column, n = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
        shared = n[column] > 1
        of, column = np.repeat(np.arange(len(sets)), size)[shared], (np.cumsum(n > 1) - 1)[column[shared]]
        by_column = np.argsort(column, kind="stable")
        of, column = of[by_column], column[by_column]
        a, b = np.flatnonzero(left), np.flatnonzero(right)
        common, width = np.zeros((len(a), len(b)), np.float32), 2048
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            i, j = np.searchsorted(column, [at, at + width])
            part = np.zeros((len(sets), width), np.float32)
            part[of[i:j], column[i:j] - at] = 1
            common += part[a] @ part[b].T
        common = common.astype(np.int64)
        i, j = np.nonzero(100 * common >= percent * (size[a][:, None] + size[b] - common))
        first = _least_connected(len(sets), a[i], b[j])
        linked = first != np.arange(len(sets))
        return pa.RecordBatch.from_arrays([pa.array(sets[linked]), pa.array(sets[first[linked]])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, held = None, [], []
        for batch, texts in unpacked(batches):
            for *now, set_, left, right, text in zip(*(batch.column(c).to_pylist() for c in ("label", "i", "j", "set", "left", "right")), texts):
                if now != key and rows:
                    yield links_of(rows, held)
                    rows, held = [], []
                key = now
                rows.append((set_, left, right))
                held.append(text)
        if rows:
            yield links_of(rows, held)

    return compare


def _linked_in_full(members: DataFrame, texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links of members (label, i, j, set, left, right, text_key), each block (label, i, j) compared by itself."""
    block = "label", "i", "j"
    return stored(texts.join(members, "text_key").select(*block, "set", "left", "right", "packed").repartition(*block).sortWithinPartitions(*block)
                  .mapInArrow(_full_links(percent, shingle_words), "a long, b long").distinct(), "full")


def _likely_among(table: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Rows of table whose hashed key is among keys, and a few others: a bit table of fixed size tells, so that the others needn't be moved."""
    slot = F.shiftrightunsigned(name, 64 - FILTER_BITS)
    words = keys.groupBy(F.shiftright(slot, 5).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned({name}, {64 - FILTER_BITS}) & 31))")).alias("bits"))
    found, known = words.toArrow(), np.zeros(1 << FILTER_BITS - 5, "<u4")
    known[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    shared = table.sparkSession.sparkContext.broadcast(known)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(name).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            yield batch.filter(pa.array(shared.value[at >> np.uint64(5)] >> (at & np.uint64(31)).astype("u4") & 1 == 1))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    return table.mapInArrow(keep, fields)


def _share(of: str, shares: str):
    return F.pmod(F.xxhash64(of), F.col(shares)).cast("int")


def near_copies(documents: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of documents (doc_id, text).

    Documents are linked if they share at least percent of all their distinct shingles. component_id is the smallest
    doc_id that links lead to, and that document is kept.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch):
                sets = shingle_sets(texts, shingle_words)
                ids = [int(mix(mix(s).sum(keepdims=True) ^ np.uint64(len(s)))[0] >> np.uint64(1)) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array(map(len, sets), pa.int64()), pa.array(ids, pa.int64()),
                     pa.array(map(_signature, sets), pa.binary())], ["doc_id", "text_key", "n_shingles", "set", "signature"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = stored(documents.mapInArrow(sign, f"doc_id {id_type}, text_key long, n_shingles long, set long, signature binary"), "signed")
    sets = stored(signed.where("set is not null").groupBy("set").agg(
        F.first("signature").alias("signature"), F.min("text_key").alias("text_key"), F.min("doc_id").alias("least")), "sets")

    groups = components(close_sets(sets.select("set", "signature"))).toDF("set", "label")
    blocks = groups.groupBy("label").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    members = stored(groups.join(blocks, "label").join(sets.select("set", "text_key"), "set"), "members")
    texts = stored(compressed(_likely_among(documents.select("text_key", "text"), members, "text_key"), "text_key")
                   .join(members.select("text_key").distinct(), "text_key", "left_semi")
                   .dropDuplicates(["text_key"]), "texts")
    own = F.array(_share("set", "blocks"))
    first = members.select("label", F.explode(F.when(F.col("set") == F.col("label"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)).alias("i"),
                           F.lit(0).alias("j"), "set", F.lit(True).alias("left"), F.lit(True).alias("right"), "text_key")
    links = _linked_in_full(first, texts, percent, shingle_words)

    parted = members.where("blocks > 1")
    if not parted.isEmpty():
        found = (parted.join(components(links).toDF("set", "class"), "set", "left").withColumn("class", F.coalesce("class", "set")))
        largest = (found.groupBy("label", "class").count().groupBy("label").agg(F.max(F.struct("count", "class"))["class"].alias("largest"), F.sum("count").alias("n"),
                                                                             F.max("count").alias("most"))
                   .where("n > most").select("label", "largest", F.ceil((F.col("n") - F.col("most")) / BLOCK_SETS).cast("int").alias("others")))
        found = stored(found.join(largest, "label"), "parted")
        every = F.sequence(F.lit(0), F.col("others") - 1)
        outside = found.where("class != largest").select(
            "label", _share("set", "others").alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"), "set",
            F.lit(True).alias("left"), F.lit(False).alias("right"), "text_key")
        all_ = found.select("label", F.explode(every).alias("i"), _share("set", "blocks").alias("j"), "set",
                            F.lit(False).alias("left"), F.lit(True).alias("right"), "text_key")
        links = links.union(_linked_in_full(outside.union(all_), texts, percent, shingle_words))

    about = (sets.select("set", "least").join(components(links).toDF("set", "class"), "set", "left").withColumn("class", F.coalesce("class", "set")))
    ids = about.groupBy("class").agg(F.min("least").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set").join(about.join(ids, "class").select("set", "component_id"), "set", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies of every document of the folder's table."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
