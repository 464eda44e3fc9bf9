"""SimHash near-duplicate detection with multi-index hashing.

Each text gets a 64-bit fingerprint. Two fingerprints that differ in at most
three bits agree, up to one bit, in their upper or their lower half. So every
fingerprint is filed under both halves, and looked up under each half with
one bit flipped; full distances are computed only among fingerprints that meet
under such a key. Only flips from 0 to 1 are needed, as one of the two halves
has the 0.

Equal fingerprints are merged first. A key under which many fingerprints meet
is cut into blocks that are compared pair by pair in separate tasks, and
each comparison returns a few links that join what belongs together rather than all
close pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bloom import bloom_filter
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shared import SALTS, give_back, saved

HASH_SEED = 42
#: Shingles hashed at once, so that a very long text needs no more memory.
SHINGLES_AT_ONCE = 1 << 16
MAX_DISTANCE = 3
#: Fingerprints of one key that are compared in one piece.
BLOCK = 2048
#: Keys in so many pieces are sent to all tasks, which takes 2 MB at most.
BROADCAST_KEYS = 100_000
#: Runs of a key up to this length are compared shifted against themselves.
SHORT_RUN = 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if set in over half of the shingles' hashes.

    A-Z count as lower case. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    size = min(shingle_words, len(tokens))
    shingles = len(tokens) - size + 1
    ones = np.zeros(64, np.int64)
    for first in range(0, shingles, SHINGLES_AT_ONCE):
        part = tokens[first:min(first + SHINGLES_AT_ONCE, shingles) + size - 1]
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        ends = np.cumsum(lengths + 1) - 1
        joined = b" ".join(part)
        starts = (ends - lengths)[:len(part) - size + 1].tolist()
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts, ends[size - 1:].tolist(), strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (a signed 64-bit integer) for every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        compute, f"id {kind}, fingerprint long")


def _file_under_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under both its halves, and under each half with one 0 bit set.

    The lowest bit of a key tells upper and lower halves apart.
    """
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        keys, filed = [], []
        for which, half in enumerate((prints >> np.uint64(32), prints & np.uint64(0xFFFFFFFF))):
            keys.append(half * np.uint64(2) + np.uint64(which))
            filed.append(prints)
            for bit in (np.uint64(1 << i) for i in range(32)):
                unset = half & bit == 0
                keys.append((half[unset] | bit) * np.uint64(2) + np.uint64(which))
                filed.append(prints[unset])
        columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (keys, filed)]
        yield from pa.Table.from_arrays(columns, ["key", "fingerprint"]).to_batches(max_chunksize=1 << 16)


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MAX_DISTANCE


def _links_in_run(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever chains of close fingerprints join, at most one for each fingerprint."""
    label = np.arange(len(prints))
    changed = True
    while changed:
        changed = False
        for first in range(0, len(prints), 256):
            rows = slice(first, first + 256)
            best = np.where(_close(prints[rows, None], prints[None, :]), label[None, :], len(prints)).min(axis=1)
            best = np.minimum(best, label[best])
            changed |= bool((best < label[rows]).any())
            label[rows] = np.minimum(label[rows], best)
    return prints, prints[label]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints that share a key and block; the rows come sorted by these."""
    held = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
        # The last run may go on in the next batch.
        last = int(np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0)).max(initial=-1)) + 1
        rows, held = rows[:, :last], rows[:, last:]
        yield _links(rows)
    yield _links(held)


def _links(rows: np.ndarray) -> pa.RecordBatch:
    prints = rows[2].view(np.uint64)
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(new)))
    run = np.repeat(np.where(lengths <= SHORT_RUN, np.arange(len(starts)), -1), lengths)
    found = [(prints[:0], prints[:0])]
    for shift in range(1, min(SHORT_RUN, int(lengths.max(initial=0)))):
        same = np.flatnonzero((run[shift:] == run[:-shift]) & (run[shift:] >= 0))
        if not len(same):
            break
        same = same[_close(prints[same], prints[same + shift])]
        found.append((prints[same], prints[same + shift]))
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN], strict=True):
        found.append(_links_in_run(prints[start:start + length]))
    a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all pairs at most three bits apart.

    ``prints`` holds distinct fingerprints in its only column.
    """
    filed = prints.mapInArrow(_file_under_keys, "key long, fingerprint long")
    crowded = saved(filed.groupBy("key").count().where(F.col("count") > BLOCK)
                    .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    few = crowded.count() <= BROADCAST_KEYS
    # A row of block i meets every block j in the cell (smaller, larger) of both.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda j: F.least(own, j).cast("long") * F.col("blocks") + F.greatest(own, j))
    placed = (
        filed.join(F.broadcast(crowded) if few else crowded, "key", "left")
        .withColumn("cell", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(cells)))
        .select("key", "cell", "fingerprint")
    )
    return (placed.repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInArrow(_compare, "a long, b long").distinct())


def near_copies(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link when they differ in at most three bits; ``component_id`` is
    the smallest id that links lead to, the document's own included. A null
    text counts as empty; texts without words have fingerprint 0 and are linked like
    any other. Null ids are passed over as component ids.
    """
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")
    prints = saved(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first"), F.collect_set(salt).alias("salts")))
    components = connected_components(close_fingerprints(distinct.select("fingerprint")))
    merged = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", "salts", F.coalesce("component", "fingerprint").alias("component"))
    merged = give_back(merged, "component", F.col("fingerprint"), component_id=F.min("first")).select(
        F.col("fingerprint").alias("_print"), "component_id", F.explode("salts").alias("_salt"))
    return prints.join(merged, (F.col("fingerprint") == F.col("_print")) & (salt == F.col("_salt"))).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those whose group of near copies holds a smaller id, all columns unchanged.

    Ids must be unique; documents with a null id stay. Only documents that a Bloom filter
    of the dropped ids can't clear are shuffled.
    """
    dropped = saved(near_copies(docs, shingle_words, id_column, text_column)
                    .where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("_dropped")))
    may_go = bloom_filter(dropped.select(F.xxhash64("_dropped").alias("hash")), "hash", dropped.count())
    # Positional names keep the documents' own columns from clashing with those added here.
    columns = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    row_id = F.col(f"c{columns.index(id_column)}")
    flagged = rows.withColumn("may_go", may_go(F.xxhash64(row_id)))
    checked = flagged.where("may_go").join(dropped, row_id == F.col("_dropped"), "left_anti")
    return flagged.where("not may_go").unionByName(checked).drop("may_go").toDF(*columns)
