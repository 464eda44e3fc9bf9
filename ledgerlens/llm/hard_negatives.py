"""Mining hard negatives: near vectors with another label, almost as near as a true neighbour.

Each vector gets a one-bit code: the signs of its components after a random rotation, with
how well code and vector align. An anchor's inner product with a code comes from counting bits.
As the part of the vector that the code leaves out has a known length, the
Cauchy-Schwarz inequality bounds how far the score can lie from that estimate. Only
vectors whose interval reaches the scores sought are scored, in exact integers.

Anchors go to all tasks, a bounded number at a time, and each task keeps the best few partners
it has seen for each, so the vectors themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import saved

#: Components become whole multiples of one part in so many.
STEPS = 256
#: Bits for each rotated component of an anchor.
ANCHOR_BITS = 4
#: Bytes of anchor vectors that are sent to the tasks at once.
ANCHOR_BYTES = 16 << 20
ROTATION_SEED = 7
POSITIVES = 5
NEGATIVES = 5
#: A hard negative scores at least this share of the positive's score.
LEAST_PERCENT = 80

_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_FOUND = "anchor long, slot int, id long, score long"
_INDEX = "id long, label long, anchor boolean, vector array<long>, code binary, along double, beside double"


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((size, size)))[0]


def _encode(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drop unusable rows; add the codes and the vectors' lengths along and beside them."""
    width = -size % 64 + size

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = _rotation(width)
        for batch in batches:
            held = batch.column(3)
            lengths = np.diff(held.offsets.to_numpy())
            values = held.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            vectors = np.zeros((len(held), width))
            vectors[np.repeat(np.arange(len(held)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
            usable = np.isfinite(vectors).all(axis=1)
            vectors = np.floor(STEPS * vectors[usable])
            turned = vectors @ turn
            along = np.abs(turned).sum(axis=1) / np.sqrt(width)
            beside = np.sqrt(np.maximum((vectors ** 2).sum(axis=1) - along ** 2, 0))
            codes = np.packbits(turned > 0, axis=1, bitorder="little")
            whole = pa.array(vectors[:, :size].astype(np.int64).ravel())
            offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * size)
            kept = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns[:3], pa.ListArray.from_arrays(offsets, whole), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(along), pa.array(beside)], ["id", "label", "anchor", "vector", "code", "along", "beside"])

    return step


class _Anchors:
    """Anchors with what the tasks need to bound and compute scores against them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        size = vectors.shape[1]
        turned = np.pad(vectors, ((0, 0), (0, -size % 64))) @ _rotation(-size % 64 + size)
        self.low = turned.min(axis=1, initial=0)
        self.step = np.maximum(turned.max(axis=1, initial=0) - self.low, 1e-9) / ((1 << ANCHOR_BITS) - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [np.packbits(levels >> bit & 1, axis=1, bitorder="little").view(np.uint64) for bit in range(ANCHOR_BITS)]
        self.levels = levels.sum(axis=1)
        self.length = np.linalg.norm(turned, axis=1)
        self.error = np.linalg.norm(turned - self.low[:, None] - levels * self.step[:, None], axis=1)

    def bounds(self, some: np.ndarray, codes: np.ndarray, along: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest scores that rows with these codes can have with some of the anchors."""
        width = 64 * codes.shape[1]
        common = np.zeros((len(some), len(codes)), np.int32)
        for bit, plane in enumerate(self.planes):
            for word in range(codes.shape[1]):
                common += np.bitwise_count(plane[some, word, None] & codes[None, :, word]).astype(np.int32) << bit
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        onto = (self.step[some, None] * (2 * common - self.levels[some, None]) + self.low[some, None] * (2 * ones - width)) / np.sqrt(width)
        middle = onto * along
        # Rounding is far below a billionth of the lengths' product.
        reach = self.length[some, None] * (beside + 1e-9 * (along + beside)) + self.error[some, None] * along
        return middle - reach, middle + reach


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    most = anchors.shape[1] * float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if most < 1 << 53:
        return (anchors.astype(float) @ vectors.astype(float).T).astype(np.int64)
    if most >= 1 << 55:
        raise OverflowError("vectors are too long to score in 64 bits")
    return anchors @ vectors.T


class _Best:
    """The best few (score, id) for each of a number of slots: larger scores first, then smaller ids."""

    def __init__(self, slots: int, most: int):
        self.scores, self.ids = np.full((slots, most), _LOWEST), np.full((slots, most), _HIGHEST)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        most = self.scores.shape[1]
        touched = np.unique(slots)
        slots = np.concatenate([slots, np.repeat(touched, most)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, slots))
        first = np.searchsorted(slots[order], touched)
        chosen = order[first[:, None] + np.arange(most)]
        self.scores[touched], self.ids[touched] = scores[chosen], ids[chosen]


def _search(anchors: _Anchors, least: np.ndarray, most: np.ndarray, same_label: bool, keep: int):
    """A step that finds each anchor's best partners with scores from ``least`` to ``most``.

    Both bounds have a row for each anchor and a column for each slot to fill.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = least.shape[1]
        best = _Best(least.size, keep)
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors = batch.column(2).flatten().to_numpy().reshape(len(ids), -1)
            codes = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(len(ids), -1)
            along, beside = (batch.column(i).to_numpy() for i in (4, 5))
            # Small blocks at first, which soon tell what later rows must exceed.
            first, size = 0, 64
            while first < len(ids):
                rows = np.arange(first, min(first + size, len(ids)))
                first, size = first + size, min(2 * size, 2048)
                for start in range(0, len(anchors.ids), 512):
                    some = np.arange(start, min(start + 512, len(anchors.ids)))
                    groups = [(some[anchors.labels[some] == n], rows[labels[rows] == n]) for n in np.unique(labels[rows])] if same_label else [(some, rows)]
                    for a, r in groups:
                        if len(a) and len(r):
                            compare(a, r, best, ids, labels, vectors, codes, along, beside)
        slot, place = np.nonzero(best.scores > _LOWEST)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            anchors.ids[slot // slots], (slot % slots).astype(np.int32), best.ids[slot, place], best.scores[slot, place])], ["anchor", "slot", "id", "score"])

    def compare(a, r, best, ids, labels, vectors, codes, along, beside) -> None:
        slots = least.shape[1]
        # What a partner must reach to get into any of the anchor's slots.
        floors = np.maximum(least, best.scores[:, -1].reshape(least.shape))[a]
        low, high = anchors.bounds(a, codes[r], along[r], beside[r])
        near = (high >= floors.min(axis=1)[:, None]) & (low <= most[a].max(axis=1)[:, None])
        r, near = r[near.any(axis=0)], near[:, near.any(axis=0)]
        scores = _scores(anchors.vectors[a], vectors[r])
        near &= (scores >= floors.min(axis=1)[:, None]) & (ids[r] != anchors.ids[a, None])
        if not same_label:
            near &= labels[r] != anchors.labels[a, None]
        i, j = np.nonzero(near)
        for slot in range(slots):
            fits = (scores[i, j] >= floors[i, slot]) & (scores[i, j] <= most[a[i], slot])
            if fits.any():
                best.add(a[i[fits]] * slots + slot, scores[i[fits], j[fits]], ids[r[j[fits]]])

    return step


def _partners(index: DataFrame, step, keep: int) -> DataFrame:
    """Run a search over all vectors and merge what its tasks found; ``rank`` counts from 1 for each anchor and slot."""
    found = index.select("id", "label", "vector", "code", "along", "beside").mapInArrow(step, _FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For each anchor and each of its best partners of the same label, the best partners of other labels.

    Columns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. A negative
    scores between ``least_percent`` of the positive's score and the whole of it. Components
    count in whole 256ths, rounded down; equal scores come by id. Ids and labels are whole numbers. Rows with a null id or label, a null vector, or a null,
    infinite or undefined component take no part, and missing components of shorter vectors count as 0. Of anchors with the
    same id one is used; other repeated rows count each. No row is a partner of its own id.
    """
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                       F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col(vector_column).alias("vector"))
    rows = rows.where("id is not null and label is not null and vector is not null")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    index = saved(rows.mapInArrow(_encode(size), _INDEX))
    anchors = saved(index.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*"))
    parts = -(-anchors.count() * 8 * size // ANCHOR_BYTES)
    results = []
    for part in range(parts):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().combine_chunks()
        ids, labels = (some[c].to_numpy() for c in ("id", "label"))
        group = _Anchors(ids, labels, np.array(some["vector"].to_pylist(), np.int64).reshape(len(ids), size))
        any_score = np.full((len(ids), 1), _HIGHEST)
        nearest = _partners(index, _search(group, -any_score, any_score, True, positives), positives).toArrow()
        place = {anchor: i for i, anchor in enumerate(ids.tolist())}
        least, most = np.full((len(ids), positives), _HIGHEST), np.full((len(ids), positives), _LOWEST)
        partner = [nearest[c].to_numpy() for c in ("anchor", "rank", "score")]
        at = (np.array([place[a] for a in partner[0].tolist()], int), partner[1] - 1)
        most[at], least[at] = partner[2], -(-least_percent * partner[2] // 100)
        found = _partners(index, _search(group, least, most, False, negatives), negatives)
        known = index.sparkSession.createDataFrame(nearest).select(
            F.col("anchor").alias("anchor_id"), (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        results.append(saved(found.withColumnRenamed("anchor", "anchor_id").join(known, ["anchor_id", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))))
    none = index.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results, none)
