"""Removing passages that occur earlier in the corpus, word by word.

A window of words is repeated if an earlier document, or the same one before, has the
same words in a row. Equal windows contain the same anchors: the short word
sequences whose hash is smallest among those nearby. So:

1. anchors are counted over the corpus, and a Bloom filter keeps those that documents
   with different texts share, or that one document has twice;
2. the passages around these anchors go to the shard of their anchor, equal passages
   merged into their first occurrence;
3. each shard builds an FM-index over its passages and finds by backward search where
   each of their windows comes first.

Documents with the same words as an earlier one need no search. Words are compared by 64-bit
hashes, and so are runs of words in the index, four for a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bloom import BITMAP_BITS, bloom_bitmaps, bloom_filter
from ledgerlens.llm.fm_index import FMIndex
from ledgerlens.llm.shared import give_back, saved

ANCHOR_WORDS = 8
#: Runs of words that make up a window in the index.
RUNS = 4
#: Passages searched together.
PASSAGES_AT_ONCE = 50_000
#: So many anchors are sent to all tasks, which takes 1 MB at most.
BROADCAST_ANCHORS = 100_000


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text."""
    tokens = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for every ``length`` words in a row."""
    count = len(codes) - length + 1
    hashes = codes[:count].copy()
    for k in range(1, length):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += codes[k:k + count]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors; every window contains one or more."""
    if len(codes) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = _run_hashes(codes, ANCHOR_WORDS)
    near = window - ANCHOR_WORDS + 1
    least = np.pad(_sliding(hashes, near, np.minimum), near - 1)
    places = np.flatnonzero(hashes == _sliding(least, near, np.maximum))
    return places, hashes[places]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _content(codes: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(codes.tobytes()) >> 1


def _anchors_of_documents(docs: DataFrame, window: int) -> DataFrame:
    """Each document's anchors with an owner that only documents with the same words share."""

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in batch.column(0).cast(pa.binary()):
                codes = word_codes(text.as_py() or b"")
                values, times = np.unique(anchors(codes, window)[1], return_counts=True)
                # An anchor that the document has twice gets a second owner.
                twice = values[times > 1]
                found += [values, twice]
                owners += [np.full(len(values), _content(codes)), np.full(len(twice), -1 - _content(codes))]
            yield pa.RecordBatch.from_arrays([_signed(np.concatenate(found)), pa.array(np.concatenate(owners))], ["anchor", "owner"])

    return docs.select("text").mapInArrow(list_anchors, "anchor long, owner long")


def _passages(docs: DataFrame, window: int, bitmaps: DataFrame, bits: int) -> DataFrame:
    """The passages around anchors in the filter, and a row without anchor for each document."""
    known = np.zeros(bits // 8, np.uint8)
    for bucket, bitmap in bitmaps.collect():  # of bounded size, see the filter
        known[(bucket - 1) * BITMAP_BITS // 8:][:len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def in_filter(hashes: np.ndarray) -> np.ndarray:
        held = np.ones(len(hashes), bool)
        for place in (hashes & np.uint64(bits - 1), hashes >> np.uint64(32) & np.uint64(bits - 1)):
            held &= shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
        return held

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, doc, text in zip(*[c.to_pylist() for c in batch.columns[:2]], batch.column(2).cast(pa.binary()), strict=True):
                codes = word_codes(text.as_py() or b"")
                content = _content(codes)
                rows.append((key, doc, content, None, 0, len(codes), None))
                places, hashes = anchors(codes, window)
                held = in_filter(hashes)
                for place, anchor in zip(places[held].tolist(), hashes[held].view(np.int64).tolist(), strict=True):
                    start = max(0, place + ANCHOR_WORDS - window)
                    passage = codes[start:place + window]
                    rows.append((key, doc, content, anchor, start, len(passage), passage.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 6 else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))],
                ["key", "doc", "content", "anchor", "start", "length", "codes"])

    return docs.select("key", "doc", "text").mapInArrow(
        cut, "key long, doc long, content long, anchor long, start long, length long, codes binary")


def _found_earlier(passages: pa.Table, window: int) -> pa.RecordBatch:
    """Stretches of the passages whose windows come earlier in another one."""
    codes = [np.frombuffer(c, np.uint64) for c in passages.column("codes").to_pylist()]
    lengths = np.array([len(c) for c in codes])
    joined = np.concatenate(codes)
    begins = np.cumsum(lengths) - lengths
    # A window is a few runs of words, evenly apart; each run is one symbol.
    stride = max(1, window // RUNS)
    steps = min(RUNS, window)
    runs = _run_hashes(joined, window - (steps - 1) * stride)
    names = np.unique(runs, return_inverse=True)[1]
    counts = np.maximum(lengths - window + 1, 0)
    passage = np.repeat(np.arange(len(codes)), counts)
    offset = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
    patterns = names[(begins[passage] + offset)[:, None] + np.arange(steps) * stride]
    # Every stride-th run follows in the index. What spans two passages is no pattern and does no harm.
    place = FMIndex(np.concatenate([names[first::stride] for first in range(stride)]), steps).search(patterns)

    doc, start, key = (passages.column(c).to_numpy() for c in ("doc", "start", "key"))
    doc, start, key = doc[passage], start[passage] + offset, key[passage]
    order = np.lexsort((start, doc, place))
    new = np.ones(len(order), bool)
    new[1:] = np.diff(place[order]) != 0
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeated = np.empty(len(order), bool)
    repeated[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    # Neighbouring windows join to one stretch.
    hit = np.flatnonzero(repeated)
    apart = np.flatnonzero((np.diff(hit) != 1) | (np.diff(passage[hit]) != 0)) + 1
    heads, tails = hit[np.append(0, apart)[:len(hit)]], hit[np.append(apart - 1, len(hit) - 1)[:len(hit)]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (key[heads], start[heads], start[tails] - start[heads] + window)],
                                      ["key", "start", "length"])


def _search(passages: DataFrame, window: int) -> DataFrame:
    """Search merged passages shard by shard; those with the same anchor share a shard."""

    def with_company(table: pa.Table) -> pa.Table:
        """Without passages that are the only one with their anchor."""
        _, group, sizes = np.unique(table.column("anchor").to_numpy(), return_inverse=True, return_counts=True)
        return table.filter(pa.array(sizes[group] > 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            anchor = held.column("anchor").to_numpy()
            # Passages of the last anchor may go on in the next batch.
            ready = int(np.searchsorted(anchor, anchor[-1]))
            if ready >= PASSAGES_AT_ONCE:
                held, last = held.slice(ready), with_company(held.slice(0, ready))
                if last.num_rows:
                    yield _found_earlier(last, window)
        if held is not None and (last := with_company(held)).num_rows:
            yield _found_earlier(last, window)

    return passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "key long, start long, length long")


def _repeats(passages: DataFrame) -> DataFrame:
    """Those that equal an earlier one in ``passage``, as stretches."""
    place = F.struct("doc", "start")
    return (give_back(passages, "passage", F.xxhash64("doc", "start"), first=F.min(place))
            .where(place > F.col("first")).select("key", "start", "length"))


def _single_windows(passages: DataFrame, window: int) -> DataFrame:
    """Every window of the passages as a passage of its own."""
    cut = F.transform(F.sequence(F.lit(0), (F.octet_length("codes") / 8).cast("int") - window),
                      lambda i: F.xxhash64("anchor", F.substring("codes", i * 8 + 1, F.lit(8 * window))))
    return passages.select("key", "doc", F.col("start").alias("from"), F.posexplode(cut).alias("offset", "passage")).select(
        "key", "doc", (F.col("from") + F.col("offset")).alias("start"), F.lit(window).cast("long").alias("length"), "passage")


def remove_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text",
                   most_passages: int = PASSAGES_AT_ONCE) -> DataFrame:
    """The documents' texts without words in windows that occur earlier.

    One row per document: its id, ``n_words``, ``n_removed`` and ``text``, the words left, joined
    by spaces. Earlier means in a document with a smaller id, null last, or further up in the same one;
    windows are judged on the texts as given. A null text has no words. Ids are
    whole numbers; rows with the same id are not earlier than each other. ``most_passages`` bounds
    the different passages around one anchor that a task searches; it does not change the result.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("long"), last).alias("doc"),
                       F.col(text_column).cast("string").alias("text")).withColumn("key", F.xxhash64("doc", "text"))
    owners = _anchors_of_documents(rows, window)
    shared = saved(owners.groupBy("anchor").agg(F.min("owner").alias("a"), F.max("owner").alias("b")).where("a < b").select("anchor"))
    passages = saved(_passages(rows, window, *bloom_bitmaps(shared, "anchor", shared.count())))

    whole = give_back(passages.where("anchor is null").select("key", "doc", "content", "start", "length"), "content", F.col("doc"),
                      first=F.min("doc")).where((F.col("doc") > F.col("first")) & (F.col("length") >= window))
    parts = passages.where("anchor is not null")
    order = F.struct("doc", "start", "key")
    equal = _repeats(parts.select("key", "doc", "start", "length", F.xxhash64("anchor", "codes").alias("passage")))
    merged = saved(parts.groupBy("anchor", "codes").agg(F.min(order).alias("first")).select("anchor", "codes", "first.*"))
    # An anchor with too many passages for one task has their windows compared by hash instead.
    crowded = saved(merged.groupBy("anchor").count().where(F.col("count") > most_passages).select("anchor"))
    if crowded.count() <= BROADCAST_ANCHORS:
        crowded = F.broadcast(crowded)
    split = _repeats(_single_windows(merged.join(crowded, "anchor", "left_semi"), window))
    searched = _search(merged.join(crowded, "anchor", "left_anti"), window)
    removed = saved(whole.select("key", "start", "length").unionByName(equal).unionByName(split).unionByName(searched).groupBy("key")
                    .agg(F.collect_set(F.struct("start", "length")).alias("stretches")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, texts = [], [], []
            for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist(), strict=True):
                tokens = (text.as_py() or b"").split()
                counts.append(len(tokens))
                if found:
                    stays = np.ones(len(tokens), bool)
                    for stretch in found:
                        stays[stretch["start"]:stretch["start"] + stretch["length"]] = False
                    tokens = list(compress(tokens, stays.tolist()))
                gone.append(counts[-1] - len(tokens))
                texts.append(b" ".join(tokens).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(texts, pa.string())], ["id", "n_words", "n_removed", "text"])

    # Texts that surely lose nothing are not shuffled.
    may_lose = bloom_filter(removed.select("key"), "key", removed.count())
    flagged = rows.select("id", "text", "key").withColumn("may_lose", may_lose(F.col("key")))
    losing = flagged.where("may_lose").join(removed, "key", "left").select("id", "text", "stretches")
    whole_rows = flagged.where("not may_lose").select("id", "text", F.lit(None).cast(removed.schema["stretches"].dataType).alias("stretches"))
    kind = docs.schema[id_column].dataType.simpleString()
    return losing.unionByName(whole_rows).mapInArrow(
        strip, f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_column)
