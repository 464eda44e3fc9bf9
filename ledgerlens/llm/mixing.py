"""Mixing sources of documents to target weights by Sainte-Lague apportionment.

The mix is made of blocks of equally many words. Sources get blocks by highest
quotients (target / 1, / 3, / 5 ...). The words of a source's blocks go in the same way to its shards,
over which a seeded hash spreads its documents; a shard may be smaller than a block. A shard gives every document as often as its quota covers
all its words, and the first blocks in the order of the hash once more.

What is decided for a shard is a place in the hash order, so documents look up
their share by source and shard and are not shuffled themselves.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import saved
from ledgerlens.llm.text import as_text, words

BLOCK_WORDS = 32
DOCS_PER_SHARD = 2000
MAX_SHARDS = 4096


def apportion(votes: list[int], seats: int) -> list[int]:
    """Seats by highest quotients votes/1, votes/3, votes/5 ...; ties go to the earlier party.

    The seats' number is found by halving on the smallest quotient that still
    wins a seat, so the work does not grow with the number of seats.
    """
    def won(quotient: float) -> list[int]:
        return [int((v / quotient + 1) // 2) for v in votes]

    if not seats or not sum(votes):
        return [0] * len(votes)
    low, high = sum(votes) / (4 * (seats + len(votes))), 2.0 * max(votes)
    for _ in range(200):
        middle = (low + high) / 2
        if not low < middle < high:
            break
        low, high = (middle, high) if sum(won(middle)) >= seats else (low, middle)
    result = won(high)
    # Parties tied at the last quotient.
    for party in sorted(range(len(votes)), key=lambda p: (-votes[p] / (2 * result[p] + 1), p))[:seats - sum(result)]:
        result[party] += 1
    return result


def targets(sizes: list[int], weights: list[int], share: float, most_repeats: int) -> list[float]:
    """Words to take from each source.

    The sources take the weights in turn and share ``share`` times all words by
    them. No target exceeds ``most_repeats`` times its source's size; what is cut off goes to the
    others by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    result = [0.0] * len(sizes)
    rest, left = min(share, most_repeats) * sum(sizes), sum(weight)
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weight[i]):
        result[i] = min(most_repeats * sizes[i], rest * weight[i] / left)
        rest -= result[i]
        left -= weight[i]
    return result


def _whole_ends(ends: pd.DataFrame) -> pd.DataFrame:
    """A source's shards with the partial last place of each taken whole or not at all.

    What one shard takes too much or too little goes on to the next, so a source misses its
    target by half of one such place at most, however many shards it has.
    """
    ends = ends.sort_values("shard", ignore_index=True)
    owed, parts = 0.0, []
    for part, size in zip(ends["part"], ends["end_words"], strict=True):
        owed += part * size
        parts.append(float(2 * owed > size > 0))
        owed -= parts[-1] * size
    return ends.assign(part=parts)


def _mix(rows: DataFrame, place: Column, source: str, size: Column, weights: list[int], share: float,
         most_repeats: int, shards: int, whole: bool = False) -> DataFrame:
    """``rows`` with the columns size, source_size, target and taken; ``whole`` takes no row in part."""
    rows = rows.withColumns({"place": place, "shard": F.pmod(place, F.lit(shards)), "size": size.cast("long")})
    places = saved(rows.groupBy(F.col(source).alias("source"), "shard", "place").agg(F.sum("size").alias("words")))
    cells = places.groupBy("source", "shard").agg(F.sum("words").alias("words"))

    def share_out(sources: pd.DataFrame) -> pd.DataFrame:
        """Targets and blocks of all sources, one row each: code-point order, null last."""
        sources = sources.sort_values("source", na_position="last", ignore_index=True)
        sizes = sources["source_size"].tolist()
        sources["target"] = targets(sizes, weights, share, most_repeats)
        sources["blocks"] = apportion(sources["target"].tolist(), round(sources["target"].sum() / BLOCK_WORDS))
        return sources

    def share_out_shards(shards_of_source: pd.DataFrame) -> pd.DataFrame:
        found = shards_of_source.sort_values("shard", ignore_index=True)
        quota = apportion(found["words"].tolist(), int(found["blocks"].iloc[0]) * BLOCK_WORDS)
        found["quota"] = [min(q, most_repeats * w) for q, w in zip(quota, found["words"], strict=True)]
        return found.drop(columns=["blocks"])

    by_source = "source string, source_size long, target double"
    sources = cells.groupBy("source").agg(F.sum("words").alias("source_size")) \
        .groupBy().applyInPandas(share_out, f"{by_source}, blocks long")
    quotas = (
        cells.alias("c").join(sources.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
        .select("s.*", "shard", "words").groupBy("source")
        .applyInPandas(share_out_shards, f"{by_source}, shard long, words long, quota long")
        .withColumn("times", F.expr("if(words > 0, quota div words, 0)"))
        .withColumn("rest", F.col("quota") - F.col("times") * F.col("words"))
    )
    # The place in the hash order where the last, partial round of a shard ends.
    before = Window.partitionBy("source", "shard").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ends = places.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    plan = (
        quotas.alias("q").join(ends.alias("e"), F.col("q.source").eqNullSafe(F.col("e.source"))
                               & (F.col("q.shard") == F.col("e.shard")) & (F.col("before") < F.col("rest"))
                               & (F.col("rest") <= F.col("before") + F.col("e.words")), "left")
        .select("q.source", "q.shard", "source_size", "target", "times", F.col("place").alias("end"),
                F.col("e.words").alias("end_words"), ((F.col("rest") - F.col("before")) / F.col("e.words")).alias("part"))
        # Where the quota ends between two rounds, it ends before all places. Nulls would turn places to floats in pandas.
        .fillna({"end_words": 0, "part": 0.0}).withColumn("end", F.coalesce("end", F.lit(-1 << 63)))
    )
    if whole:
        plan = plan.groupBy("source").applyInPandas(_whole_ends, plan.schema)
    plan = plan.withColumnsRenamed({"source": "_source", "shard": "_shard"})
    once_more = (
        F.when(F.col("place") < F.col("end"), F.col("size"))
        .when(F.col("place") == F.col("end"), F.floor(F.col("size") * F.col("part") + 1e-6)).otherwise(0)
    )
    return (
        rows.join(plan, F.col(source).eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
        .withColumn("taken", (F.col("times") * F.col("size") + once_more).cast("long"))
        .drop("_source", "_shard", "shard", "place", "times", "end", "end_words", "part")
    )


def mix_shares(docs: DataFrame, weights: list[int], share: float, most_repeats: int = 2, seed: int = 7,
               id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """What the mix takes of each document: one row with its id, ``size``, ``source_size``, ``target`` and ``taken``.

    Sizes are in words and ``taken`` counts repeats; ``target`` is that of the
    document's source. A null text has no words, and null is a source of its own.
    No document is taken more than ``most_repeats`` times. The same input and seed give
    the same mix; rows with the same id share alike.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("origin"),
                       F.col(text_column).alias("text"))
    mixed = _mix(rows, F.xxhash64(F.lit(seed), "id"), "origin", F.size(words(as_text("text"))), weights, share,
                 most_repeats, _shards(docs))
    return mixed.select(F.col("id").alias(id_column), "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, weights: list[int], share: float, most_repeats: int = 2, seed: int = 7,
                  id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                  whole: bool = False) -> DataFrame:
    """The mix itself: the documents' columns, with a row for each time a document is taken.

    Documents and amounts are those of :func:`mix_shares`. Where a document is taken in
    part, its text ends after that many words. With ``whole``, every text stays as it is, and a
    source comes as near to its target as whole documents allow.
    """
    # Positional names keep the documents' own columns from clashing with those added here.
    columns = docs.columns
    name = {c: f"c{i}" for i, c in enumerate(columns)}
    text = as_text(name[text_column])
    # Whole documents without an id, or with the same one, are taken or left one by one.
    place = F.xxhash64(F.lit(seed), name[id_column], *([text] if whole else []))
    mixed = _mix(docs.toDF(*name.values()), place, name[source_column], F.size(words(text)), weights, share, most_repeats,
                 _shards(docs), whole)
    times = F.expr("taken div greatest(size, 1L)")
    if whole:
        return (mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), times.cast("int"))))
                .select(*name.values()).toDF(*columns))
    part = F.col("taken") - times * F.col("size")
    copies = F.concat(F.array_repeat(F.col("size"), times.cast("int")),
                      F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")))
    cut = F.when(F.col("copy") == F.col("size"), F.col(name[text_column])).otherwise(
        F.concat_ws(" ", F.slice(words(text), F.lit(1), F.greatest(F.col("copy").cast("int"), F.lit(1)))))
    return (mixed.withColumn("copy", F.explode(copies)).withColumn(name[text_column], cut)
            .select(*name.values()).toDF(*columns))


def _shards(docs: DataFrame) -> int:
    return min(MAX_SHARDS, docs.count() // DOCS_PER_SHARD + 1)
