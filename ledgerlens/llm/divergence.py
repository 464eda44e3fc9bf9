"""How the sources of each language differ in the words they use.

Documents become sparse counts of their terms, which tasks add up by language and source before
anything is shuffled. Each group of documents then gives every term of its language a smoothed share in
parts per billion. Two sources are compared by the chi-square-like sum of (p - q)^2 / q over
all terms. Terms that neither source has need no evaluation of their own, so the work
follows the counts above zero. All shares and sums are exact integers. No vocabulary
is ever held in one place, as it grows with the documents.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import saved
from ledgerlens.llm.text import as_text

BILLION = 1_000_000_000
FEWEST_DOCUMENTS = 3
MOST_TERMS = 200
#: Counts that a task holds before it passes them on.
COUNTS_HELD = 1_000_000
#: Texts counted at once.
TEXTS_AT_ONCE = 512

#: For each byte of UTF-8: letters in lower case, bytes outside ASCII as they are, all others as a space.
_LETTERS = bytes(b if b > 127 or chr(b) in string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))


def _count(numbers: dict[tuple[str, str], int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step that counts terms, and documents with them, for each numbered group of language and source."""

    def passed_on(held: dict[int, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for number, (counts, documents) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), number, np.int32)), pa.array(list(counts), pa.binary()).cast(pa.string()),
                 pa.array(list(counts.values()), pa.int64()), pa.array([documents[t] for t in counts], pa.int64())],
                ["number", "term", "count", "documents"])
        held.clear()

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[Counter, Counter]] = {}
        for batch in chain.from_iterable((b.slice(i, TEXTS_AT_ONCE) for i in range(0, len(b), TEXTS_AT_ONCE)) for b in batches):
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            texts = batch.column(2).cast(pa.binary())
            for lang, source, text in zip(langs, sources, texts, strict=True):
                terms = text.as_py().translate(_LETTERS).split()
                counts, documents = held.setdefault(numbers[lang, source], (Counter(), Counter()))
                counts.update(terms)
                documents.update(set(terms))
            if sum(len(counts) for counts, _ in held.values()) > COUNTS_HELD:
                yield from passed_on(held)
        yield from passed_on(held)

    return step


def term_counts(docs: DataFrame, numbers: dict[tuple[str, str], int], fewest_documents: int) -> DataFrame:
    """The terms in at least so many documents of their language: ``lang``, ``term``, ``in_lang`` and ``held``.

    ``docs`` has columns lang, source and text without nulls; ``numbers`` has a number for each language and source.
    ``held`` lists the counts by number, and ``in_lang`` is their sum. A term is a run of letters and of
    characters outside ASCII, with A-Z in lower case.
    """
    langs = docs.sparkSession.createDataFrame([(n, lang) for (lang, _), n in numbers.items()], "number int, lang string")
    counted = docs.select("lang", "source", "text").mapInArrow(_count(numbers), "number int, term string, count long, documents long")
    # One exchange serves both steps.
    by_source = counted.join(F.broadcast(langs), "number").repartition("lang", "term").groupBy("lang", "term", "number").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    return by_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("number", "count")).alias("held"), F.sum("count").alias("in_lang"), F.sum("documents").alias("documents"),
    ).where(F.col("documents") >= fewest_documents).drop("documents")


def _share(count: Column, size: Column) -> Column:
    """One more than the count's smoothed share of ``size``, in parts per billion."""
    wide = "decimal(38,0)"
    return 1 + F.call_function("div", (count + 1).cast(wide) * F.lit(BILLION).cast("decimal(10,0)"), size.cast(wide))


def _gap(p, q):
    return (p - q) * (p - q) // q


def _shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """As :func:`_share`, by long division, so that large counts do not overflow."""
    share, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // sizes
        rest = rest % sizes
    return share + 1


def _pair_sums(terms: np.ndarray, groups: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For groups a and b of one language, the sum over the terms of (p_a - p_b)^2 / p_b.

    The first three arrays hold the counts above zero, sorted by group; terms are numbered from 0.
    """
    shares, none = _shares(counts, sizes[groups]), _shares(np.zeros_like(sizes), sizes)
    number = int(terms.max()) + 1
    present, first = np.unique(groups, return_index=True)
    sums = np.zeros((len(sizes), len(sizes)), np.int64)
    for a in range(len(sizes)):
        own = groups == a
        p = np.full(number, none[a])
        p[terms[own]] = shares[own]
        # As if no other group had any of the terms, then what changes for those it has.
        sums[a] = (number - own.sum()) * _gap(none[a], none)
        for b in range(len(sizes)):
            sums[a, b] += _gap(shares[own], none[b]).sum()
        change = _gap(p[terms], shares) - _gap(p[terms], none[groups])
        sums[a, present] += np.add.reduceat(change, first)
    return sums


def _compare(langs: list[np.ndarray], sizes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step that reads terms with their counts by group and gives sums for pairs of groups.

    ``langs`` lists the numbers of each language's groups, ``sizes`` the denominators of all groups.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(g), len(g)), np.int64) for g in langs]
        lang_of, place = np.zeros(len(sizes), int), np.zeros(len(sizes), int)
        for i, members in enumerate(langs):
            lang_of[members], place[members] = i, np.arange(len(members))
        for batch in batches:
            held = batch.column(0)
            terms = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy()))
            groups, counts = (held.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for i in np.unique(lang_of[groups]):
                here = np.flatnonzero(lang_of[groups] == i)
                here = here[np.argsort(groups[here], kind="stable")]
                numbered = np.unique(terms[here], return_inverse=True)[1]
                totals[i] += _pair_sums(numbered, place[groups[here]], counts[here], sizes[langs[i]])
        for members, total in zip(langs, totals, strict=True):
            a, b = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(members[a], pa.int32()), pa.array(members[b], pa.int32()), pa.array(total[a, b])], ["a", "b", "value"])

    return step


def audit_sources(docs: DataFrame, fewest_documents: int = FEWEST_DOCUMENTS, most_terms: int = MOST_TERMS,
                  text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """What sets each source apart from the other sources, and from all documents, of its language.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the items are the other
    sources, with how far this one is from each; in part ``term`` they are the terms that it uses more
    than its language does, at most ``most_terms`` of them. Larger values come first, then smaller items. Null texts,
    languages and sources count as empty. Sources without terms are compared too. The
    names of all groups of documents pass the driver, fewer than the pairs in the result.
    """
    docs = docs.select(as_text(lang_column).alias("lang"), as_text(source_column).alias("source"), as_text(text_column).alias("text"))
    names = sorted(tuple(row) for row in docs.select("lang", "source").distinct().collect())
    per_term = saved(term_counts(docs, {name: i for i, name in enumerate(names)}, fewest_documents))
    used = per_term.select("lang", "term", "in_lang", F.explode("held").alias("x")).select("lang", "term", "in_lang", "x.*")
    in_lang = {row["lang"]: (row["terms"], row["words"]) for row in per_term.groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("words")).collect()}
    in_source = dict(map(tuple, used.groupBy("number").agg(F.sum("count")).collect()))
    sizes = [(i, *name, in_source.get(i, 0) + in_lang.get(name[0], (0, 0))[0], sum(in_lang.get(name[0], (0, 0)))) for i, name in enumerate(names)]
    groups = docs.sparkSession.createDataFrame(sizes, "number int, lang string, source string, size long, lang_size long")
    by_lang = [np.array([i for i, name in enumerate(names) if name[0] == lang]) for lang in sorted({name[0] for name in names})]

    partial = per_term.select("held").mapInArrow(
        _compare(by_lang, np.array([row[3] for row in sizes], np.int64)), "a int, b int, value long")
    distances = partial.groupBy("a", "b").agg(F.sum("value").alias("value"))
    one, other = groups.select("lang", "source", F.col("number").alias("a")), groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = one.join(other, "lang").where("a <> b").join(distances, ["a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    shares = used.drop("lang").join(groups, "number").withColumns(
        {"p": _share(F.col("count"), F.col("size")), "q": _share(F.col("in_lang"), F.col("lang_size"))})
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= most_terms))
