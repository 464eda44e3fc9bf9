"""Filtering texts by quality rules whose reliability is estimated without labels.

Each rule votes good, bad or nothing on a text. A latent-class model fitted by
expectation-maximisation to how often each combination of votes occurs over the whole
corpus tells how likely each vote is on good and on bad texts, and so how likely a text with
given votes is good. Some plain limits reject a text whatever the votes.
Everything that touches texts runs on DataFrame functions; only the table of vote
combinations, at most 3 to the number of rules, reaches the driver.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import saved
from ledgerlens.llm.text import as_text, words

SYMBOLS = "[#*$%&|<>]"
#: Words of a window that counts as repeated when the text has it twice.
WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Rule: measure, then the bounds within which it votes good and beyond which it votes bad.
RULES = {
    "symbols per word": ("n_symbols / n_words", (None, 0.01), (None, 0.1)),
    "characters per word": ("word_chars / n_words", (4, 7), (2.5, 12)),
    "capitals per character": ("n_capitals / word_chars", (None, 0.1), (None, 0.3)),
    "exclamation marks per word": ("n_exclamations / n_words", (None, 0.02), (None, 0.2)),
    "repeated lines per line": ("n_dup_lines / n_lines", (None, 0.05), (None, 0.3)),
    "repeated words per word": ("n_repeat_words / n_words", (None, 0.05), (None, 0.2)),
    "lines that end like sentences": ("n_ended_lines / n_lines", (0.9, None), (0.5, None)),
}
ROUNDS = 50


def _removed(text: Column, pattern: str) -> Column:
    """How many code points of the text match."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")


def _with_measures(rows: DataFrame, text_column: str) -> DataFrame:
    """Add the measures of each text; the column names must be free."""
    text = as_text(text_column)
    rows = rows.withColumn("words", words(text)).withColumn("lines", F.filter(
        F.transform(F.split(text, "\n"), lambda line: F.struct(
            line.alias("line"), F.right(F.rtrim(line, F.lit(" \t\v\f\r")), F.lit(1)).alias("end"))),
        lambda x: x["end"] != ""))
    # A hash for each window of words. Texts without repeated windows, nearly all, need no more.
    rows = rows.withColumn("windows", F.slice(
        F.transform("words", lambda _, i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])),
        F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    rows = rows.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    same = lambda x, i: F.coalesce(F.get("sorted", i)["hash"] == x["hash"], F.lit(False))
    rows = rows.withColumn("repeats", F.sort_array(F.transform(
        F.filter("sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])))
    # Each repeated window covers its words up to the next one.
    covered = F.aggregate(
        F.zip_with("repeats", F.slice("repeats", F.lit(2), F.size("repeats")),
                   lambda at, following: F.coalesce(F.least(following - at, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        "n_symbols": _removed(text, SYMBOLS),
        "n_capitals": _removed(text, "[A-Z]+"),
        "n_exclamations": _removed(text, "!"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct(F.transform("lines", lambda x: x["line"])))).cast("long"),
        "n_ended_lines": F.size(F.filter("lines", lambda x: x["end"].isin(*".!?:;\"'"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
    }).drop("words", "lines", "windows", "sorted", "repeats")


def _outside(value: Column, bounds: tuple[float | None, float | None]) -> Column:
    low, high = bounds
    return (value < low if low is not None else F.lit(False)) | (value > high if high is not None else F.lit(False))


def _votes() -> Column:
    """An array with 1, -1 or 0 (no opinion) for each rule."""
    votes = []
    for measure, good, bad in RULES.values():
        top, bottom = measure.split(" / ")
        value = F.col(top) / F.greatest(F.col(bottom), F.lit(1))
        votes.append(F.when(_outside(value, bad), -1).when(_outside(value, good), 0).otherwise(1))
    return F.array(*votes)


def _failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def vote_weights(combinations: list[tuple[list[int], int]]) -> tuple[float, list[list[float]]]:
    """What each vote says about a text: log odds of good against bad.

    ``combinations`` are votes with how often they occur. Returns the log odds before any vote
    and, for each rule, those of the votes -1, 0 and 1. A rule is judged on the texts it votes on; its silence (0)
    says nothing. The first guess takes a text for bad if any rule says so.
    """
    good = [0.1 if -1 in votes else 0.9 for votes, _ in combinations]
    start, weights = 0.0, [[0.0] * 3 for _ in RULES]
    for _ in range(ROUNDS):
        mass = [sum(n * p for (_, n), p in zip(combinations, side, strict=True)) + 1
                for side in (good, [1 - p for p in good])]
        start = log(mass[0] / mass[1])
        for rule, weight in enumerate(weights):
            held = {vote: [(n, p) for (votes, n), p in zip(combinations, good, strict=True) if votes[rule] == vote] for vote in (-1, 1)}
            seen = {vote: (sum(n * p for n, p in texts) + 0.5, sum(n * (1 - p) for n, p in texts) + 0.5) for vote, texts in held.items()}
            voted = [seen[-1][side] + seen[1][side] for side in (0, 1)]
            for vote, (among_good, among_bad) in seen.items():
                weight[vote + 1] = log(among_good / voted[0]) - log(among_bad / voted[1])
        odds = [start + sum(w[v + 1] for w, v in zip(weights, votes, strict=True)) for votes, _ in combinations]
        good = [1 / (1 + 2.718281828459045 ** -max(-50.0, min(50.0, o))) for o in odds]
    return start, weights


def _probability(measured: DataFrame) -> Column:
    """The probability that a text with these measures is good, learnt from all ``measured`` texts."""
    counted = measured.where(~_failed()).groupBy(_votes().alias("votes")).count().collect()
    start, weights = vote_weights(sorted((row["votes"], row["count"]) for row in counted))
    odds = F.lit(start)
    for rule, weight in enumerate(weights):
        odds = odds + F.element_at(F.array(*map(F.lit, weight)), F.get(_votes(), F.lit(rule)) + 2)
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its id, measures, ``failed``, ``probability`` and ``kept``.

    ``failed`` texts have fewer than ten words or over a fifth of their words in repeated
    windows; the others are kept if more likely good than bad. A null text has no words.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    measured = saved(_with_measures(rows, "text").drop("text"))
    return (measured.withColumn("probability", _probability(measured)).withColumn("failed", _failed())
            .withColumn("kept", ~F.col("failed") & (F.col("probability") > 0.5)).withColumnRenamed("id", id_column))


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that :func:`judge_quality` keeps, all columns unchanged."""
    measured = saved(_with_measures(docs.select(F.col(text_column).alias("text")), "text").drop("text"))
    # Positional names keep the documents' own columns from clashing with the measures.
    columns = docs.columns
    rows = _with_measures(docs.toDF(*[f"c{i}" for i in range(len(columns))]), f"c{columns.index(text_column)}")
    # Filters on a column move below the steps that make it, copying them each time; the row number keeps this one in place.
    rows = rows.withColumns({"good": ~_failed() & (_probability(measured) > 0.5), "row": F.monotonically_increasing_id()})
    return rows.where("good and row >= 0").select(*[f"c{i}" for i in range(len(columns))]).toDF(*columns)
