"""Secrets in texts, alone or as parts that only together give access.

Assignments of passwords and keys, access key ids and long hexadecimal strings are
reported wherever they occur. Weaker signs are not: a user name, a random-looking string
or the address of a service is reported only if a complementary part lies in the same
scope and at most ``REACH`` away. Scopes are overlapping stretches of text; a part joins the scopes its interval
lies in, and parts are only compared within them. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import saved
from ledgerlens.llm.text import as_text, sums_before

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "user", "random", "endpoint")

#: Pattern by kind, and the fewest characters of its last group.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    # Shorter runs are left out by the pattern, as nearly every word holds some.
    "hex": (r"([0-9a-f]{24,})", 24),
}
WEAK = {
    "user": (r"""\b(?i:user(?:_?name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._+-]+)""", 3),
    "random": (r"(?<![A-Za-z0-9+/=])((?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])"
               r"[A-Za-z0-9+/]{32,}={0,2})", 32),
    "endpoint": (r"""\b((?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?)://[^\x00-\x20"'<>]+)""", 10),
}
#: Kinds that grant access, and kinds that say to whom or to what.
SECRETS = ("assign", "hex", "random")
PARTNERS = ("access", "user", "endpoint")

#: Code points between parts that belong together, at most.
REACH = 200


def _matches(text: Column, kind: str, pattern: str, least: int) -> Column:
    """The leftmost non-overlapping matches as spans, without those whose last group is too short."""
    whole = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    part = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(2))
    lengths = F.transform(whole, lambda m: F.char_length(m).cast("long"))
    # What lies between the matches gives their places.
    gaps = F.transform(F.slice(F.split(text, pattern), F.lit(1), F.size(whole)), lambda g: F.char_length(g).cast("long"))
    starts = F.zip_with(sums_before(lengths), F.zip_with(sums_before(gaps), gaps, lambda a, b: a + b), lambda a, b: a + b)
    spans = F.zip_with(starts, F.zip_with(lengths, part, lambda n, p: F.struct(n.alias("n"), p.alias("p"))), lambda s, m: F.struct(
        s.alias("start"), F.lit(KINDS.index(kind)).alias("number"), (s + m["n"]).alias("end"), F.char_length(m["p"]).alias("size")))
    kept = F.transform(F.filter(spans, lambda s: s["size"] >= least),
                       lambda s: F.struct(s["start"].alias("start"), s["number"].alias("number"), s["end"].alias("end")))
    none = F.array().cast("array<struct<start: bigint, number: int, end: bigint>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), kept).otherwise(none)


def _kinds(names: tuple[str, ...]) -> list[int]:
    return [KINDS.index(n) for n in names]


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its id and ``spans``: kind, start and end of each find.

    Positions count code points from 0, the end is exclusive; spans come by start and then
    in the order of ``KINDS``. A null text has none. Spans of one kind do not overlap.
    """
    text = as_text(text_column)
    spans = {kind: _matches(text, kind, *rule) for kind, rule in (STRONG | WEAK).items()}
    found = saved(docs.select(
        F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.concat(*[spans[k] for k in STRONG]).alias("strong"), F.concat(*[spans[k] for k in WEAK]).alias("weak")))

    scopes = F.sequence(F.floor(F.col("part.start") / REACH), F.floor(F.col("part.end") / REACH) + 1)
    parts = (
        found.where(F.size("weak") > 0).select("row", F.explode(F.concat("strong", "weak")).alias("part"))
        .select("row", "part", F.explode(scopes).alias("scope"))
    )
    others = parts.select(F.col("row").alias("other_row"), F.col("scope").alias("other_scope"), F.col("part").alias("other"))
    number, other = F.col("part.number"), F.col("other.number")
    completes = (number.isin(_kinds(SECRETS)) & other.isin(_kinds(PARTNERS))) | (number.isin(_kinds(PARTNERS)) & other.isin(_kinds(SECRETS)))
    near = (F.col("other.start") <= F.col("part.end") + REACH) & (F.col("part.start") <= F.col("other.end") + REACH)
    linked = (
        parts.where(number.isin(_kinds(tuple(WEAK))))
        .join(others, (F.col("row") == F.col("other_row")) & (F.col("scope") == F.col("other_scope")) & completes & near, "left_semi")
        .groupBy("row").agg(F.collect_set("part").alias("linked"))
    )
    every = F.sort_array(F.concat("strong", F.coalesce("linked", F.array().cast(found.schema["weak"].dataType))))
    names = F.array(*map(F.lit, KINDS))
    return found.join(linked, "row", "left").select(F.col("id").alias(id_column), F.transform(every, lambda s: F.struct(
        F.element_at(names, s["number"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
