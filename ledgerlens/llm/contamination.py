"""Finding and removing passages of benchmark items in training texts.

Every run of ten words of an item is looked for; an item with fewer words is looked for
as a whole. The runs form a hash set that all tasks receive. Texts are scanned in
chunks of half a run, as any run of ten words covers one of a text's chunks of five. Only in
texts with a chunk that an item has too are the runs themselves looked up, by their exact
words. Everything runs on DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bloom import bloom_filter
from ledgerlens.llm.shared import saved
from ledgerlens.llm.text import as_text

#: What lies between words: all of ASCII but letters and digits.
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
RUN_WORDS = 10
#: A larger table than this is not sent to all tasks but joined by a shuffle.
MOST_BROADCAST_BYTES = 32 << 20


def _words(text: Column) -> Column:
    """The words as they stand."""
    parts = F.split(text, f"[{GAP}]+")
    first = F.when(F.get(parts, F.lit(0)) == "", 1).otherwise(0)
    last = F.when(F.element_at(parts, -1) == "", 1).otherwise(0)
    return F.slice(parts, first + 1, F.greatest(F.size(parts) - first - last, F.lit(0)))


def _joined(words: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _places(count: Column) -> Column:
    """The numbers from 0 up to ``count``, exclusive."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def _sent_if_small(table: DataFrame, size: Column) -> DataFrame:
    """``table``, sent to all tasks if the sizes of its rows add up to little enough."""
    total = table.agg(F.sum(size + 64)).first()[0] or 0
    return F.broadcast(table) if total <= MOST_BROADCAST_BYTES else table


def benchmark_runs(benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Distinct runs of the items' words: ``run``, its ``length`` and the ids of its ``items`` as strings."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), _words(as_text(text_column)).alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(RUN_WORDS))).where("length > 0")
    runs = items.withColumn("at", F.explode(_places(F.size("words") - F.col("length") + 1)))
    return (runs.groupBy(_lower(_joined("words", F.col("at"), F.col("length"))).alias("run"), "length")
            .agg(F.collect_set("item").alias("items")))


def _half(length: int) -> int:
    return (length + 1) // 2


def _chunk_hash(chunk: Column, length: int) -> Column:
    # All letters in lower case, which is fast; runs are compared exactly afterwards.
    return F.xxhash64(F.lower(chunk), F.lit(length))


def _known_chunks(runs: DataFrame, lengths: list[int]) -> DataFrame:
    """Hashes of all chunks in the runs of each length."""

    def chunks(length: int) -> Column:
        return F.transform(_places(F.lit(length - _half(length) + 1)),
                           lambda i: _chunk_hash(_joined("words", i, F.lit(_half(length))), length))

    none = F.array().cast("array<long>")
    of_length = F.coalesce(*[F.when(F.col("length") == n, chunks(n)) for n in lengths], none)
    return runs.select("length", F.split("run", " ").alias("words")).select(F.explode(of_length).alias("hash")).distinct()


def _scan(rows: DataFrame, benchmark: DataFrame, item_column: str, item_text_column: str) -> tuple[DataFrame, DataFrame]:
    """Look for runs of ``benchmark`` in ``rows`` with columns ``id`` and ``text``.

    Returns ``id``, ``digest`` and ``n_words`` of each row, and the ``hits`` by ``digest`` of the texts that have any.
    """
    runs = saved(benchmark_runs(benchmark, item_column, item_text_column))
    lengths = sorted(row["length"] for row in runs.select("length").distinct().collect())
    known = saved(_known_chunks(runs, lengths))
    text = as_text("text")

    def chunks(length: int) -> Column:
        return F.transform(_places(F.floor(F.size("words") / _half(length))),
                           lambda i: _chunk_hash(_joined("words", i * _half(length), F.lit(_half(length))), length))

    # A null stands for the text itself, so that it stays when no chunk is known.
    entries = rows.select(F.monotonically_increasing_id().alias("row"), "id", F.md5(text).alias("digest"), _words(text).alias("words")).select(
        "row", "id", "digest", F.size("words").cast("long").alias("n_words"),
        F.explode(F.concat(F.array(F.lit(None).cast("long")), *map(chunks, lengths))).alias("hash"))
    scanned = saved(
        entries.join(_sent_if_small(known.withColumn("known", F.lit(True)), F.lit(16)), "hash", "left").where("hash is null or known")
        .groupBy("row").agg(F.first("id").alias("id"), F.first("digest").alias("digest"), F.first("n_words").alias("n_words"),
                            F.bool_or("known").alias("suspect")))

    if not lengths:
        none = F.array().cast("array<struct<start: int, length: int, items: array<string>>>")
        return scanned, scanned.where("false").select("digest", none.alias("hits"))

    suspects = scanned.where("suspect").select(F.xxhash64("digest").alias("hash"))
    may_hit = bloom_filter(suspects, "hash", suspects.count())
    near = rows.select(F.md5(text).alias("digest"), text.alias("text")).where(may_hit(F.xxhash64("digest")))

    def runs_of(length: int) -> Column:
        return F.transform(_places(F.size("words") - length + 1), lambda at: F.struct(
            at.alias("start"), F.lit(length).alias("length"), _lower(_joined("words", at, F.lit(length))).alias("run")))

    size = F.octet_length("run") + F.octet_length(F.array_join("items", "")) + 16 * F.size("items")
    found = (near.select("digest", _words(F.col("text")).alias("words")).select("digest", F.explode(F.concat(*map(runs_of, lengths))).alias("at"))
             .select("digest", "at.*").join(_sent_if_small(runs.drop("length"), size), "run"))
    hits = found.groupBy("digest").agg(F.sort_array(F.collect_set(F.struct("start", "length", "items"))).alias("hits"))
    return scanned, saved(hits)


def _hit_words() -> Column:
    """How many words lie in at least one hit."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))

    def add(so_far: Column, hit: Column) -> Column:
        end = hit["start"] + hit["length"]
        new = F.greatest(end - F.greatest(so_far["end"], hit["start"]), F.lit(0))
        return F.struct((so_far["total"] + new).alias("total"), F.greatest(so_far["end"], end).alias("end"))

    return F.coalesce(F.aggregate("hits", start, add, lambda x: x["total"]), F.lit(0)).cast("long")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit``, ``items`` and ``hits``.

    ``n_hit`` words lie in a run that ``benchmark`` has too, ``items`` are the ids of the items with such runs, as
    strings in order, and ``hits`` gives each run's first word from 0, number of words and items; null without any.
    A-Z count as lower case. Null texts have no words, and items without words are
    never found; an item without an id is found but not listed. Repeated rows are judged one by one.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    scanned, hits = _scan(rows, benchmark, item_column, item_text_column)
    items = F.array_distinct(F.flatten(F.transform("hits", lambda hit: hit["items"])))
    return scanned.join(hits, "digest", "left").select(
        F.col("id").alias(id_column), "n_words", _hit_words().alias("n_hit"),
        F.coalesce(F.sort_array(items), F.array().cast("array<string>")).alias("items"), "hits")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, text_column: str = "text",
                         item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents without words found in ``benchmark``, all columns kept.

    With ``whole_documents`` a document with such words goes altogether. Otherwise the words go with what
    stands between them and the next word, and the rest of the text stays as it is. Texts without such words do
    not change and are not shuffled.
    """
    # Positional names keep the documents' own columns from clashing with those added here.
    columns = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    name = f"c{columns.index(text_column)}"
    _, hits = _scan(rows.select(F.lit(0).alias("id"), F.col(name).alias("text")), benchmark, item_column, item_text_column)
    may_hit = bloom_filter(hits.select(F.xxhash64("digest").alias("hash")), "hash", hits.count())
    digest = F.md5(as_text(name))
    flagged = rows.withColumn("may_hit", may_hit(F.xxhash64(digest)))
    clean, suspect = (flagged.where(c).drop("may_hit") for c in ("not may_hit", "may_hit"))
    if whole_documents:
        return clean.unionByName(suspect.join(hits, digest == F.col("digest"), "left_anti")).toDF(*columns)
    # Each word with the gap after it; a gap before the first word is a part of its own.
    cut = suspect.join(hits, digest == F.col("digest"), "left").withColumns(
        {"parts": F.split(name, f"(?<=[{GAP}])(?=[^{GAP}])"), "n_words": F.size(_words(as_text(name)))})
    ahead = F.size("parts") - F.col("n_words")
    gone = F.flatten(F.transform("hits", lambda hit: F.sequence(
        hit["start"] + ahead, hit["start"] + hit["length"] - 1 + ahead)))
    left = F.array_join(F.transform(F.array_except(_places(F.size("parts")), gone), lambda i: F.get("parts", i)), "")
    cut = cut.withColumn(name, F.when(F.col("hits").isNull(), F.col(name)).otherwise(left)).select(rows.columns)
    return clean.unionByName(cut).toDF(*columns)
