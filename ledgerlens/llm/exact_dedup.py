"""Exact de-duplication of texts with a two-pass Bloom filter.

Texts are equal when they agree after deleting all white space. The first pass
counts how often each bit of a Bloom filter is hit and keeps the bits that
were hit twice or more. In the second pass a text whose bits are not all among
them is certainly unique and goes straight through; only the others are
grouped. Everything runs on DataFrame functions.

The filter's size is bounded (see :mod:`ledgerlens.llm.bloom`). Over a corpus too large
for it, it lets more unique rows into the grouping, which costs time and
never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bloom import bloom_filter
from ledgerlens.llm.shared import give_back, saved
from ledgerlens.llm.text import as_text, without_space


def mark_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Of equal texts, the one with the most code points stays, then the smallest
    id (null ids last); of rows equal in all of these, one. A null text counts
    as empty. Columns: the id, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept``, ``text_sha256`` (of the text without white space).
    """
    text = as_text(text_column)
    digests = saved(docs.select(
        F.col(id_column).alias("_id"),
        F.unhex(F.sha2(without_space(text), 256)).alias("_digest"),
        F.char_length(text).alias("_length"),
        F.monotonically_increasing_id().alias("_row"),
    ))
    digests = digests.withColumn("_hash", F.xxhash64("_digest"))
    may_repeat = bloom_filter(digests, "_hash", digests.count(), times=2)
    digests = digests.withColumn("_may_repeat", may_repeat(F.col("_hash")))

    order = F.struct((-F.col("_length")).alias("length"), F.col("_id").isNull().alias("no_id"),
                     F.col("_id").alias("id"), F.col("_row").alias("row"))
    grouped = give_back(digests.where("_may_repeat"), "_digest", F.col("_row"),
                        _first=F.min(order), group_size=F.count(F.lit(1)))
    result = [F.col("_id").alias(id_column), "keep_id", "group_size", "kept",
              F.lower(F.hex("_digest")).alias("text_sha256")]
    alone = digests.where("not _may_repeat").select(
        "*", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return alone.select(*result).unionByName(
        grouped.select("*", F.col("_first.id").alias("keep_id"), (F.col("_first.row") == F.col("_row")).alias("kept"))
        .select(*result))


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without their exact copies, all columns unchanged.

    The row that stays is chosen as in :func:`mark_exact_copies`. Texts that are
    certainly unique are not shuffled; of the others, each task sends at
    most one row per group of equal texts.
    """
    bare = without_space(as_text(text_column))
    hashes = saved(docs.select(F.xxhash64(bare).alias("_hash")))
    may_repeat = bloom_filter(hashes, "_hash", hashes.count(), times=2)
    # Positional names keep the documents' own columns from clashing with those added here.
    columns = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    row_id, row_text = f"c{columns.index(id_column)}", f"c{columns.index(text_column)}"
    bare = without_space(as_text(row_text))
    flagged = rows.withColumn("may_repeat", may_repeat(F.xxhash64(bare)))
    order = F.struct(-F.char_length(as_text(row_text)), F.col(row_id).isNull(), F.col(row_id))
    first = (
        flagged.where("may_repeat").groupBy(F.sha2(bare, 256))
        .agg(F.min_by(F.struct(*rows.columns), order).alias("row")).select("row.*")
    )
    return flagged.where("not may_repeat").drop("may_repeat").unionByName(first).toDF(*columns)
