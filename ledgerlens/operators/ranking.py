"""Global ranks and top-share sums without a single-partition window.

``RANK() OVER (ORDER BY v DESC)`` over a whole table sends every row through
one task. Here the same numbers come from distributed prefix sums:

1. count rows per distinct value (a hash aggregation combined map-side, so a
   value shared by a third of the rows is one row per task);
2. split the distinct values into buckets by approximate quantile bounds,
   computed once in a scalar subquery; the bounds only balance the work, the
   result stays exact;
3. take running totals within each bucket (one window partition per bucket)
   and add the totals of all higher buckets, a table of at most ``buckets`` rows
   that is broadcast by its fixed size bound.

``rank = 1 + rows with a larger value`` and
``dense_rank = 1 + distinct larger values``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
MAX_BUCKETS = 1024
QUANTILE_ACCURACY = 10000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(2, min(buckets, MAX_BUCKETS))
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(DEFAULT_BUCKETS, min(configured, MAX_BUCKETS))


def bounds_at_or_below(bounds: Column, v: Column, count: int) -> Column:
    """How many of the ``count`` ascending ``bounds`` are <= ``v``.

    A binary search that folds over its step widths, so the plan stays the same size
    however many bounds there are.
    """
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(count.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        (found + step <= count) & (F.get(bounds, found + step - 1) <= v), found + step).otherwise(found))


def value_positions(df: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """Distinct values of ``value`` (largest first) with their position in the order.

    Columns: ``value``, ``_rows`` (rows holding it), ``_rows_above`` (rows with a
    strictly larger value) and ``_values_above`` (distinct larger values). A
    null value counts as smaller than every other value.
    """
    p = _bucket_count(df, buckets)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    fractions = [i / p for i in range(1, p)]
    bounds = (
        counts.where(F.col(value).isNotNull())
        .agg(F.percentile_approx(value, fractions, QUANTILE_ACCURACY).alias("_bounds"))
        .scalar()
    )
    v = F.col(value)
    # The bounds are attached once as a column, so the subquery runs once; the
    # binary search then reads that column. Larger values get smaller bucket
    # numbers; null values come last.
    bucket = F.when(v.isNull(), F.lit(1)).otherwise(-bounds_at_or_below(F.col("_bounds"), v, p - 1))
    tagged = counts.withColumn("_bounds", bounds).withColumn("_bucket", bucket).drop("_bounds")

    totals = tagged.groupBy("_bucket").agg(
        F.sum("_rows").alias("_bucket_rows"), F.count(F.lit(1)).alias("_bucket_values"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_bucket_values").over(earlier), F.lit(0)).alias("_values_before"),
    )

    within = Window.partitionBy("_bucket").orderBy(v.desc_nulls_last())
    before_in_bucket = within.rowsBetween(Window.unboundedPreceding, -1)
    ranked = tagged.select(
        value, "_rows", "_bucket",
        F.coalesce(F.sum("_rows").over(before_in_bucket), F.lit(0)).alias("_rows_in"),
        (F.row_number().over(within) - 1).alias("_values_in"),
    )
    return ranked.join(F.broadcast(offsets), "_bucket").select(
        value, "_rows",
        (F.col("_rows_before") + F.col("_rows_in")).cast("bigint").alias("_rows_above"),
        (F.col("_values_before") + F.col("_values_in")).cast("bigint").alias("_values_above"),
    )


def _attach(df: DataFrame, positions: DataFrame, value: str, out: str, position: Column) -> DataFrame:
    pos = positions.select(F.col(value).alias("_value"), position.alias(out))
    return df.join(pos, df[value].eqNullSafe(pos["_value"]), "inner").drop("_value")


def rank_desc(df: DataFrame, value: str, out: str = "rank", buckets: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + rows with a strictly larger ``value`` (ties share, gaps follow)."""
    positions = value_positions(df, value, buckets)
    return _attach(df, positions, value, out, (F.col("_rows_above") + 1).cast("int"))


def dense_rank_desc(df: DataFrame, value: str, out: str = "dense_rank",
                    buckets: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + distinct values strictly larger than ``value`` (no gaps)."""
    positions = value_positions(df, value, buckets)
    return _attach(df, positions, value, out, (F.col("_values_above") + 1).cast("int"))


def top_sum(df: DataFrame, value: str, k: Column, buckets: int | None = None) -> DataFrame:
    """One row, ``_top``: the sum of the ``k`` largest values (ties at the cut don't matter).

    Each distinct value contributes ``value x clamp(k - rows above, 0, rows)``.
    """
    positions = value_positions(df, value, buckets)
    take = F.least(F.greatest(k - F.col("_rows_above"), F.lit(0)), F.col("_rows"))
    return positions.agg(F.sum(F.col(value) * take).alias("_top"))
