"""Window analytics over accounts, customers and months.

Per-account windows (running balance, next date, first date) order each
account's rows by date, nulls first, then id. A plain
``Window.partitionBy('Account_ID')`` puts all rows of an account in one task,
and one business account can hold a large share of all transactions. These
operators therefore split each account into chunks: a month, or an even slice
of a month that holds too many rows for one task. The window runs per chunk,
and what a chunk needs from the chunks before or after it (a balance carried
in, the next chunk's first date, the account's first date) is computed on the
small per-chunk table and fed into the same window as one marker row per
chunk. There is no join back, and one big shuffle per operator.

Crowded months are found beforehand by a sketch of frequent values, which costs
one scan of two columns and no shuffle. Only their rows are read again, for the
quantiles of date and id at which they are cut. Sketch and quantiles only
balance the work; results are exact.

The latest transaction per account uses ``row_number`` with a filter, which
Spark executes with a partial per-task top-1 before the shuffle, so a hot
account sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import bounds_at_or_below, dense_rank_desc, rank_desc

ACCOUNT = "Account_ID"
MONTH = "Transaction_Month"
DATE = "Transaction_Date"
TXN_ID = "Transaction_ID"
SLICE = "_slice"

#: Rows of an account's month that one task still sorts with ease.
CROWDED_ROWS = 1_000_000
#: Months with a smaller part of all rows than one in this many stay whole, so no more than this many are cut.
MAX_CROWDED_MONTHS = 1024
SLICES = 256
#: Ids up to this many bits are told apart when a day is cut; larger ones share its last slice.
ID_BITS = 48

# Marker rows sort before (0) or after (2) the chunk's transactions (1).
_BEFORE, _ROW, _AFTER = 0, 1, 2


def _chunk_window() -> Window:
    return Window.partitionBy(ACCOUNT, MONTH, SLICE).orderBy(
        "_kind", F.col(DATE).asc_nulls_first(), F.col(TXN_ID).asc_nulls_first())


def _account_chunks() -> Window:
    return Window.partitionBy(ACCOUNT).orderBy(F.col(MONTH).asc_nulls_first(), SLICE)


def _in_slices(rows: DataFrame, crowded_rows: int) -> DataFrame:
    """Add the slice of its account's month that a row belongs to, 0 in months that stay whole.

    Slices follow booking order, and rows with the same date and id share one.
    """
    month_key = F.xxhash64(ACCOUNT, MONTH)
    crowded = [r[0] for r in (
        rows.select(month_key.alias("_key"))
        .agg(F.expr(f"approx_top_k(_key, {MAX_CROWDED_MONTHS})").alias("_top"), F.count(F.lit(1)).alias("_all"))
        .select(F.explode("_top").alias("_month"), "_all")
        .where((F.col("_month.count") > crowded_rows) & (F.col("_month.count") * MAX_CROWDED_MONTHS > F.col("_all")))
        .select("_month.item").collect()
    )]
    if not crowded:
        return rows.withColumn(SLICE, F.lit(0))
    last_id = (1 << ID_BITS) - 1
    position = (F.coalesce(F.dayofmonth(DATE), F.lit(0)).cast("bigint") * (1 << ID_BITS)
                + F.least(F.greatest(F.coalesce(TXN_ID, F.lit(0)), F.lit(0)), F.lit(last_id)))
    cuts = (
        rows.select(month_key.alias("_key"), position.alias("_position")).where(F.col("_key").isin(crowded))
        .groupBy("_key").agg(F.percentile_approx("_position", [i / SLICES for i in range(1, SLICES)]).alias("_cuts"))
    )
    # At most MAX_CROWDED_MONTHS rows of SLICES numbers, 2 MB.
    return (
        rows.withColumn("_key", month_key).join(F.broadcast(cuts), "_key", "left")
        .withColumn(SLICE, F.when(F.col("_cuts").isNull(), 0).otherwise(
            bounds_at_or_below(F.col("_cuts"), position, SLICES - 1)))
        .drop("_key", "_cuts")
    )


def latest_transaction_per_account(txn: DataFrame) -> DataFrame:
    """The newest row per account (null account = one account), highest id on a tie.

    Null dates count as earliest. Keeps all cleaned columns and adds ``rn`` = 1.
    """
    w = Window.partitionBy(ACCOUNT).orderBy(
        F.col(DATE).desc_nulls_last(), F.col(TXN_ID).desc_nulls_last())
    return txn.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)


def running_balance_change(txn: DataFrame, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """Running sum of signed amounts per account in booking order, no opening balance."""
    rows = _in_slices(txn.select(ACCOUNT, MONTH, DATE, TXN_ID, "Signed_Amount"), crowded_rows)
    chunks = rows.groupBy(ACCOUNT, MONTH, SLICE).agg(F.sum("Signed_Amount").alias("_chunk_sum"))
    carried = chunks.select(
        ACCOUNT, MONTH, SLICE,
        F.sum("_chunk_sum").over(_account_chunks().rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    markers = carried.select(
        ACCOUNT, MONTH, SLICE, F.lit(None).cast("date").alias(DATE), F.lit(None).cast("bigint").alias(TXN_ID),
        F.lit(None).cast("decimal(12,2)").alias("Signed_Amount"),
        F.col("_carry").alias("_amount"), F.lit(_BEFORE).alias("_kind"))
    stream = rows.select(
        ACCOUNT, MONTH, SLICE, DATE, TXN_ID, "Signed_Amount", F.col("Signed_Amount").alias("_amount"),
        F.lit(_ROW).alias("_kind"))
    running = F.sum("_amount").over(_chunk_window().rowsBetween(Window.unboundedPreceding, 0))
    return (
        stream.unionByName(markers)
        .select(ACCOUNT, DATE, TXN_ID, "Signed_Amount",
                running.cast("decimal(22,2)").alias("Running_Balance_Change"), "_kind")
        .where(F.col("_kind") == _ROW)
        .drop("_kind")
    )


def next_transaction_date(txn: DataFrame, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """For every transaction, the date of the same account's next transaction."""
    rows = _in_slices(txn.select(ACCOUNT, MONTH, DATE, TXN_ID), crowded_rows)
    # A chunk's first date in booking order: all its dates share the month, and
    # the chunks of the null month hold exactly the undated rows.
    chunks = rows.groupBy(ACCOUNT, MONTH, SLICE).agg(F.min(DATE).alias("_first"))
    following = chunks.select(
        ACCOUNT, MONTH, SLICE, F.lead("_first").over(_account_chunks()).alias("_next_first"),
        F.lead(MONTH).over(_account_chunks()).isNotNull().alias("_has_next"))
    markers = following.where(F.col("_has_next")).select(
        ACCOUNT, MONTH, SLICE, F.col("_next_first").alias(DATE), F.lit(None).cast("bigint").alias(TXN_ID),
        F.lit(_AFTER).alias("_kind"))
    stream = rows.select(ACCOUNT, MONTH, SLICE, DATE, TXN_ID, F.lit(_ROW).alias("_kind"))
    return (
        stream.unionByName(markers)
        .select(ACCOUNT, TXN_ID, DATE, F.lead(DATE).over(_chunk_window()).alias("Next_Transaction_Date"),
                "_kind")
        .where(F.col("_kind") == _ROW)
        .drop("_kind")
    )


def first_transaction_date(txn: DataFrame, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """Every transaction with its account's first date in booking order.

    Null dates sort first and are not skipped: an account with any undated row
    has a null first date on all its rows.
    """
    rows = _in_slices(txn.select(ACCOUNT, MONTH, DATE, TXN_ID, "Amount_Abs"), crowded_rows)
    chunks = rows.groupBy(ACCOUNT, MONTH, SLICE).agg(
        F.min(DATE).alias("_first"), (F.count(F.lit(1)) > F.count(DATE)).alias("_undated"))
    account_first = F.first(F.when(~F.col("_undated"), F.col("_first"))).over(
        _account_chunks().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    markers = chunks.select(
        ACCOUNT, MONTH, SLICE, account_first.alias(DATE), F.lit(None).cast("bigint").alias(TXN_ID),
        F.lit(None).cast("decimal(12,2)").alias("Amount_Abs"), F.lit(_BEFORE).alias("_kind"))
    stream = rows.withColumn("_kind", F.lit(_ROW))
    first = F.first(DATE).over(_chunk_window().rowsBetween(Window.unboundedPreceding, 0))
    return (
        stream.unionByName(markers)
        .select(ACCOUNT, TXN_ID, DATE, "Amount_Abs", first.alias("First_Transaction_Date"), "_kind")
        .where(F.col("_kind") == _ROW)
        .drop("_kind")
    )


def inflow_month_over_month(monthly: DataFrame) -> DataFrame:
    """Monthly inflows beside the previous month that has rows, and the change.

    Input is the monthly flow table (one row per month, a few hundred rows at
    most), so an unpartitioned window over it is cheap.
    """
    w = Window.orderBy(F.col(MONTH).asc_nulls_first())
    prev = F.lag("Total_Inflows").over(w)
    return monthly.select(
        MONTH, "Total_Inflows",
        prev.alias("Prev_Month_Inflows"),
        (F.col("Total_Inflows") - prev).alias("MoM_Change"),
    )


def customer_inflow_month_over_month(monthly_customer: DataFrame) -> DataFrame:
    """Per customer and active month, inflows beside the customer's previous active month.

    Runs on the per-(customer, month) table, at most one row per calendar
    month per customer, so each window partition stays small.
    """
    w = Window.partitionBy("Customer_ID").orderBy(F.col(MONTH).asc_nulls_first())
    prev = F.lag("Monthly_Inflows").over(w)
    return monthly_customer.select(
        "Customer_ID", MONTH, "Monthly_Inflows",
        prev.alias("Prev_Month_Inflows"),
        (F.col("Monthly_Inflows") - prev).alias("MoM_Change"),
    )


def rank_by_inflows(c360: DataFrame) -> DataFrame:
    """Every customer ranked by total inflows, largest first, gaps after ties."""
    base = c360.select("Customer_ID", "First_Name", "Last_Name", "Total_Inflows")
    return rank_desc(base, "Total_Inflows", "inflow_rank")


def dense_rank_by_outflows(c360: DataFrame) -> DataFrame:
    """Every customer ranked by total outflows, largest first, no gaps."""
    base = c360.select("Customer_ID", "First_Name", "Last_Name", "Total_Outflows")
    return dense_rank_desc(base, "Total_Outflows", "dense_outflow_rank")


def inflow_leaderboard(c360: DataFrame) -> DataFrame:
    """Customer id, inflows and rank (gaps after ties), unsorted."""
    base = c360.select("Customer_ID", "Total_Inflows")
    return rank_desc(base, "Total_Inflows", "Rank")
