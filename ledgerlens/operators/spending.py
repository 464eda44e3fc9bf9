"""Customer activity in every combination of dimensions, and spending beside that of comparable customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import REPORTING_DAY
from ledgerlens.functions import direction_is, inflow_amount, outflow_amount
from ledgerlens.operators.marts import MONEY

DIMENSIONS = ["Transaction_Month", "Customer_Segment", "City_Clean", "Channel"]
_SUMS = ["n", "in", "out", "frauds"]


def activity_cube(cust: DataFrame, acct: DataFrame, txn: DataFrame) -> DataFrame:
    """Transactions, distinct customers, flows and frauds for every subset of the four dimensions.

    ``Grouped_By`` names a row's dimensions; the others are null. Segment and city belong to the
    customer, so a customer has one row per month and channel. Of these, one is marked for each month, one for
    each channel and one for the customer. Marks add up where distinct customers can't: subsets are
    formed from sums over all four dimensions, and customers' rows are never multiplied.
    """
    per_account = txn.groupBy("Account_ID", "Transaction_Month", "Channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum(inflow_amount()).alias("in"), F.sum(outflow_amount()).alias("out"),
        F.count_if("Is_Fraud_Flag").alias("frauds"))
    sums = [F.sum(c).alias(c) for c in _SUMS]
    # A given number of partitions is not merged into fewer, so the sorts below stay small.
    partitions = int(txn.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owned = (per_account.join(acct.select("Account_ID", "Customer_ID"), "Account_ID").repartition(partitions, "Customer_ID")
             .groupBy("Customer_ID", "Transaction_Month", "Channel").agg(*sums))

    def first(within: list[str], order: list[str]) -> Column:
        return (F.row_number().over(Window.partitionBy("Customer_ID", *within).orderBy(*order)) == 1).cast("long")

    marks = {"of_month": first(["Transaction_Month"], ["Channel"]), "of_all": first([], ["Transaction_Month", "Channel"]),
             "of_channel": first(["Channel"], ["Transaction_Month"]), "of_both": F.lit(1).cast("long")}
    counted = [*sums, *[F.sum(c).alias(c) for c in marks]]
    rows = owned.withColumns(marks).join(cust.select("Customer_ID", "Customer_Segment", "City_Clean"), "Customer_ID")
    cube = rows.groupBy(*DIMENSIONS).agg(*counted).cube(*DIMENSIONS).agg(*[F.grouping(d).alias(f"all_{d}") for d in DIMENSIONS], *counted)
    names = F.concat_ws(",", *[F.when(F.col(f"all_{d}") == 0, F.lit(d)) for d in DIMENSIONS])
    by_month, by_channel = (F.col(f"all_{d}") == 0 for d in ("Transaction_Month", "Channel"))
    customers = F.when(by_month & by_channel, F.col("of_both")).when(by_month, F.col("of_month")).when(by_channel, F.col("of_channel")).otherwise(F.col("of_all"))
    inflows, outflows = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("in", "out"))
    return cube.select(names.alias("Grouped_By"), *DIMENSIONS, F.col("n").alias("Transactions_Count"), customers.alias("Active_Customers"),
                       inflows.alias("Total_Inflows"), outflows.alias("Total_Outflows"), F.col("frauds").alias("Fraud_Count"))


def peer_spending_comparison(cust: DataFrame, acct: DataFrame, txn: DataFrame, as_of: date = REPORTING_DAY) -> DataFrame:
    """Each customer's spending per merchant category over the year before ``as_of``, beside the median of its peers.

    Peers share age group and segment; those who spent nothing in a category do not count there. The exact
    median is taken over whole cents, which Spark counts in each task before it merges them.
    """
    day = F.col("Transaction_Date")
    spent = txn.where((day >= F.add_months(F.lit(as_of), -12)) & (day < F.lit(as_of)) & direction_is("Direction", "out"))
    per_account = spent.groupBy("Account_ID", F.lower("Merchant_Category").alias("Category")).agg(F.sum("Amount_Abs").alias("spent"))
    per_customer = per_account.join(acct.select("Account_ID", "Customer_ID"), "Account_ID").groupBy("Customer_ID", "Category").agg(
        F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY).alias("Spent"))
    # One text for each group of peers, so that null segments and categories match themselves.
    rows = per_customer.join(cust.select("Customer_ID", "Age_Group", F.lower("Customer_Segment").alias("segment")), "Customer_ID").withColumn(
        "peers", F.to_json(F.struct("Age_Group", "segment", "Category")))
    middle = F.percentile((F.col("Spent") * 100).cast("long"), F.lit(0.5))
    medians = rows.groupBy("peers").agg(F.count(F.lit(1)).alias("Peers_Count"),
                                        (middle.cast("decimal(23,1)") / 100).cast("decimal(23,3)").alias("Peer_Median"))
    return rows.join(medians, "peers").select("Customer_ID", "Category", "Spent", "Peers_Count", "Peer_Median")
