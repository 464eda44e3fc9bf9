"""Fraud scores learnt from past transactions that were flagged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORES_FROM = date(2025, 1, 1)
#: A trait's fraud rate counts as if so many transactions with the overall rate had shown it too.
PRIOR_ROWS = 1000
#: What a score rests on: the names of columns added by :func:`with_traits`.
TRAITS = ["channel", "kind", "surprise"]


def with_traits(txn: DataFrame) -> DataFrame:
    """Dated transactions with their traits: channel, type, and how far the amount is from the account's habits.

    ``surprise`` compares the amount with the account's mean over all earlier days, in powers of two, and is null
    without such days. Accounts are reduced to one row per day first, so a busy account is no burden on one task.
    """
    txn = txn.where("Transaction_Date is not null")
    daily = txn.where("Account_ID is not null").groupBy("Account_ID", "Transaction_Date").agg(
        F.sum("Amount_Abs").alias("total"), F.count("Amount_Abs").alias("n"))
    earlier = Window.partitionBy("Account_ID").orderBy("Transaction_Date").rowsBetween(Window.unboundedPreceding, -1)
    usual = daily.select("Account_ID", "Transaction_Date", (F.sum("total").over(earlier) / F.nullif(F.sum("n").over(earlier), F.lit(0))).cast("double").alias("usual"))
    ratio = F.log2((1 + F.col("Amount_Abs").cast("double")) / (1 + F.col("usual")))
    return txn.join(usual, ["Account_ID", "Transaction_Date"], "left").select(
        "Transaction_ID", "Transaction_Date", F.coalesce("Is_Fraud_Flag", F.lit(False)).alias("Is_Fraud"),
        F.lower("Channel").alias("channel"), F.lower("Transaction_Type").alias("kind"),
        F.greatest(F.lit(-4), F.least(F.lit(8), F.round(ratio))).cast("int").alias("surprise"))


def fraud_scores(txn: DataFrame, cutoff: date = SCORES_FROM) -> DataFrame:
    """How likely each cleaned transaction from ``cutoff`` on is fraud, beside its flag.

    Each trait shifts the odds by how much oftener transactions with it were flagged before ``cutoff``. Later
    flags have no influence, and neither have transactions of the same or later days. A trait not seen
    before shifts nothing. With nothing to learn from, every score is 0.5.
    """
    rows = with_traits(txn)
    counts = rows.where(F.col("Transaction_Date") < F.lit(cutoff)).groupBy(*TRAITS).agg(
        F.count_if("Is_Fraud").alias("frauds"), F.count(F.lit(1)).alias("n"))
    frauds, n = F.sum("frauds"), F.sum("n")
    rate = counts.agg((F.coalesce(frauds, F.lit(0)) + 0.5) / (F.coalesce(n, F.lit(0)) + 1)).scalar()
    scored = rows.where(F.col("Transaction_Date") >= F.lit(cutoff)).withColumn("rate", rate)
    for trait in TRAITS:
        seen = counts.groupBy(F.col(trait).alias("value")).agg(frauds.alias("frauds"), n.alias("n"))
        shifts = seen.select("value", F.log((F.col("frauds") / rate + PRIOR_ROWS) / (F.col("n") + PRIOR_ROWS)).alias(f"{trait}_shift"))
        scored = scored.join(shifts, F.col(trait).eqNullSafe(F.col("value")), "left").drop("value")
    odds = F.log(F.col("rate") / (1 - F.col("rate")))
    for trait in TRAITS:
        odds += F.coalesce(f"{trait}_shift", F.lit(0.0))
    return scored.select("Transaction_ID", "Is_Fraud", (1 / (1 + F.exp(-odds))).alias("Fraud_Score"))
