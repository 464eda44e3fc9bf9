"""Models of customer behaviour: who will go idle, and which customers act alike.

Both models are fitted on a table of distinct feature levels with their number of customers. Its size
depends on the levels, not on the customers, and its rows have a fixed order, so the same
data always give the same model, however Spark splits it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORECAST_DAY = date(2026, 1, 1)
HORIZON_DAYS = 90
#: Earlier days whose outcomes the forecast learns from, a horizon apart.
PAST_FORECASTS = 4
#: Transactions up to so many days back are counted as features.
LOOK_BACK_DAYS = (30, 90, 365)

CLUSTERS = 5
#: Steps per standard deviation to which measures are rounded for fitting.
GRID = 50
FITS = 3


def activity_days(acct: DataFrame, txn: DataFrame) -> DataFrame:
    """Transactions per customer and dated day: ``Customer_ID``, ``day`` and ``n``."""
    per_account = txn.where("Transaction_Date is not null").groupBy("Account_ID", F.col("Transaction_Date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_account.join(acct.select("Account_ID", "Customer_ID").where("Customer_ID is not null"), "Account_ID").groupBy(
        "Customer_ID", "day").agg(F.sum("n").alias("n"))


def _level(value: Column) -> Column:
    """A whole number that grows with the logarithm of ``value``."""
    return F.round(3 * F.log1p(value)).cast("int")


def idle_snapshots(days: DataFrame, cutoffs: list[date], horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per cutoff and customer with a transaction before it: features from earlier days, and whether the horizon stayed empty.

    ``days`` is the result of :func:`activity_days`. Features are ``idle`` (days since the last transaction),
    ``weeks`` (active ones in the year before) and numbers of transactions, all as levels.
    """
    ends = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.lit(c + timedelta(horizon_days)).alias("end")) for c in cutoffs])
    seen = days.withColumn("x", F.explode(ends)).select("*", "x.*").where("day < end")
    ago = F.datediff("cutoff", "day")
    recent = [F.coalesce(F.sum(F.when(ago.between(1, back), F.col("n"))), F.lit(0)).alias(f"last_{back}") for back in LOOK_BACK_DAYS]
    grouped = seen.groupBy("cutoff", "Customer_ID").agg(
        F.min(F.when(ago > 0, ago)).alias("idle"), F.max(ago <= 0).alias("active"),
        F.size(F.collect_set(F.when(ago.between(1, 364), F.floor((ago - 1) / 7)))).alias("weeks"), *recent)
    return grouped.where("idle is not null").select(
        "cutoff", "Customer_ID", (~F.col("active")).alias("Went_Idle"), _level(F.col("idle")).alias("idle"), _level(F.col("weeks")).alias("weeks"),
        *[_level(F.col(f"last_{back}")).alias(f"last_{back}") for back in LOOK_BACK_DAYS])


def inactivity_forecast(acct: DataFrame, txn: DataFrame, cutoff: date = FORECAST_DAY, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """How likely each customer is to have no transaction within the horizon from ``cutoff`` on, beside what happened.

    A logistic regression learns from earlier cutoffs whose horizon had ended by ``cutoff``. Only
    transactions dated before ``cutoff`` influence ``Idle_Score``; statuses, which carry no date, do not. If
    earlier customers all went idle, or none did, their share is everyone's score; without any it is 0.5.
    """
    days = activity_days(acct, txn)
    features = ["idle", "weeks", *[f"last_{back}" for back in LOOK_BACK_DAYS]]
    past = [cutoff - timedelta(horizon_days * i) for i in range(1, PAST_FORECASTS + 1)]
    examples = (idle_snapshots(days.where(F.col("day") < F.lit(cutoff)), past, horizon_days)
                .groupBy(*features, F.col("Went_Idle").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight")))
    examples = examples.repartition(1).sortWithinPartitions(*features, "label").persist()
    outcomes = {row["label"]: row["weight"] for row in examples.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
    now = idle_snapshots(days, [cutoff], horizon_days)
    if len(outcomes) < 2:
        return now.select("Customer_ID", "Went_Idle", F.lit(next(iter(outcomes), 0.5)).alias("Idle_Score"))
    assemble = VectorAssembler(inputCols=features, outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(assemble.transform(examples))
    examples.unpersist()
    return model.transform(assemble.transform(now)).select(
        "Customer_ID", "Went_Idle", F.get(vector_to_array("probability"), F.lit(1)).alias("Idle_Score"))


def behaviour_clusters(profile: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """``k`` clusters of customers with similar numbers of transactions, inflows and outflows.

    Measures are logarithms, scaled to standard deviation 1. Clusters are numbered from 1 by
    their mean outflows. Customers with equal measures share a cluster. With fewer than ``k``
    distinct customers there are fewer clusters.
    """
    totals = ["Transactions_Count", "Total_Inflows", "Total_Outflows"]
    logs = {f"log_{i}": F.log1p(F.col(c).cast("double")) for i, c in enumerate(totals)}
    rows = profile.select("Customer_ID", *totals).withColumns(logs)
    # Rounded, so that the order in which Spark adds up customers does not matter.
    spread = rows.agg(*[F.round(f(c), 6) for c in logs for f in (F.mean, F.stddev_pop)]).first()
    measures = {f"m_{i}": F.round((F.col(c) - F.lit(spread[2 * i] or 0.0)) / F.lit(spread[2 * i + 1] or 1.0), 9) for i, c in enumerate(logs)}
    rows = rows.withColumns(measures)
    assemble = VectorAssembler(inputCols=list(measures), outputCol="features")
    grid = rows.groupBy(*[(F.round(F.col(m) * GRID) / GRID).alias(m) for m in measures]).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    grid = assemble.transform(grid.repartition(1).sortWithinPartitions(*measures)).persist()
    cells = grid.count()
    if cells < 2:
        return rows.select("Customer_ID", *totals, F.lit(1).alias("Cluster"))
    fits = [KMeans(k=min(k, cells), seed=seed, weightCol="weight", maxIter=100, tol=1e-6).fit(grid) for seed in range(FITS)]
    model = min(fits, key=lambda fit: fit.summary.trainingCost)
    grid.unpersist()
    placed = model.transform(assemble.transform(rows))
    means = placed.groupBy("prediction").agg(F.sum("Total_Outflows").alias("total"), F.count(F.lit(1)).alias("n")).collect()
    order = sorted(means, key=lambda row: (row["total"] / row["n"], row["prediction"]))
    number = F.coalesce(*[F.when(F.col("prediction") == row["prediction"], i) for i, row in enumerate(order, 1)])
    return placed.select("Customer_ID", *totals, number.cast("int").alias("Cluster"))
