"""Customers as persons, and how their churn tiers move over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import REPORTING_DAY
from ledgerlens.functions import inflow_amount, outflow_amount
from ledgerlens.operators.marts import MONEY, churn_risk


def identify_persons(cust: DataFrame) -> DataFrame:
    """``Person_ID``, the smallest ``Customer_ID`` of the same person, for every cleaned customer.

    Records belong to one person when first name, last name (ignoring case) and birth date agree. A
    record without one of these stays on its own. Names are reduced to their smallest id before
    they meet the customers again, so a name that many records share costs one row per task.
    """
    names = [F.lower(F.nullif(F.col(c), F.lit(""))).alias(f"_{c}") for c in ("First_Name", "Last_Name")]
    records = cust.select("Customer_ID", *names, F.col("Birth_Date").alias("_Birth_Date"))
    keys = ["_First_Name", "_Last_Name", "_Birth_Date"]
    persons = records.dropna(subset=keys).groupBy(*keys).agg(F.min("Customer_ID").alias("Person_ID"))
    return records.join(persons, keys, "left").select("Customer_ID", F.coalesce("Person_ID", "Customer_ID").alias("Person_ID"))


def merged_customer_profiles(profile: DataFrame, persons: DataFrame, as_of: date = REPORTING_DAY) -> DataFrame:
    """One profile per person: the sums of its records' profiles, and a churn tier from these sums.

    ``persons`` is the result of :func:`identify_persons`. A person is inactive only if every record is.
    """
    inactive = F.coalesce(F.lower("Customer_Status") == "inactive", F.lit(False))
    merged = profile.join(persons, "Customer_ID").groupBy("Person_ID").agg(
        F.sort_array(F.collect_list("Customer_ID")).alias("Customer_IDs"),
        *[F.sum(c).alias(c) for c in ("Transactions_Count", "Total_Inflows", "Total_Outflows")],
        F.max("Last_Transaction_Date").alias("Last_Transaction_Date"),
        *[F.sum(c).alias(c) for c in ("Loans_Count", "Total_Loan_Amount")],
        F.when(F.bool_and(inactive), F.lit("inactive")).alias("status"))
    tier = churn_risk(F.col("status"), F.col("Transactions_Count"), F.datediff(F.lit(as_of), "Last_Transaction_Date"),
                      F.col("Total_Inflows"), F.col("Total_Outflows"))
    return merged.withColumn("Churn_Risk", tier).drop("status")


def month_starts(first: date, last: date) -> list[date]:
    """The first days of all months from ``first`` to ``last``, both first days themselves."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [date(m // 12, m % 12 + 1, 1) for m in months]


def churn_tiers_over_time(cust: DataFrame, acct: DataFrame, txn: DataFrame, days: Sequence[date]) -> DataFrame:
    """``Churn_Risk`` of every customer on each reporting day, from the transactions dated up to it.

    Each transaction counts once, for the first reporting day that includes it; running sums over a
    customer's days then give its past states without another pass. The customer's status is today's.
    """
    days = sorted(days)
    day = F.coalesce(*[F.when(F.col("Transaction_Date") <= F.lit(d), F.lit(d)) for d in days])
    per_account = txn.withColumn("Reporting_Day", day).where("Reporting_Day is not null").groupBy("Account_ID", "Reporting_Day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(inflow_amount()).alias("in"), F.sum(outflow_amount()).alias("out"),
        F.max("Transaction_Date").alias("last"))
    activity = per_account.join(acct.select("Account_ID", "Customer_ID"), "Account_ID").groupBy("Customer_ID", "Reporting_Day").agg(
        *[F.sum(c).alias(c) for c in ("n", "in", "out")], F.max("last").alias("last"))
    states = cust.select("Customer_ID", "Customer_Status", "Join_Date", F.explode(F.array(*map(F.lit, days))).alias("Reporting_Day"))
    so_far = Window.partitionBy("Customer_ID").orderBy("Reporting_Day").rowsBetween(Window.unboundedPreceding, 0)

    def total(column: str, kind: str):
        return F.coalesce(F.sum(column).over(so_far), F.lit(0)).cast(kind)

    tier = churn_risk(F.col("Customer_Status"), total("n", "long"), F.datediff("Reporting_Day", F.max("last").over(so_far)),
                      total("in", MONEY), total("out", MONEY))
    return states.join(activity, ["Customer_ID", "Reporting_Day"], "left").select(
        "Customer_ID", "Join_Date", "Reporting_Day", tier.alias("Churn_Risk"))


def churn_tier_migration(tiers: DataFrame) -> DataFrame:
    """How many customers moved from each tier to each other between consecutive reporting days.

    ``tiers`` is the result of :func:`churn_tiers_over_time`. Customers who joined after the earlier day are left out.
    """
    in_order = Window.partitionBy("Customer_ID").orderBy("Reporting_Day")
    moves = tiers.select("Join_Date", "Reporting_Day", F.lag("Reporting_Day").over(in_order).alias("before"),
                         F.lag("Churn_Risk").over(in_order).alias("From_Tier"), F.col("Churn_Risk").alias("To_Tier"))
    return (moves.where("before is not null and (Join_Date is null or Join_Date <= before)")
            .groupBy("Reporting_Day", "From_Tier", "To_Tier").agg(F.count(F.lit(1)).alias("Customers_Count")))
