"""Reports that fill every month: retention of customers and balances of accounts; money totals in PLN.

Transactions are reduced to a row per account and month before anything is joined or
ordered, so a busy account costs no more than its months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import REPORTING_DAY
from ledgerlens.functions import half_up_ratio
from ledgerlens.operators.marts import churn_risk

HOME_CURRENCY = "PLN"
PLN_MONEY = "decimal(28,2)"


def _last_full_month(as_of: date) -> Column:
    return F.add_months(F.trunc(F.lit(as_of), "month"), -1)


def _months(first: Column, last: Column) -> Column:
    """The first days of all months between two; none if ``last`` comes before ``first``."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def join_cohort_retention(cust: DataFrame, acct: DataFrame, txn: DataFrame, as_of: date = REPORTING_DAY) -> DataFrame:
    """Share of the customers who joined in a month that transact in each month since.

    Months without any active customer have a row too; the last one is the last
    that ended before ``as_of``.
    """
    members = cust.select("Customer_ID", F.trunc("Join_Date", "month").alias("Cohort_Month")).where("Cohort_Month is not null")
    active = (
        txn.select("Account_ID", F.col("Transaction_Month").alias("Month")).distinct()
        .join(acct.select("Account_ID", "Customer_ID"), "Account_ID").select("Customer_ID", "Month").distinct()
        .join(members, "Customer_ID").groupBy("Cohort_Month", "Month").agg(F.count(F.lit(1)).alias("active"))
    )
    cohorts = members.groupBy("Cohort_Month").agg(F.count(F.lit(1)).alias("Cohort_Size"))
    months = cohorts.withColumn("Month", F.explode(_months(F.col("Cohort_Month"), _last_full_month(as_of))))
    since = (F.year("Month") - F.year("Cohort_Month")) * 12 + F.month("Month") - F.month("Cohort_Month")
    count = F.coalesce("active", F.lit(0)).cast("long")
    return months.join(active, ["Cohort_Month", "Month"], "left").select(
        "Cohort_Month", since.cast("int").alias("Months_Since_Join"), "Cohort_Size", count.alias("Active_Customers"),
        half_up_ratio(count * 100, F.col("Cohort_Size"), 2, 5).alias("Retention_Pct"))


def month_end_account_balances(txn: DataFrame, as_of: date = REPORTING_DAY) -> DataFrame:
    """Each account's change and running balance change at every month's end since its first transaction.

    A month with transactions is followed by copies of its balance up to the
    next such month, so no calendar is joined.
    """
    last = _last_full_month(as_of)
    monthly = (
        txn.where("Account_ID is not null and Transaction_Date is not null")
        .groupBy("Account_ID", F.col("Transaction_Month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("Signed_Amount"), F.lit(0)).alias("change"))
    )
    in_order = Window.partitionBy("Account_ID").orderBy("month")
    until = F.least(last, F.add_months(F.lead("month").over(in_order), -1))
    filled = monthly.select("*", F.sum("change").over(in_order).alias("balance"), until.alias("until")).withColumn(
        "at", F.explode(_months(F.col("month"), F.col("until"))))
    own = F.col("at") == F.col("month")
    return filled.select(
        "Account_ID", F.last_day("at").alias("Month_End"), F.when(own, F.col("n")).otherwise(0).alias("Transactions_Count"),
        F.when(own, F.col("change")).otherwise(0).cast("decimal(22,2)").alias("Month_Change"),
        F.col("balance").cast("decimal(22,2)").alias("Balance_Change"))


def daily_rates(rates: DataFrame) -> DataFrame:
    """The valid rate of each currency for every day from its first to the table's last.

    Days without a rate take the latest before them; a higher ``Rate_ID`` replaces a lower one.
    """
    valid = rates.groupBy(F.upper("Currency").alias("currency"), F.col("Rate_Date").alias("from")).agg(
        F.max_by("Rate", "Rate_ID").alias("rate"))
    following = F.lead("from").over(Window.partitionBy("currency").orderBy("from"))
    until = F.coalesce(F.date_sub(following, 1), rates.agg(F.max("Rate_Date")).scalar())
    return valid.withColumn("until", until).select("currency", F.explode(F.sequence("from", "until")).alias("day"), "rate")


def customer_360_in_pln(profile: DataFrame, acct: DataFrame, txn: DataFrame, rates: DataFrame) -> DataFrame:
    """Money totals and churn tier of each customer profile with all amounts in PLN.

    Amounts are converted one by one at their day's rate. Those without a rate count as unconverted.
    """
    day = F.least("Transaction_Date", rates.agg(F.max("Rate_Date")).scalar())
    owned = txn.select("Account_ID", "Direction", "Amount_Abs", F.when(F.col("Transaction_Date").isNotNull(), day).alias("day")).join(
        acct.select("Account_ID", "Customer_ID", F.upper("Currency_Code").alias("currency")), "Account_ID")
    home = F.coalesce(F.col("currency") == HOME_CURRENCY, F.lit(False))
    amount = F.when(home, F.col("Amount_Abs")).otherwise(F.round(F.col("Amount_Abs") * F.col("rate"), 2))

    def total(direction: str) -> Column:
        return F.sum(F.when(F.lower("Direction") == direction, amount))

    sums = owned.join(daily_rates(rates), ["currency", "day"], "left").groupBy("Customer_ID").agg(
        total("in").alias("in"), total("out").alias("out"), F.count_if(~home & F.col("rate").isNull()).alias("unconverted"))
    inflows, outflows = (F.coalesce(c, F.lit(0)).cast(PLN_MONEY) for c in ("in", "out"))
    return profile.join(sums, "Customer_ID", "left").select(
        "Customer_ID", "Transactions_Count", inflows.alias("Inflows_PLN"), outflows.alias("Outflows_PLN"),
        F.coalesce("unconverted", F.lit(0)).cast("long").alias("Unconverted_Count"),
        churn_risk(F.col("Customer_Status"), F.col("Transactions_Count"), F.col("Days_Since_Last_Transaction"), inflows, outflows)
        .alias("Churn_Risk"))
