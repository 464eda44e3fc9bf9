"""KPIs, comparisons with an average and business questions.

Every report is a grouped aggregation (partial aggregation before the
shuffle), a filter, or a scalar subquery; none collects rows to the driver.
Means used as thresholds are compared exactly: ``x > sum / n`` is evaluated
as ``x * n > sum``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import half_up_mean, half_up_ratio, inflow_amount, outflow_amount
from ledgerlens.operators.marts import LOW_ACTIVITY, MONEY
from ledgerlens.operators.ranking import top_sum

RISK_ORDER = ["High", "Medium", "Low"]
EXPORT_COLUMNS = [
    "Customer_ID", "First_Name", "Last_Name", "Customer_Segment", "Customer_Status", "City_Clean",
    "Age_Group", "Tenure_Months", "Transactions_Count", "Total_Inflows", "Total_Outflows",
    "Avg_Transaction_Amount", "Loans_Count", "Total_Loan_Amount", "Avg_Interest_Rate",
    "Days_Since_Last_Transaction", "Churn_Risk",
]
WATCHLIST_COLUMNS = [
    "Customer_ID", "First_Name", "Last_Name", "Customer_Status", "Transactions_Count",
    "Days_Since_Last_Transaction", "Total_Inflows", "Total_Outflows", "Churn_Risk",
]


def risk_position(col: Column) -> Column:
    """Sort position of a churn tier: High, Medium, Low, then anything else."""
    expr = None
    for i, tier in enumerate(RISK_ORDER):
        cond = col == F.lit(tier)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(RISK_ORDER)))


def _exact_wide(col: Column) -> Column:
    return col.cast("decimal(38,2)")


# ---------------------------------------------------------------- customer KPIs

def customers_by_segment(cust: DataFrame) -> DataFrame:
    """Customers per trimmed segment (case kept, null its own row), largest first."""
    return (
        cust.groupBy("Customer_Segment").agg(F.count(F.lit(1)).alias("Customers_Count"))
        .orderBy(F.desc("Customers_Count"), F.asc_nulls_first("Customer_Segment"))
    )


def customers_by_city(cust: DataFrame) -> DataFrame:
    """Customers per cleaned home city, largest first."""
    return (
        cust.groupBy("City_Clean").agg(F.count(F.lit(1)).alias("Customers_Count"))
        .orderBy(F.desc("Customers_Count"), F.asc("City_Clean"))
    )


# ------------------------------------------------------------- transaction KPIs

def avg_amount_by_channel(txn: DataFrame) -> DataFrame:
    """Mean absolute amount per trimmed channel, highest first."""
    grouped = txn.groupBy("Channel").agg(
        F.sum("Amount_Abs").alias("_sum"), F.count("Amount_Abs").alias("_n"))
    return (
        grouped.select("Channel", half_up_mean(F.col("_sum"), F.col("_n")).alias("Avg_Transaction_Amount"))
        .orderBy(F.desc_nulls_last("Avg_Transaction_Amount"), F.asc_nulls_first("Channel"))
    )


def monthly_flow_totals(txn: DataFrame) -> DataFrame:
    """Per month with transactions: total inflows and outflows (unsorted)."""
    return txn.groupBy("Transaction_Month").agg(
        F.sum(inflow_amount()).cast(MONEY).alias("Total_Inflows"),
        F.sum(outflow_amount()).cast(MONEY).alias("Total_Outflows"),
    )


def monthly_flows(txn: DataFrame) -> DataFrame:
    """Total money in and out per calendar month, in month order (undated first)."""
    return monthly_flow_totals(txn).orderBy(F.asc_nulls_first("Transaction_Month"))


def monthly_net_cashflow(txn: DataFrame) -> DataFrame:
    """Inflows, outflows and their difference per month, in month order."""
    return (
        monthly_flow_totals(txn)
        .select(
            "Transaction_Month",
            F.col("Total_Inflows").alias("Inflows"),
            F.col("Total_Outflows").alias("Outflows"),
            (F.col("Total_Inflows") - F.col("Total_Outflows")).alias("Net_Flow"),
        )
        .orderBy(F.asc_nulls_first("Transaction_Month"))
    )


def monthly_cashflow_trend(txn: DataFrame) -> DataFrame:
    """Inflows and outflows per month, unsorted."""
    return monthly_flow_totals(txn).select(
        "Transaction_Month",
        F.col("Total_Inflows").alias("Inflows"),
        F.col("Total_Outflows").alias("Outflows"),
    )


def fraud_rate_by_channel(txn: DataFrame) -> DataFrame:
    """Transactions, flagged frauds and fraud rate in percent per channel, highest rate first."""
    grouped = txn.groupBy("Channel").agg(
        F.count(F.lit(1)).alias("Transactions_Count"),
        F.count_if(F.coalesce(F.col("Is_Fraud_Flag"), F.lit(False))).alias("Fraud_Count"),
    )
    rate = half_up_ratio(F.col("Fraud_Count") * F.lit(100), F.col("Transactions_Count"), 2, 10)
    return (
        grouped.select("Channel", "Transactions_Count", "Fraud_Count", rate.alias("Fraud_Rate_Pct"))
        .orderBy(F.desc("Fraud_Rate_Pct"), F.asc_nulls_first("Channel"))
    )


def peak_volume_month(txn: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` months with the largest summed absolute amount; the earlier month wins ties."""
    grouped = txn.groupBy("Transaction_Month").agg(
        F.count(F.lit(1)).alias("Transactions_Count"),
        F.sum("Amount_Abs").cast(MONEY).alias("Total_Transaction_Volume"),
    )
    return grouped.orderBy(
        F.desc_nulls_last("Total_Transaction_Volume"), F.asc_nulls_first("Transaction_Month")
    ).limit(n)


def monthly_active_customers(txn: DataFrame, acct: DataFrame) -> DataFrame:
    """Distinct customers and accounts with a transaction, per month.

    Transactions are first reduced to distinct (account, month) pairs, so the
    join with accounts moves pairs instead of transactions.
    """
    pairs = txn.select("Account_ID", "Transaction_Month").where(F.col("Account_ID").isNotNull()).distinct()
    owned = pairs.join(acct.select("Account_ID", "Customer_ID"), "Account_ID")
    return (
        owned.groupBy("Transaction_Month")
        .agg(F.count_distinct("Customer_ID").alias("Active_Customers"),
             F.count(F.lit(1)).alias("Active_Accounts"))
        .select("Transaction_Month", "Active_Customers", "Active_Accounts")
        .orderBy(F.asc_nulls_first("Transaction_Month"))
    )


def approx_monthly_active_customers(txn: DataFrame, acct: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers and accounts per month (HyperLogLog++ sketches).

    Transactions are reduced to distinct (account, month) pairs before they meet the
    accounts. Sketches merge map-side, so each month then costs a fixed-size buffer per task
    however many customers it has.
    """
    active = txn.select("Account_ID", "Transaction_Month").distinct()
    owned = active.join(acct.select("Account_ID", "Customer_ID"), "Account_ID")
    return owned.groupBy("Transaction_Month").agg(
        F.approx_count_distinct("Customer_ID", rsd).cast("double").alias("Active_Customers_Estimate"),
        F.approx_count_distinct("Account_ID", rsd).cast("double").alias("Active_Accounts_Estimate"),
    )


def above_average_activity_accounts(acct: DataFrame, txn: DataFrame) -> DataFrame:
    """Accounts with more transactions than the mean over accounts that have any.

    Transactions with a null account form one more group in the mean.
    """
    counts = txn.groupBy("Account_ID").agg(F.count(F.lit(1)).alias("Txn_Count"))
    stats = counts.agg(F.struct(F.sum("Txn_Count").alias("total"),
                                F.count(F.lit(1)).alias("groups")).alias("s")).scalar()
    return (
        acct.select("Account_ID").join(counts, "Account_ID")
        .where(F.col("Txn_Count") * stats["groups"] > stats["total"])
        .select("Account_ID", "Txn_Count")
    )


# --------------------------------------------------------------- loan reports

def avg_loan_by_segment(cust: DataFrame, loan: DataFrame) -> DataFrame:
    """Mean principal per loan by the borrower's segment, highest first.

    Loans are summed per customer before meeting the customer table.
    """
    per_customer = loan.groupBy("Customer_ID").agg(
        F.sum("Loan_Amount").alias("_sum"), F.count("Loan_Amount").alias("_n"),
        F.count(F.lit(1)).alias("_loans"))
    grouped = (
        per_customer.join(cust.select("Customer_ID", "Customer_Segment"), "Customer_ID")
        .groupBy("Customer_Segment")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    )
    return (
        grouped.select("Customer_Segment",
                       half_up_mean(F.col("_sum"), F.col("_n"), 6, 18).alias("Avg_Loan_Amount"))
        .orderBy(F.desc_nulls_last("Avg_Loan_Amount"), F.asc_nulls_first("Customer_Segment"))
    )


def city_loan_totals(cust: DataFrame, loan: DataFrame) -> DataFrame:
    """Per home city: customers (borrowers or not) and their total principal.

    Loans are summed per customer first; loaded customers are unique, so after
    the left join each row is one distinct customer.
    """
    per_customer = loan.groupBy("Customer_ID").agg(F.sum("Loan_Amount").alias("_principal"))
    joined = cust.select("Customer_ID", "City_Clean").join(per_customer, "Customer_ID", "left")
    return (
        joined.groupBy("City_Clean")
        .agg(F.count(F.lit(1)).alias("Customers_Count"),
             F.sum(F.coalesce(F.col("_principal"), F.lit(0))).cast("decimal(24,2)").alias("Total_Loan_Amount"))
        .select("City_Clean", "Customers_Count", "Total_Loan_Amount")
        .orderBy(F.desc("Total_Loan_Amount"), F.desc("Customers_Count"), F.asc("City_Clean"))
    )


def approx_city_customer_counts(cust: DataFrame, loan: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers and borrowers per home city (HyperLogLog++)."""
    borrowers = loan.select(F.col("Customer_ID").alias("_borrower"))
    joined = cust.select("Customer_ID", "City_Clean").join(borrowers, F.col("Customer_ID") == F.col("_borrower"), "left")
    return joined.groupBy("City_Clean").agg(
        F.approx_count_distinct("Customer_ID", rsd).cast("double").alias("Customers_Estimate"),
        F.approx_count_distinct("_borrower", rsd)
        .cast("double").alias("Borrowers_Estimate"),
    )


def loan_distribution_by_type(loan: DataFrame) -> DataFrame:
    """The loan book per trimmed loan type: loans, principal and mean rate."""
    grouped = loan.groupBy("Loan_Type").agg(
        F.count(F.lit(1)).alias("Loans_Count"),
        F.sum("Loan_Amount").cast("decimal(24,2)").alias("Total_Loan_Amount"),
        F.sum(F.col("Interest_Rate").cast("decimal(12,2)")).alias("_rate_sum"),
        F.count("Interest_Rate").alias("_rate_n"),
    )
    return (
        grouped.select("Loan_Type", "Loans_Count", "Total_Loan_Amount",
                       half_up_mean(F.col("_rate_sum"), F.col("_rate_n")).alias("Avg_Interest_Rate"))
        .orderBy(F.desc("Loans_Count"), F.asc_nulls_first("Loan_Type"))
    )


# ----------------------------------------------------- reports on the profile

def customers_at_risk(c360: DataFrame, tier: str = "High") -> DataFrame:
    """Customer profiles in one churn tier."""
    return c360.where(F.col("Churn_Risk") == F.lit(tier))


def above_average_outflow_customers(c360: DataFrame) -> DataFrame:
    """Profiles whose outflows are strictly above the mean over all customers."""
    stats = c360.agg(F.struct(F.sum("Total_Outflows").alias("total"),
                              F.count(F.lit(1)).alias("customers")).alias("s")).scalar()
    return c360.where(_exact_wide(F.col("Total_Outflows")) * stats["customers"] > stats["total"])


def high_value_customers(c360: DataFrame, min_inflows: float = 5000) -> DataFrame:
    """Customers with inflows strictly above ``min_inflows``, largest first."""
    return (
        c360.where(F.col("Total_Inflows") > F.lit(min_inflows))
        .select("Customer_ID", "First_Name", "Last_Name", "Total_Inflows", "Total_Outflows", "Churn_Risk")
        .orderBy(F.desc("Total_Inflows"))
    )


def churn_watchlist(c360: DataFrame) -> DataFrame:
    """All customers, highest risk first, then longest idle, then id."""
    return c360.select(*WATCHLIST_COLUMNS).orderBy(
        risk_position(F.col("Churn_Risk")),
        F.desc_nulls_last("Days_Since_Last_Transaction"),
        F.asc("Customer_ID"),
    )


def outflows_by_city(c360: DataFrame) -> DataFrame:
    """Total outflows by the customers' home city, largest first."""
    return (
        c360.groupBy("City_Clean").agg(F.sum("Total_Outflows").alias("Total_Outflows"))
        .orderBy(F.desc("Total_Outflows"), F.asc("City_Clean"))
    )


def active_customers_without_loans(c360: DataFrame, min_transactions: int = 5) -> DataFrame:
    """Customers without loans and with at least ``min_transactions`` transactions."""
    return (
        c360.where((F.col("Loans_Count") == 0) & (F.col("Transactions_Count") >= min_transactions))
        .select("Customer_ID", "First_Name", "Last_Name", "Transactions_Count",
                "Total_Inflows", "Total_Outflows")
        .orderBy(F.desc("Transactions_Count"), F.desc("Total_Inflows"), F.asc("Customer_ID"))
    )


def customer_export(c360: DataFrame) -> DataFrame:
    """The profile in the fixed 17-column export layout, by customer id."""
    return c360.select(*EXPORT_COLUMNS).orderBy("Customer_ID")


def churn_tier_counts(c360: DataFrame) -> DataFrame:
    """Customers, inflows and outflows per churn tier, High to Low."""
    return (
        c360.groupBy("Churn_Risk")
        .agg(F.count(F.lit(1)).alias("Customers_Count"),
             F.sum("Total_Inflows").alias("Total_Inflows"),
             F.sum("Total_Outflows").alias("Total_Outflows"))
        .orderBy(risk_position(F.col("Churn_Risk")))
    )


def inactive_rate_by_activity(c360: DataFrame, low_activity: int = LOW_ACTIVITY) -> DataFrame:
    """Share of inactive customers among low-activity customers and the rest."""
    band = F.when(F.col("Transactions_Count") <= low_activity, F.lit("low")).otherwise(F.lit("other"))
    grouped = c360.groupBy(band.alias("Activity_Band")).agg(
        F.count(F.lit(1)).alias("Customers_Count"),
        F.count_if(F.lower("Customer_Status") == F.lit("inactive")).alias("Inactive_Count"),
    )
    return grouped.select(
        "Activity_Band", "Customers_Count", "Inactive_Count",
        half_up_ratio(F.col("Inactive_Count") * F.lit(100), F.col("Customers_Count"), 2, 5)
        .alias("Inactive_Rate_Pct"),
    )


def inflow_volume_concentration(cust: DataFrame, acct: DataFrame, txn: DataFrame,
                                share: float = 0.10) -> DataFrame:
    """Share of all customer volume made by the top ``share`` of customers.

    Volume is the summed absolute amount per customer (0 without
    transactions). The top-k sum uses distributed prefix sums, so no
    customer-sized sort runs in one task.
    """
    per_account = txn.groupBy("Account_ID").agg(F.sum("Amount_Abs").alias("_v"))
    per_customer = (
        per_account.join(acct.select("Account_ID", "Customer_ID"), "Account_ID")
        .groupBy("Customer_ID").agg(F.sum("_v").alias("_v"))
    )
    volumes = (
        cust.select("Customer_ID").join(per_customer, "Customer_ID", "left")
        .select(F.coalesce(F.col("_v"), F.lit(0)).cast(MONEY).alias("volume"))
    )
    totals = volumes.agg(F.struct(F.count(F.lit(1)).alias("n"),
                                  F.sum("volume").alias("total")).alias("s")).scalar()
    # k = ceiling(share x N), computed exactly for a decimal share.
    numerator, denominator = _as_fraction(share)
    k = F.call_function("div", totals["n"] * F.lit(numerator) + F.lit(denominator - 1), F.lit(denominator))
    top = top_sum(volumes, "volume", k)
    total = F.coalesce(totals["total"], F.lit(0)).cast(MONEY)
    top_volume = F.coalesce(F.col("_top"), F.lit(0)).cast(MONEY)
    return top.select(
        totals["n"].cast("bigint").alias("Customers_Count"),
        k.cast("bigint").alias("Top_Customers"),
        top_volume.alias("Top_Volume"),
        total.alias("Total_Volume"),
        half_up_ratio(top_volume * F.lit(10000), total * F.lit(100), 2, 5).alias("Top_Share_Pct"),
    )


def _as_fraction(share: float) -> tuple[int, int]:
    text = repr(share)
    if "e" in text or "E" in text:
        raise ValueError(f"share must be a plain decimal, got {share}")
    whole, _, frac = text.partition(".")
    denominator = 10 ** len(frac)
    numerator = int(whole or "0") * denominator + int(frac or "0")
    g = math.gcd(numerator, denominator)
    return numerator // g, denominator // g
