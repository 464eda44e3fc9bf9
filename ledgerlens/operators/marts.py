"""Analytical marts: the customer profile, monthly customer activity, loan risk.

Transactions and loans are aggregated separately before they meet the
customer, so neither multiplies the other. Transactions are first reduced to
one row per account (and month) with map-side partial aggregation: an account
holding a large share of all rows costs one pre-aggregated row per task
instead of a skewed join, and the joins that follow move per-account rows,
not transactions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import REPORTING_DAY
from ledgerlens.functions import half_up_mean, inflow_amount, outflow_amount

# Churn rule parameters: an inactive customer with at most LOW_ACTIVITY
# transactions is high risk; more than IDLE_DAYS without a transaction, or
# outflows above inflows, is medium risk.
IDLE_DAYS = 90
LOW_ACTIVITY = 3

# Loan risk bands by mean interest rate, in percent.
HIGH_RATE = 10
MEDIUM_RATE = 7

MONEY = "decimal(22,2)"
LOAN_MONEY = "decimal(24,2)"

CUSTOMER_360_COLUMNS = [
    "Customer_ID", "First_Name", "Last_Name", "Gender", "City_Clean", "Customer_Segment",
    "Customer_Status", "Age", "Age_Group", "Tenure_Months", "Transactions_Count",
    "Total_Inflows", "Total_Outflows", "Avg_Transaction_Amount", "Last_Transaction_Date",
    "Days_Since_Last_Transaction", "Loans_Count", "Total_Loan_Amount", "Avg_Interest_Rate",
    "Churn_Risk",
]


def account_activity(txn: DataFrame, *extra_keys: str) -> DataFrame:
    """Per account (and optional extra keys): count, flows, absolute sums, last date."""
    return txn.groupBy("Account_ID", *extra_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(inflow_amount()).alias("_in"),
        F.sum(outflow_amount()).alias("_out"),
        F.sum("Amount_Abs").alias("_abs"),
        F.count("Amount_Abs").alias("_abs_n"),
        F.max("Transaction_Date").alias("_last"),
    )


def customer_activity(txn: DataFrame, acct: DataFrame) -> DataFrame:
    """Per customer: transaction count, inflows, outflows, absolute sum, last date.

    Transactions reach customers through their accounts; transactions of
    unknown accounts drop out.
    """
    per_account = account_activity(txn)
    owners = acct.select("Account_ID", "Customer_ID")
    return (
        per_account.join(owners, "Account_ID")
        .groupBy("Customer_ID")
        .agg(
            F.sum("_n").alias("_n"),
            F.sum("_in").cast(MONEY).alias("_in"),
            F.sum("_out").cast(MONEY).alias("_out"),
            F.sum("_abs").alias("_abs"),
            F.sum("_abs_n").alias("_abs_n"),
            F.max("_last").alias("_last"),
        )
    )


def loan_totals(loan: DataFrame) -> DataFrame:
    """Per customer: loans, principal and the sums behind the mean rate."""
    return loan.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("_loans"),
        F.sum("Loan_Amount").alias("_principal"),
        F.sum(F.col("Interest_Rate").cast("decimal(12,2)")).alias("_rate_sum"),
        F.count("Interest_Rate").alias("_rate_n"),
    )


def churn_risk(status, txn_count, idle_days, inflows, outflows,
               idle_limit: int = IDLE_DAYS, low_activity: int = LOW_ACTIVITY):
    """High, Medium or Low; the first matching rule wins.

    A null idle time (no dated transaction) never makes a customer Medium on
    its own, so an active customer without transactions is Low.
    """
    inactive = F.lower(status) == F.lit("inactive")
    return (
        F.when(inactive & (txn_count <= F.lit(low_activity)), F.lit("High"))
        .when((idle_days > F.lit(idle_limit)) | (outflows > inflows), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def customer_360(cust: DataFrame, acct: DataFrame, txn: DataFrame, loan: DataFrame,
                 as_of: date = REPORTING_DAY, idle_days: int = IDLE_DAYS,
                 low_activity: int = LOW_ACTIVITY) -> DataFrame:
    """One profile row per cleaned customer with activity, loans and churn tier.

    Inputs are the cleaned tables. Every transaction and loan counts, whatever
    its date, status or flag; money of different currencies is added as is.
    Missing counts, sums and means are 0; the last date and idle days stay null.
    """
    activity = customer_activity(txn, acct)
    loans = loan_totals(loan)
    zero = F.lit(0)
    n = F.coalesce(F.col("_n"), zero).cast("bigint")
    inflows = F.coalesce(F.col("_in"), zero).cast(MONEY)
    outflows = F.coalesce(F.col("_out"), zero).cast(MONEY)
    idle = F.datediff(F.lit(as_of), F.col("_last"))
    profile = cust.join(activity, "Customer_ID", "left").join(loans, "Customer_ID", "left")
    return profile.select(
        "Customer_ID", "First_Name", "Last_Name", "Gender", "City_Clean", "Customer_Segment",
        "Customer_Status", "Age", "Age_Group", "Tenure_Months",
        n.alias("Transactions_Count"),
        inflows.alias("Total_Inflows"),
        outflows.alias("Total_Outflows"),
        F.coalesce(half_up_mean(F.col("_abs"), F.col("_abs_n")), zero)
        .cast("decimal(16,6)").alias("Avg_Transaction_Amount"),
        F.col("_last").alias("Last_Transaction_Date"),
        idle.alias("Days_Since_Last_Transaction"),
        F.coalesce(F.col("_loans"), zero).cast("bigint").alias("Loans_Count"),
        F.coalesce(F.col("_principal"), zero).cast(LOAN_MONEY).alias("Total_Loan_Amount"),
        F.coalesce(half_up_mean(F.col("_rate_sum"), F.col("_rate_n")), zero)
        .cast("decimal(16,6)").alias("Avg_Interest_Rate"),
        churn_risk(F.col("Customer_Status"), n, idle, inflows, outflows,
                   idle_days, low_activity).alias("Churn_Risk"),
    )


def monthly_customer_transactions(txn: DataFrame, acct: DataFrame) -> DataFrame:
    """Per (customer, month) with activity: count, inflows and outflows.

    Transactions without a matching account drop out; a null owner and a null
    month form their own groups.
    """
    per_account_month = account_activity(txn, "Transaction_Month")
    owners = acct.select("Account_ID", "Customer_ID")
    return (
        per_account_month.join(owners, "Account_ID")
        .groupBy("Customer_ID", "Transaction_Month")
        .agg(
            F.sum("_n").alias("Transactions_Count"),
            F.sum("_in").cast(MONEY).alias("Monthly_Inflows"),
            F.sum("_out").cast(MONEY).alias("Monthly_Outflows"),
        )
    )


def rate_band(mean_rate, high: float = HIGH_RATE, medium: float = MEDIUM_RATE):
    """High at or above ``high``, Medium at or above ``medium``, else Low (also null)."""
    return (
        F.when(mean_rate >= F.lit(high), F.lit("High"))
        .when(mean_rate >= F.lit(medium), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def loan_risk_summary(loan: DataFrame, high: float = HIGH_RATE, medium: float = MEDIUM_RATE) -> DataFrame:
    """Per (customer, loan type): loans, principal, mean rate and risk band."""
    grouped = loan.groupBy("Customer_ID", "Loan_Type").agg(
        F.count(F.lit(1)).alias("Loans_Count"),
        F.sum("Loan_Amount").cast(LOAN_MONEY).alias("Total_Loan_Amount"),
        F.sum(F.col("Interest_Rate").cast("decimal(12,2)")).alias("_rate_sum"),
        F.count("Interest_Rate").alias("_rate_n"),
    )
    mean = half_up_mean(F.col("_rate_sum"), F.col("_rate_n"))
    return grouped.select(
        "Customer_ID", "Loan_Type", "Loans_Count", "Total_Loan_Amount",
        mean.alias("Avg_Interest_Rate"),
        rate_band(mean, high, medium).alias("Loan_Risk_Band"),
    )


__all__ = [
    "CUSTOMER_360_COLUMNS",
    "account_activity",
    "churn_risk",
    "customer_360",
    "customer_activity",
    "loan_risk_summary",
    "loan_totals",
    "monthly_customer_transactions",
    "rate_band",
]
