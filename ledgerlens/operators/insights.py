"""Further bank reports built on the same loaded and cleaned tables.

* dormant accounts: open accounts without recent activity;
* loan payment burden: active instalments against recent monthly inflows;
* segment churn matrix: churn tiers broken down by customer segment.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import REPORTING_DAY
from ledgerlens.functions import half_up_ratio, inflow_amount
from ledgerlens.operators.reports import risk_position

DORMANT_DAYS = 180
BURDEN_MONTHS = 12


def dormant_accounts(acct: DataFrame, txn: DataFrame, as_of: date = REPORTING_DAY,
                     idle_days: int = DORMANT_DAYS) -> DataFrame:
    """Open accounts (no close date, status 'open' ignoring case) idle for more than ``idle_days``.

    An account with no dated transaction is dormant too; its last date and idle
    days are null. Transactions are reduced to one latest date per account
    before the join.
    """
    last = txn.where(F.col("Account_ID").isNotNull()).groupBy("Account_ID").agg(
        F.max("Transaction_Date").alias("Last_Transaction_Date"))
    idle = F.datediff(F.lit(as_of), F.col("Last_Transaction_Date"))
    return (
        acct.where(F.col("Close_Date").isNull() & (F.lower("Account_Status") == F.lit("open")))
        .join(last, "Account_ID", "left")
        .where(F.col("Last_Transaction_Date").isNull() | (idle > F.lit(idle_days)))
        .select("Account_ID", "Customer_ID", "Account_Type", "Open_Date", "Last_Transaction_Date",
                idle.alias("Days_Since_Last_Transaction"))
    )


def loan_payment_burden(acct: DataFrame, txn: DataFrame, loan: DataFrame, as_of: date = REPORTING_DAY,
                        months: int = BURDEN_MONTHS) -> DataFrame:
    """Per borrower with active loans: monthly instalments against recent monthly inflows.

    Inflows are those dated in the ``months`` calendar months before the
    reporting day's month; their monthly average is the sum divided by
    ``months``. Burden_Pct = 100 x instalments / average inflows, rounded half
    up to 2 places, null without inflows.
    """
    first_month = F.add_months(F.trunc(F.lit(as_of), "month"), -months)
    window_end = F.trunc(F.lit(as_of), "month")
    recent = txn.where((F.col("Transaction_Date") >= first_month) & (F.col("Transaction_Date") < window_end))
    per_account = recent.groupBy("Account_ID").agg(F.sum(inflow_amount()).alias("_in"))
    inflows = (per_account.join(acct.select("Account_ID", "Customer_ID"), "Account_ID")
               .groupBy("Customer_ID").agg(F.sum("_in").cast("decimal(22,2)").alias("Recent_Inflows")))
    active = loan.where((F.lower("Loan_Status") == F.lit("active")) & F.col("Customer_ID").isNotNull())
    instalments = active.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("Active_Loans"),
        F.sum("Monthly_Installment").cast("decimal(22,2)").alias("Monthly_Instalments"))
    joined = instalments.join(inflows, "Customer_ID", "left")
    recent_inflows = F.coalesce(F.col("Recent_Inflows"), F.lit(0).cast("decimal(22,2)"))
    # 100 x instalments / (inflows / months), in cents so the ratio stays integral.
    burden = half_up_ratio(F.col("Monthly_Instalments") * F.lit(100 * 100 * months),
                           recent_inflows * F.lit(100), 2, 12)
    return joined.select(
        "Customer_ID", "Active_Loans", "Monthly_Instalments",
        recent_inflows.alias("Recent_Inflows"),
        burden.alias("Burden_Pct"),
    )


def segment_churn_matrix(c360: DataFrame) -> DataFrame:
    """Customers, inflows and outflows per customer segment and churn tier."""
    return (
        c360.groupBy("Customer_Segment", "Churn_Risk")
        .agg(F.count(F.lit(1)).alias("Customers_Count"),
             F.sum("Total_Inflows").alias("Total_Inflows"),
             F.sum("Total_Outflows").alias("Total_Outflows"))
        .orderBy(F.asc_nulls_first("Customer_Segment"), risk_position(F.col("Churn_Risk")))
    )


__all__ = ["dormant_accounts", "loan_payment_burden", "segment_churn_matrix"]
