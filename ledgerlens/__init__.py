"""ledgerlens: retail-bank analytics on Spark.

Raw customers, accounts, transactions and loans are screened into loaded
tables, cleaned, and turned into a customer profile with a churn tier,
loan risk bands, data-quality checks, cash-flow and fraud KPIs, rankings,
running balances and streaming or incremental variants of the same figures.
Every job is a DataFrame plan; nothing is collected to the driver.
"""

from datetime import date

#: Reporting day the bank's reports use unless a caller passes another one.
REPORTING_DAY = date(2026, 4, 1)

__all__ = ["REPORTING_DAY"]
