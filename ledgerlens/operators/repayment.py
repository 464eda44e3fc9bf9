"""Repayment schedules of active loans, payment by payment until the debt is gone.

Each balance follows from the one before, rounded to whole cents, which no built-in function can
express. Tasks therefore take a batch of loans at a time and compute one payment of all of them
together, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_PAYMENTS = 600
#: Loans whose schedules are held at once.
LOANS_AT_ONCE = 1000
#: A yearly percentage in hundredths, times this, is a monthly share.
_MONTHS = 12 * 100 * 100


def _interest(balance: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """A month's interest in cents, rounded half up; split so that no product overflows."""
    whole, rest = np.divmod(balance, _MONTHS)
    return whole * rate + (2 * rest * rate + _MONTHS) // (2 * _MONTHS)


def _schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From loan, balance, rate and instalment (cents and hundredths): all payments, or one row numbered 0 if they do not suffice."""
    for batch in batches:
        for first in range(0, len(batch), LOANS_AT_ONCE):
            loan, balance, rate, instalment = (c.to_numpy() for c in batch.slice(first, LOANS_AT_ONCE).columns)
            steps, open_at = [], np.arange(len(loan))
            for number in range(1, MOST_PAYMENTS + 1):
                if not len(open_at):
                    break
                interest = _interest(balance[open_at], rate[open_at])
                payment = np.minimum(instalment[open_at], balance[open_at] + interest)
                closing = balance[open_at] + interest - payment
                steps.append((open_at, np.full(len(open_at), number), balance[open_at], interest, payment, closing))
                balance = balance.copy()
                balance[open_at] = closing
                # A debt that does not shrink never will.
                open_at = open_at[(closing > 0) & (closing < steps[-1][2])]
            if steps:
                at, *values = (np.concatenate(x) for x in zip(*steps, strict=True))
                repaid = balance[at] == 0
                never = np.flatnonzero(balance > 0)
                columns = [np.concatenate([loan[at[repaid]], loan[never]])]
                columns += [np.concatenate([v[repaid], np.zeros(len(never), np.int64)]) for v in values]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["loan", "number", "opening", "interest", "payment", "closing"])


def repayment_plans(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The schedules of the active cleaned ``loans``, and the ``Loan_ID`` and ``reason`` of those without one.

    Interest is a twelfth of the yearly rate on the opening balance, rounded half up to cents. The last payment is what is left.
    """
    active = loans.where(F.lower("Loan_Status") == "active")
    used = ["Start_Date", "Loan_Amount", "Interest_Rate", "Monthly_Installment"]
    reason = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in used],
        *[F.when(F.col(c) <= 0, F.lit(f"{c} is not above 0")) for c in ("Loan_Amount", "Monthly_Installment")],
        F.when(F.col("Interest_Rate") < 0, F.lit("Interest_Rate is negative")))
    checked = active.withColumn("reason", reason)
    cents = [(F.col(c) * 100).cast("long").alias(c) for c in used[1:]]
    steps = checked.where("reason is null").select("Loan_ID", *cents).mapInArrow(
        _schedule, "loan long, number long, opening long, interest long, payment long, closing long")
    money = {"Opening_Balance": ("opening", 14), "Interest": ("interest", 14), "Payment": ("payment", 12), "Closing_Balance": ("closing", 14)}
    plans = steps.where("number > 0").join(active.select("Loan_ID", "Start_Date"), F.col("loan") == F.col("Loan_ID")).select(
        "Loan_ID", F.col("number").cast("int").alias("Payment_Number"),
        F.add_months(F.trunc("Start_Date", "month"), F.col("number").cast("int")).alias("Payment_Month"),
        *[(F.col(c).cast("decimal(18,0)") / 100).cast(f"decimal({size},2)").alias(name) for name, (c, size) in money.items()])
    endless = steps.where("number = 0").select(F.col("loan").alias("Loan_ID"), F.lit(f"not repaid by {MOST_PAYMENTS} payments").alias("reason"))
    return plans, checked.where("reason is not null").select("Loan_ID", "reason").unionByName(endless)
