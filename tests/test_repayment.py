"""Repayment schedules against plain Python, on given loans and on some made up for the test."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from ledgerlens.operators.repayment import repayment_plans
from ledgerlens.plans import jobs, publish

CENT = Decimal("0.01")


def plain(loan) -> list[tuple]:
    values = (loan.Start_Date, loan.Loan_Amount, loan.Interest_Rate, loan.Monthly_Installment)
    if None in values or values[1] <= 0 or values[3] <= 0 or values[2] < 0:
        return []
    start, balance, rate, instalment = values
    rows = []
    for number in range(1, 601):
        interest = (balance * rate / 1200).quantize(CENT, ROUND_HALF_UP)
        payment = min(instalment, balance + interest)
        month = start.year * 12 + start.month - 1 + number
        rows.append((loan.Loan_ID, number, date(month // 12, month % 12 + 1, 1), balance, interest, payment, balance + interest - payment))
        balance = rows[-1][-1]
        if not balance:
            return rows
    return []


def check(loans, plans, without) -> None:
    active = [r for r in loans.collect() if (r.Loan_Status or "").lower() == "active"]
    with localcontext(prec=2000):
        wanted = [row for loan in active for row in plain(loan)]
    assert sorted(map(tuple, plans.collect())) == sorted(wanted)
    assert {r.Loan_ID for r in without.collect()} == {r.Loan_ID for r in active} - {row[0] for row in wanted}
    assert all(r.reason for r in without.collect())


def test_schedules_of_given_loans(spark, data_root, tmp_path):
    for name in ("odd", "sf0.01"):
        plans = publish.loan_repayment_schedule(spark, f"{data_root}/{name}", str(tmp_path / name))
        assert plans.count() > 0
        check(jobs.clean_loans(spark, f"{data_root}/{name}"), plans, spark.read.parquet(str(tmp_path / name / "loan_repayment" / "without_schedule")))


def test_schedules_of_odd_loans(spark):
    big, start = Decimal("999999999999.99"), date(2024, 1, 31)
    rows = [(1, big, Decimal("999.99"), start, Decimal("9999999999.99")), (2, big, Decimal("0.00"), start, Decimal("9999999999.99")),
            (3, Decimal("600.00"), Decimal("0"), start, Decimal("1")), (4, Decimal("600.01"), Decimal("0"), start, Decimal("1")),
            (5, Decimal("0.01"), Decimal("17"), start, Decimal("5")), (6, None, Decimal("1"), start, Decimal("1")),
            (7, Decimal("5"), Decimal("-1"), start, Decimal("1")), (8, Decimal("0"), Decimal("1"), None, Decimal("1"))]
    loans = spark.createDataFrame([(*r, "ACTIVE") for r in rows], "Loan_ID long, Loan_Amount decimal(14,2), Interest_Rate decimal(5,2), "
                                  "Start_Date date, Monthly_Installment decimal(12,2), Loan_Status string")
    check(loans, *repayment_plans(loans))
    plans, without = repayment_plans(loans.limit(0))
    assert plans.count() == without.count() == 0
