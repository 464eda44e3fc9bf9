"""Independent DuckDB formulations of the reports, used to test the Spark jobs.

Each ``<report>.sql`` file beside the code that computes the report is a
plain ``SELECT`` over shared common table expressions: the loaded tables and
refused rows (``sources/loaded_tables.sql``), the cleaned tables
(``operators/clean_tables.sql``) and the customer profile and marts
(``operators/customer_profile.sql``). :func:`reference_sql` prefixes a report
with those definitions, giving one statement to run in DuckDB over the raw
tables registered as views under their own names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_PREFIX_FILES = [
    _ROOT / "sources" / "loaded_tables.sql",
    _ROOT / "operators" / "clean_tables.sql",
    _ROOT / "operators" / "customer_profile.sql",
]
_SEARCH = [_ROOT / "operators", _ROOT / "sources", _ROOT / "plans", _ROOT / "streaming"]
_PREFIX_NAMES = {p.stem for p in _PREFIX_FILES}

#: The checks counted by the data-quality audit, in report order.
AUDIT_CHECKS = [
    "future_join_dates", "future_transactions", "customers_without_accounts",
    "accounts_without_transactions", "duplicate_customers", "primary_key_violations",
    "foreign_key_violations", "repeated_transaction_content", "transactions_before_account_open",
    "negative_outflow_amounts",
]


@cache
def _prefix() -> str:
    return "WITH\n" + ",\n".join(p.read_text().strip() for p in _PREFIX_FILES) + "\n"


@cache
def _report_files() -> dict[str, Path]:
    found: dict[str, Path] = {}
    for folder in _SEARCH:
        for path in sorted(folder.glob("*.sql")):
            if path.stem not in _PREFIX_NAMES:
                found[path.stem] = path
    return found


def report_body(name: str) -> str:
    """The report's own ``SELECT`` (without the shared definitions)."""
    if name == "data_quality_audit":
        return "\nUNION ALL\n".join(
            f"SELECT '{check}' AS check_name, count(*) AS offenders FROM ({report_body(check)})"
            for check in AUDIT_CHECKS)
    return _report_files()[name].read_text().strip()


def over_bank_tables(select: str) -> str:
    """A ``SELECT`` that may use the shared definitions, as a complete statement."""
    return _prefix() + select


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one report."""
    return over_bank_tables(report_body(name))


def all_reference_sql() -> dict[str, str]:
    names = sorted(set(_report_files()) | {"data_quality_audit"})
    return {name: reference_sql(name) for name in names}
