"""Copies of the bank tables without real names and ids, for tests and training.

Ids are replaced by a keyed permutation, so no table of old and new ids is ever made, and every
table is masked by itself without a join. Names come from a list of invented ones that no customer has.
"""

from __future__ import annotations

from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import SPECS
from ledgerlens.sources.loading import BankTables

#: Syllables of invented names.
SYLLABLES = ["ba", "do", "fe", "gu", "ha", "ji", "ka", "lo", "me", "nu", "pa", "ri", "so", "te", "va", "wi", "xo", "ye", "zu", "qui"]
#: A copy uses at least so many different names.
FEWEST_NAMES = 1000
ROUNDS = 4
LEAST_BITS = 32
LONG_BITS = 64


def _keyed(secret: str, purpose: str, value: Column, bits: int) -> Column:
    """A number below ``2**bits`` (at most 60 bits) that only the secret can tie to ``value``."""
    digest = F.sha2(F.concat(F.lit(f"{secret}\0{purpose}\0"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint").bitwiseAND(F.lit((1 << bits) - 1).cast("bigint"))


def masked_id(secret: str, kind: str, value: Column, lowest: int, highest: int) -> Column:
    """A new id for each id from ``lowest`` to ``highest``, one to one, and outside the range of old ones.

    The ids are permuted within the next power of two by a Feistel network, then moved beyond that range. Ids that are
    negative and large at once leave no free range; they raise ``ValueError``.
    """
    size = max(LEAST_BITS, highest.bit_length(), (-lowest - 1).bit_length() if lowest < 0 else 0)
    start, bits = (0, size) if lowest >= 0 else (-(1 << size), size + 1)
    target = start + (1 << bits)
    if target + (1 << bits) > 1 << (LONG_BITS - 1):
        target = -(1 << (LONG_BITS - 1))
        if target + (1 << bits) > start:
            raise ValueError(f"{kind}: ids from {lowest} to {highest} leave no room for new ones")
    low_bits = bits // 2
    high_bits = bits - low_bits
    moved = value - F.lit(start).cast("bigint")
    high, low = F.shiftright(moved, low_bits), moved.bitwiseAND(F.lit((1 << low_bits) - 1).cast("bigint"))
    for i in range(0, ROUNDS, 2):
        high = high.bitwiseXOR(_keyed(secret, f"{kind}{i}", low, high_bits))
        low = low.bitwiseXOR(_keyed(secret, f"{kind}{i + 1}", high, low_bits))
    return F.shiftleft(high, low_bits).bitwiseOR(low) + F.lit(target).cast("bigint")


def free_names(customers: DataFrame) -> list[str]:
    """Invented names that no customer has as first or last name, whatever the case and outer spaces."""
    spark = customers.sparkSession
    found: list[str] = []
    for endings in count():
        invented = ["".join(s) + "n" * endings for s in product(SYLLABLES, repeat=3)]
        candidates = spark.createDataFrame([(name,) for name in invented], "name string")
        real = customers.select(F.explode(F.array("First_Name", "Last_Name")).alias("name")).select(F.lower(F.trim("name")).alias("name"))
        taken = {row["name"] for row in real.join(F.broadcast(candidates), "name", "left_semi").distinct().collect()}
        found += [name.capitalize() for name in invented if name not in taken]
        if len(found) >= FEWEST_NAMES:
            return found


def mask_tables(tables: BankTables, secret: str) -> BankTables:
    """The loaded tables with new ids and names, and birthdays moved to 1 January.

    Ids of one kind are replaced alike in all tables. Null ids and names, blank names and all other columns
    stay. The same secret gives the same copy of the same tables. Equal names of two customers become
    different ones, as the commonest names could be guessed otherwise.
    """
    by_name = tables.by_name()
    keys = [spec.key for spec in SPECS.values()]
    known: dict[str, list[int]] = {key: [] for key in keys}
    for rows in by_name.values():
        held = [key for key in keys if key in rows.columns]
        bounds = rows.agg(*[f(key) for key in held for f in (F.min, F.max)]).first()
        for i, bound in enumerate(bounds):
            known[held[i // 2]] += [] if bound is None else [bound]
    ids = {key: masked_id(secret, key, F.col(key), min(known[key], default=0), max(known[key], default=0)) for key in keys}
    names = free_names(tables.customers)
    listed = F.split(F.lit(" ".join(names)), " ")

    def invented(column: str) -> Column:
        pick = F.pmod(_keyed(secret, column, F.col("Customer_ID"), 60), F.lit(len(names))).cast("int")
        return F.when(F.trim(column) != "", F.get(listed, pick)).otherwise(F.col(column))

    people = {"First_Name": invented("First_Name"), "Last_Name": invented("Last_Name"), "Birth_Date": F.trunc("Birth_Date", "year")}
    return BankTables(*[rows.withColumns({c: new for c, new in (ids | people).items() if c in rows.columns}) for rows in by_name.values()])
