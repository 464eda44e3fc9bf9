"""A Bloom filter built and tested with DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap as Spark's bitmap functions build them.
BITMAP_BITS = 32768
#: 32 MB, the most that is sent to the tasks.
MAX_FILTER_BITS = 1 << 28
BITS_PER_ROW = 16


def _positions(h: Column, bits: int) -> list[Column]:
    """Two places in the filter, from 1 on, for a 64-bit hash."""
    return [F.pmod(part, F.lit(bits)) + 1 for part in (h, F.shiftrightunsigned(h, 32))]


def bloom_bitmaps(hashes: DataFrame, column: str, rows: int, times: int = 1) -> tuple[DataFrame, int]:
    """The filter's bitmaps by ``bucket``, from 1 on, without empty ones, and its number of bits."""
    bits = BITMAP_BITS
    while bits < min(rows * BITS_PER_ROW, MAX_FILTER_BITS):
        bits *= 2
    return (
        hashes.select(F.explode(F.array(*_positions(F.col(column), bits))).alias("bit"))
        .groupBy("bit").agg(F.count(F.lit(1)).alias("hits")).where(F.col("hits") >= times)
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
    ), bits


def bloom_filter(hashes: DataFrame, column: str, rows: int, times: int = 1) -> Callable[[Column], Column]:
    """A test that is true for every 64-bit hash that ``column`` holds at least ``times`` times.

    It is also true for a small share of the others. The filter grows with
    ``rows`` up to ``MAX_FILTER_BITS``; past a sixteenth as many rows that share grows.
    """
    bitmaps, bits = bloom_bitmaps(hashes, column, rows, times)
    # A bucket without a bit gets an empty bitmap.
    numbers = F.sequence(F.lit(1).cast("long"), F.lit(bits // BITMAP_BITS).cast("long"))
    stored = (
        bitmaps.agg(F.map_from_entries(F.collect_list(F.struct("bucket", "bitmap"))).alias("found"))
        .select(F.transform(numbers, lambda b: F.coalesce(F.element_at("found", b), F.lit(bytearray()))))
        .scalar()
    )

    def is_set(position: Column) -> Column:
        bitmap = F.element_at(stored, F.bitmap_bucket_number(position).cast("int"))
        place = F.bitmap_bit_position(position)
        byte = F.hex(F.substring(bitmap, (F.floor(place / 8) + 1).cast("int"), F.lit(1)))
        return F.coalesce(F.getbit(F.conv(byte, 16, 10).cast("long"), (place % 8).cast("int")) == 1, F.lit(False))

    return lambda h: is_set(_positions(h, bits)[0]) & is_set(_positions(h, bits)[1])
