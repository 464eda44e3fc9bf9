"""Delimited text files that keep every value: for extracts from other systems, and for spreadsheets and BI tools.

Files are UTF-8 with a header line and commas between values. Null is written as nothing and
empty text as ``""``; text with commas, quotes or line breaks stands in quotes, quotes within doubled.
Outer spaces and tabs belong to the text. A quoted line break keeps a file from
being split, so large tables should come in many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for null while a file is parsed. Text columns are much shorter, so no value is taken for it.
_NO_VALUE = "\uE000" * 200


class TextFileError(ValueError):
    """A text file whose header does not fit the table."""


def write_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as text files in the folder ``path``, replacing what is there; the order of rows is kept."""
    as_text = df.select(*[F.col(f.name).cast("string").alias(f.name) for f in df.schema])
    as_text.write.mode("overwrite").options(**_FORMAT, nullValue="", emptyValue='""').csv(path)


def _typed(field: T.StructField) -> Column:
    """The column's text as its declared type; an error names a value that does not fit."""
    text = F.col(field.name)
    kind = field.dataType
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.BooleanType):
        lower = F.lower(text)
        value, form = F.when(lower.isin("1", "true"), True).when(lower.isin("0", "false"), False), ".*"
    else:
        places = kind.scale if isinstance(kind, T.DecimalType) else 0
        form = r"[0-9]{4}-[0-9]{2}-[0-9]{2}" if isinstance(kind, T.DateType) else (
            r"[+-]?[0-9]+" + (rf"(\.[0-9]{{1,{places}}})?" if places else ""))
        value = text.try_cast(kind)
    fits = value.isNotNull() & text.rlike(f"^(?:{form})$")
    error = F.raise_error(F.concat(F.lit(f"{field.name} is no {kind.simpleString()}: "), text)).cast(kind)
    return F.when(text.isNull(), F.lit(None).cast(kind)).when(fits, value).otherwise(error).alias(field.name)


def read_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the text files at ``path`` into ``schema``; columns are found by their header names, in any order.

    Raises :class:`TextFileError` on a missing or unknown column. Reading a column stops on the first value that
    does not fit its type: whole numbers, decimals with no more places than declared, dates as
    YYYY-MM-DD, flags as 1, 0, true or false. All files at ``path`` must share one header.
    """
    reader = spark.read.options(**_FORMAT, multiLine=True, nullValue=_NO_VALUE, emptyValue="", mode="FAILFAST")
    header = reader.csv(path).columns
    if sorted(header) != sorted(schema.names):
        missing, unknown = sorted(set(schema.names) - set(header)), sorted(set(header) - set(schema.names))
        raise TextFileError(f"{path}: missing columns {missing}, unknown columns {unknown}")
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in header])
    return reader.schema(as_text).option("enforceSchema", False).csv(path).select(*map(_typed, schema))
