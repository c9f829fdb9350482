"""Column expressions shared by the operators.

All of them stay inside Spark's built-in expressions (and so inside
whole-stage code generation); none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrim_name(col: str | Column) -> Column:
    """Names as servers export them, without the trailing blank padding."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def name_key(col: str | Column) -> Column:
    """Comparison key for names: case and trailing blanks ignored."""
    return F.lower(rtrim_name(col))


def guarded_div(numerator: str, denominator: str, when_zero: Column | None = None) -> Column:
    """Integer division truncating toward zero; ``when_zero`` (default 0) if the divisor is 0.

    Arguments are SQL expressions over the row, so ``div`` stays a single
    JVM expression. A NULL operand gives NULL.
    """
    fallback = F.lit(0).cast("long") if when_zero is None else when_zero
    return F.when(F.expr(f"({denominator})") == 0, fallback).otherwise(
        F.expr(f"({numerator}) div ({denominator})")
    )


def whole_seconds_between(earlier: str | Column, later: str | Column) -> Column:
    """Seconds between two instants after truncating both to whole seconds.

    This counts second boundaries crossed: 00:00:00.9 to 00:00:01.1 is 1.
    """
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    l_ = F.col(later) if isinstance(later, str) else later
    return F.unix_seconds(l_) - F.unix_seconds(e)


def xml_escape(col: Column) -> Column:
    """Escape the three characters that cannot appear raw in element text."""
    return F.replace(F.replace(F.replace(col, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def major_version(col: str | Column) -> Column:
    """Major version as an integer: the text of ``product_version`` before the first dot."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, ".", 1).try_cast("int")


def day_of(col: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def hour_start(col: str | Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)
