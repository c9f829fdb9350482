"""Reading OS collector logs exported as wide CSV.

The collector's CSV export has one row per sample time and one column per
counter path; the first column holds the time and its header names the
format and time zone, e.g. ``(PDH-CSV 4.0) (Coordinated Universal Time)(0)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The first cell of every export's header line starts with this.
HEADER_START = "(PDH-CSV"
# Sample time text as the collector writes it, with three digits after the point or up to six.
TIME_FORMAT = "MM/dd/yyyy HH:mm:ss.SSSSSS"


def _cells(line: Column) -> Column:
    """Cells of a CSV line, without their quotes; doubled quotes become single ones."""
    raw = F.regexp_extract_all(line, F.lit(r'(^|,)("[^"]*(?:""[^"]*)*"|[^,"]*)'), 2)
    return F.transform(raw, lambda cell: F.replace(F.regexp_replace(cell, r'^"|"$', ""), F.lit('""'), F.lit('"')))


def read_counter_log(spark: SparkSession, path: str, time_format: str = TIME_FORMAT) -> DataFrame:
    """Long-form ``(sample_time, path, value)`` rows from wide CSV exports.

    Files of a folder may hold different counters in any order: every line is
    matched with the header of its own file. Values stay text, as in a
    long-form log: blanks are parsed later. A file without a header line fails
    the read.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file")).filter(F.trim("value") != "")
    is_header = F.startswith(F.ltrim(F.replace("value", F.lit('"'), F.lit(""))), F.lit(HEADER_START))
    headers = lines.filter(is_header).groupBy("file").agg(_cells(F.min("value")).alias("header"))
    header = F.coalesce("header", F.raise_error(F.concat(F.lit("no header line in "), F.col("file"))).cast("array<string>"))
    rows = lines.filter(~is_header).join(headers, "file", "left").select(header.alias("paths"), _cells(F.col("value")).alias("cells"))
    cells = F.arrays_zip(F.expr("slice(paths, 2, size(paths))").alias("path"), F.expr("slice(cells, 2, size(paths))").alias("value"))
    return rows.select(F.to_timestamp(F.col("cells")[0], time_format).alias("sample_time"), F.inline(cells).alias("path", "value"))
