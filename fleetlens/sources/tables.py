"""Scans of exported system-view snapshots and inventory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas


def read_snapshot(spark: SparkSession, view: str, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Typed scan of one exported view in Parquet, CSV or JSON.

    The declared schema is enforced: Parquet files with other stored types
    fail at read time; CSV and JSON are parsed with it (``FAILFAST``).
    """
    schema = schemas.TELEMETRY_TABLES[view]
    reader = spark.read.schema(schema).format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
        if fmt == "csv":
            reader = reader.option("header", "true")
    return reader.options(**options).load(path)


def require_declared_schema(spark: SparkSession, view: str, path: str) -> None:
    """Raise unless the Parquet files at ``path`` store every declared column of ``view`` in its declared type."""
    stored = {field.name: field.dataType.simpleString() for field in spark.read.parquet(path).schema}
    wrong = [
        f"{field.name} is {stored.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schemas.TELEMETRY_TABLES[view]
        if stored.get(field.name) != field.dataType.simpleString()
    ]
    if wrong:
        raise ValueError(f"{view} at {path}: {'; '.join(wrong)}")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; telemetry tables use their declared schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if name in schemas.TELEMETRY_TABLES:
        return read_snapshot(spark, name, path)
    return spark.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
