"""Security and governance reports over the database inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import governance as G
from fleetlens.sources.tables import table


def encryption_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.encryption_status(table(spark, tables_dir, "server_databases"))


def key_certificates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads exported ``encryption_keys`` and ``certificates`` next to the inventory."""
    return G.key_certificates(
        table(spark, tables_dir, "encryption_keys"),
        table(spark, tables_dir, "certificates"),
        table(spark, tables_dir, "server_databases"),
    )


def notebook_scrub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads an exported ``notebooks`` table (name, document)."""
    return G.scrub_notebooks(table(spark, tables_dir, "notebooks"))


ENCRYPTION_STATUS_SQL = """
SELECT DISTINCT server_id, database_id, name, is_encrypted FROM server_databases
"""
