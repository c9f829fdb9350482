"""Encryption status, key protection, effective permissions and notebook scrubbing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encryption_status(server_databases: DataFrame) -> DataFrame:
    """Id, name and encryption flag of every database of the fleet."""
    return server_databases.dropDuplicates(["server_id", "database_id"]).select(
        "server_id", "database_id", "name", "is_encrypted"
    )


def key_certificates(keys: DataFrame, certificates: DataFrame, server_databases: DataFrame) -> DataFrame:
    """Which certificate protects which database encryption key.

    ``keys``: (server_id, database_id, encryption_state, encryptor_thumbprint).
    ``certificates``: (server_id, name, thumbprint). Keys pair with the
    certificate of the same server and thumbprint (inner join); the database
    name comes from the inventory when present.
    """
    certs = certificates.select("server_id", F.col("name").alias("certificate_name"), F.col("thumbprint").alias("encryptor_thumbprint"))
    names = server_databases.dropDuplicates(["server_id", "database_id"]).select(
        "server_id", "database_id", F.col("name").alias("database_name")
    )
    return (
        keys.join(certs, ["server_id", "encryptor_thumbprint"])
        .join(names, ["server_id", "database_id"], "left")
        .select(
            "server_id", "database_id", "database_name", "certificate_name", "encryptor_thumbprint", "encryption_state"
        )
    )


def _namespace(col) -> F.Column:
    return F.lower(F.substring_index(col, "/", 1))


def _like_pattern(col) -> F.Column:
    """An RBAC action pattern as a LIKE pattern: ``*`` becomes ``%``, and
    ``%``, ``_`` and the escape character itself match only themselves."""
    escaped = F.replace(F.replace(F.replace(col, F.lit("\\"), F.lit("\\\\")), F.lit("%"), F.lit("\\%")), F.lit("_"), F.lit("\\_"))
    return F.replace(escaped, F.lit("*"), F.lit("%"))


def _role_matches(roles: DataFrame, operations: DataFrame, field: str) -> DataFrame:
    """(role, operation) pairs where some pattern of ``field`` matches.

    Operations are keyed by their provider namespace and also by ``*``;
    patterns by their namespace, or ``*`` where that holds a wildcard. The pairing
    is therefore an equi-join on that key with the wildcard test as a
    residual, never a product of the two catalogs.
    """
    patterns = roles.select("name", F.explode_outer(field).alias("pattern")).filter(F.col("pattern").isNotNull())
    patterns = patterns.withColumn(
        "_key", F.when(_namespace(F.col("pattern")).contains("*"), F.lit("*")).otherwise(_namespace(F.col("pattern")))
    ).withColumn("_like", _like_pattern(F.col("pattern")))
    ops = operations.select("operation").distinct().withColumn(
        "_key", F.explode(F.array(_namespace(F.col("operation")), F.lit("*")))
    )
    return (
        ops.join(patterns, "_key")
        .filter(F.ilike(F.col("operation"), F.col("_like")))
        .select(F.col("name").alias("role"), "operation")
        .distinct()
    )


def effective_permissions(assignments: DataFrame, roles: DataFrame, operations: DataFrame) -> DataFrame:
    """Operations each principal may perform.

    Per role: operations matching an ``actions`` pattern minus those matching
    a ``not_actions`` pattern (``*`` is a wildcard, case ignored); then the
    union over the principal's roles, per scope.
    """
    allowed = _role_matches(roles, operations, "actions")
    denied = _role_matches(roles, operations, "not_actions")
    per_role = allowed.join(denied, ["role", "operation"], "left_anti")
    return (
        assignments.select("principal", "role", "scope")
        .join(per_role, "role")
        .select("principal", "scope", "operation")
        .distinct()
    )


# Edits that make a stored notebook not save outputs, as SQL over a VARIANT
# ``_doc``: top-level service fields dropped, metadata.saveOutput false, widget
# state emptied and every cell's outputs cleared; all other fields kept.
_SCRUB_SQL = """
to_json(to_variant_object(map_concat(
  map_filter(cast(_doc AS map<string, variant>), (k, v) -> k NOT IN ('id', 'type', 'etag', 'properties')),
  CASE WHEN variant_get(_doc, '$.properties', 'variant') IS NULL THEN map()
  ELSE map('properties', to_variant_object(map_concat(
    map_filter(cast(variant_get(_doc, '$.properties', 'variant') AS map<string, variant>),
               (k, v) -> k NOT IN ('metadata', 'cells')),
    map('metadata', to_variant_object(map_concat(
          map_filter(coalesce(cast(variant_get(_doc, '$.properties.metadata', 'variant') AS map<string, variant>),
                              map()),
                     (k, v) -> k NOT IN ('saveOutput', 'synapse_widget')),
          map('saveOutput', parse_json('false')),
          CASE WHEN variant_get(_doc, '$.properties.metadata.synapse_widget', 'variant') IS NULL THEN map()
          ELSE map('synapse_widget', to_variant_object(map_concat(
            map_filter(cast(variant_get(_doc, '$.properties.metadata.synapse_widget', 'variant')
                            AS map<string, variant>), (k, v) -> k <> 'state'),
            map('state', parse_json('{}')))))
          END))),
    CASE WHEN variant_get(_doc, '$.properties.cells', 'variant') IS NULL THEN map()
    ELSE map('cells', to_variant_object(transform(
      cast(variant_get(_doc, '$.properties.cells', 'variant') AS array<map<string, variant>>),
      c -> to_variant_object(map_concat(map_filter(c, (k, v) -> k <> 'outputs'),
                                        map('outputs', parse_json('[]')))))))
    END)))
  END)))"""


def scrub_notebooks(notebooks: DataFrame, column: str = "document") -> DataFrame:
    """Rewrite notebook JSON so outputs are not saved.

    Parsed as VARIANT, so fields the edit does not name survive untouched
    (key order and number formatting are normalized). Scrubbing twice
    changes nothing more. A text that is no JSON document is passed on as it is.
    """
    return (
        notebooks.withColumn("_doc", F.try_parse_json(column))
        .withColumn(column, F.coalesce(F.expr(_SCRUB_SQL), F.col(column)))
        .drop("_doc")
    )
