"""Index-maintenance advice: eligibility, candidates, actions, statements, logs.

The advice is computed for the whole fleet in one lazy plan and only ever
rendered as text; nothing here runs a statement against a server.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import major_version
from fleetlens.operators.storage import INDEX, leaf_rows

# Column types whose max-length columns block online rebuilds before
# major version 11.
LOB_TYPES = ["image", "text", "ntext", "varchar", "nvarchar", "varbinary", "xml"]

# Defaults of the maintenance routine.
MIN_PAGES = 1000
MIN_RANGE_SCANS = 1000
REORGANIZE_ABOVE = 5.0
REBUILD_ABOVE = 30.0
MAXDOP = 8


class Settings(NamedTuple):
    """What a maintenance run may do; ``page_lock_policy`` says how it rebuilds indexes that forbid page locks.

    ``EnablePageLock`` allows page locks for the time of an online rebuild;
    ``SetMDOP1`` rebuilds offline on one processor instead.
    """

    min_pages: int = MIN_PAGES
    min_scans: int = MIN_RANGE_SCANS
    online: bool = True
    maxdop: int = MAXDOP
    sort_in_tempdb: str = "OFF"
    page_lock_policy: str = "EnablePageLock"


# Settings by server profile; other servers use the defaults.
PROFILE_SETTINGS = {
    "migration": Settings(online=False, maxdop=4),
    "proactive": Settings(maxdop=1, sort_in_tempdb="ON"),
    "cluster": Settings(min_pages=500, min_scans=100, page_lock_policy="SetMDOP1"),
}

PLAN_COLUMNS = [
    "server_id", "collection_time", "database_id", "object_id", "index_id", "schema_name", "table_name",
    "index_name", "partition_number", "avg_fragmentation_in_percent", "skip_reason", "action", "online",
    "maxdop", "toggle_page_locks",
]


def inventory(server_databases: DataFrame) -> DataFrame:
    """One row per (server_id, database_id) of the database inventory."""
    return server_databases.dropDuplicates(["server_id", "database_id"])


def _skip_reason(major: Column) -> Column:
    return (
        F.when(F.col("is_read_only"), F.lit("read_only"))
        .when(F.col("source_database_id").isNotNull(), F.lit("snapshot"))
        .when((major >= 11) & (F.col("replica_role") == 2), F.lit("secondary"))
    )


def database_eligibility(server_databases: DataFrame, servers: DataFrame) -> DataFrame:
    """Whether index maintenance must skip each database, and why.

    Read-only first, then database snapshots, then (from major version 11) a
    secondary replica. A server missing from ``servers`` gives no
    ``secondary``.
    """
    versions = servers.select("server_id", major_version("product_version").alias("_major"))
    return (
        inventory(server_databases)
        .join(versions, "server_id", "left")
        .select("server_id", "database_id", "name", _skip_reason(F.col("_major")).alias("skip_reason"))
    )


def large_object_tables(index_stats: DataFrame) -> DataFrame:
    """Tables with a max-length column of a large-object type, per snapshot."""
    lob = F.exists(
        "wide_columns",
        lambda c: (c["max_length"] == -1) & F.lower(F.trim(c["type_name"])).isin(LOB_TYPES),
    )
    key = ["server_id", "collection_time", "database_id", "object_id"]
    return (
        index_stats.filter(lob)
        .groupBy(*key)
        .agg(F.min("schema_name").alias("schema_name"), F.min("table_name").alias("table_name"))
    )


def index_candidates(index_stats: DataFrame, min_pages: int | Column = MIN_PAGES, min_scans: int | Column = MIN_RANGE_SCANS) -> DataFrame:
    """Heavily used indexes: one row per index, its most fragmented
    qualifying partition (NULL fragmentation lowest, then the lowest
    partition number)."""
    rows = leaf_rows(index_stats).filter(
        (F.col("index_id") > 0) & (F.col("page_count") >= min_pages) & (F.col("range_scan_count") >= min_scans)
    )
    w = Window.partitionBy(*INDEX).orderBy(
        F.col("avg_fragmentation_in_percent").desc_nulls_last(), F.col("partition_number").asc()
    )
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def index_actions(
    candidates: DataFrame,
    server_databases: DataFrame,
    servers: DataFrame,
    lob_tables: DataFrame,
) -> DataFrame:
    """Choose nothing, reorganize or rebuild, with online, parallelism and
    page-lock settings; the first matching rule wins:

    * skipped database: no action;
    * fragmentation NULL or <= 5: ``none``;
    * <= 30: ``reorganize``, toggling page locks on when they are off;
    * above: ``rebuild`` with MAXDOP 8, offline when the edition has no
      online rebuild (neither Enterprise nor Developer) or, before major
      version 11, the table holds a large-object column; otherwise online,
      toggling page locks on when they are off.

    Inventory, servers and LOB tables are one row per key and far smaller
    than the statistics, so the joins are left to the planner's
    size-checked broadcast.
    """
    srv = servers.select("server_id", major_version("product_version").alias("_major"), "edition")
    inv = inventory(server_databases).select(
        "server_id", "database_id", "is_read_only", "source_database_id", "replica_role"
    )
    lob = lob_tables.select("server_id", "collection_time", "database_id", "object_id", F.lit(True).alias("_lob"))
    frag = F.col("avg_fragmentation_in_percent")
    online_edition = F.coalesce(
        F.contains("edition", F.lit("Enterprise")) | F.contains("edition", F.lit("Developer")), F.lit(False)
    )
    offline = (~online_edition) | (F.coalesce(F.col("_major") < 11, F.lit(False)) & F.coalesce(F.col("_lob"), F.lit(False)))
    joined = (
        candidates.join(inv, ["server_id", "database_id"], "left")
        .join(srv, "server_id", "left")
        .join(lob, ["server_id", "collection_time", "database_id", "object_id"], "left")
        .withColumn("skip_reason", _skip_reason(F.col("_major")))
    )
    skipped = F.col("skip_reason").isNotNull()
    action = (
        F.when(skipped, F.lit(None).cast("string"))
        .when(frag.isNull() | (frag <= REORGANIZE_ABOVE), F.lit("none"))
        .when(frag <= REBUILD_ABOVE, F.lit("reorganize"))
        .otherwise(F.lit("rebuild"))
    )
    return joined.withColumn("action", action).select(
        "server_id", "collection_time", "database_id", "object_id", "index_id", "schema_name", "table_name",
        "index_name", "partition_number", "avg_fragmentation_in_percent", "skip_reason", "action",
        F.when(F.col("action") == "rebuild", ~offline).alias("online"),
        F.when(F.col("action") == "rebuild", F.lit(MAXDOP)).alias("maxdop"),
        F.when(
            (F.col("action") == "reorganize") | ((F.col("action") == "rebuild") & ~offline),
            ~F.col("allow_page_locks"),
        ).alias("toggle_page_locks"),
    )


def _bracket(col: str) -> Column:
    return F.concat(F.lit("["), F.replace(F.col(col), F.lit("]"), F.lit("]]")), F.lit("]"))


def _statement(sort_in_tempdb: Column) -> Column:
    """The ``ALTER INDEX`` text of a planned action; names are bracketed with any ``]`` doubled."""
    target = F.concat(F.lit("ALTER INDEX "), _bracket("index_name"), F.lit(" ON "), _bracket("schema_name"), F.lit("."), _bracket("table_name"))

    def locks(v: str) -> Column:
        return F.concat(target, F.lit(f" set (ALLOW_PAGE_LOCKS={v});"))

    maxdop = F.col("maxdop").cast("string")
    reorganize = F.concat(target, F.lit(" REORGANIZE;"))
    offline = F.concat(target, F.lit(" REBUILD WITH(MAXDOP="), maxdop, F.lit(",SORT_IN_TEMPDB="), sort_in_tempdb, F.lit(");"))
    online = F.concat(target, F.lit(" REBUILD WITH (ONLINE = ON,MAXDOP="), maxdop, F.lit(",SORT_IN_TEMPDB="), sort_in_tempdb, F.lit(");"))
    toggle = F.coalesce(F.col("toggle_page_locks"), F.lit(False))
    return (
        F.when((F.col("action") == "reorganize") & toggle,
               F.concat(locks("ON"), F.lit(" "), reorganize, F.lit(" "), locks("OFF")))
        .when(F.col("action") == "reorganize", reorganize)
        .when(~F.col("online"), offline)
        .when(toggle, F.concat(locks("ON"), online, locks("OFF")))
        .otherwise(online)
    )


def maintenance_statements(actions: DataFrame) -> DataFrame:
    """Render each reorganize or rebuild as its ``ALTER INDEX`` text.

    Statements are numbered per database snapshot by object and index id.
    """
    w = Window.partitionBy("server_id", "collection_time", "database_id").orderBy("object_id", "index_id")
    return actions.filter(F.col("action").isin("reorganize", "rebuild")).select(
        "server_id", "collection_time", "database_id", "object_id", "index_id",
        F.row_number().over(w).alias("seq"), _statement(F.lit("OFF")).alias("statement"),
    )


def with_settings(rows: DataFrame, servers: DataFrame, settings: dict[str, Settings]) -> DataFrame:
    """Adds the maintenance settings of each row's server, by its profile, as the struct ``settings``."""

    def struct(values: Settings) -> Column:
        return F.struct(*[F.lit(value).alias(name) for name, value in values._asdict().items()])

    chosen = F.coalesce(*[F.when(F.col("profile") == profile, struct(values)) for profile, values in settings.items()], struct(Settings()))
    return rows.join(servers.select("server_id", "profile"), "server_id", "left").withColumn("settings", chosen).drop("profile")


def maintenance_by_settings(
    index_stats: DataFrame, server_databases: DataFrame, servers: DataFrame, settings: dict[str, Settings] | None = None
) -> DataFrame:
    """Planned reorganizations and rebuilds with their texts, under the settings of each server's profile."""
    settings = PROFILE_SETTINGS if settings is None else settings
    candidates = index_candidates(with_settings(index_stats, servers, settings), F.col("settings.min_pages"), F.col("settings.min_scans"))
    actions = index_actions(candidates.drop("settings"), server_databases, servers, large_object_tables(index_stats))
    planned = with_settings(actions.filter(F.col("action").isin("reorganize", "rebuild")), servers, settings)

    rebuild, locked = F.col("action") == "rebuild", F.coalesce("toggle_page_locks", F.lit(False)) & (F.col("settings.maxdop") > 1)
    may_be_online = F.col("online") & F.col("settings.online")
    one_processor = may_be_online & locked & (F.col("settings.page_lock_policy") == "SetMDOP1")
    return planned.withColumns({
        "online": F.when(rebuild, may_be_online & ~one_processor),
        "maxdop": F.when(rebuild, F.when(one_processor, 1).otherwise(F.col("settings.maxdop"))),
        "toggle_page_locks": F.when(rebuild, locked).otherwise(F.col("toggle_page_locks")),
    }).select(
        "server_id", "collection_time", "database_id", "object_id", "index_id", "action", "online", "maxdop",
        _statement(F.col("settings.sort_in_tempdb")).alias("statement"),
    )


def maintenance_log(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One log row per maintenance run.

    ``runs``: (server_id, run_id, database_name, start_date, end_date,
    skip_reason). ``outcomes``: (server_id, run_id, seq, statement, started,
    ended, error_number, error_message), one row per statement run. The log
    is CRLF-separated: a header, then the skip reason, or each statement with
    its duration in seconds or its error, in ``seq`` order. Statements are
    gathered per run (one database's indexes), sorted in the row and joined.
    """
    line = F.concat_ws(
        "",
        F.col("statement"),
        F.when(
            F.col("error_number").isNotNull(),
            F.concat(F.lit(" -- error "), F.col("error_number").cast("string"), F.lit(": "), F.coalesce(F.col("error_message"), F.lit(""))),
        ).otherwise(
            F.concat(F.lit(" -- "), (F.unix_seconds("ended") - F.unix_seconds("started")).cast("string"), F.lit(" s"))
        ),
    )
    lines = outcomes.groupBy("server_id", "run_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", line.alias("line")))).alias("_lines")
    )
    header = F.concat(
        F.lit("Index maintenance of "), F.col("database_name"), F.lit(" started "),
        F.date_format("start_date", "yyyy-MM-dd HH:mm:ss"),
    )
    body = F.when(
        F.col("skip_reason").isNotNull(), F.concat(F.lit("Skipped: "), F.col("skip_reason"))
    ).otherwise(F.array_join(F.transform(F.coalesce("_lines", F.array()), lambda x: x["line"]), "\r\n"))
    return runs.join(lines, ["server_id", "run_id"], "left").select(
        "server_id", "run_id", "database_name",
        F.lit("Index Rebuilding").alias("operation"),
        "start_date", "end_date",
        (F.unix_seconds("end_date") - F.unix_seconds("start_date")).alias("duration_s"),
        F.concat_ws("\r\n", header, body).alias("log_info"),
    )
