"""What belongs together, what depends on what, and what got slower when servers are migrated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.activity import SNAP_SESSION, cut_statement, distinct_texts
from fleetlens.operators.graph import smallest_linked
from fleetlens.session import scratch_path

_WORD = r"A-Za-z0-9_@#$\x{80}-\x{10FFFF}"

# A statement's parts from left to right: comments, strings, words, and what lies between them.
_PARTS = rf"--[^\r\n]*+|/\*(?s:.*?)(?:\*/|\z)|[Nn]?'(?:[^']++|'')*+(?:'|\z)|[{_WORD}]++|[^{_WORD}'/-]++|[/-]"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_NAME_PART = rf'(?:\[[^\]]++\]|"[^"]++"|[{_WORD}]++)'
_NAME = rf"{_NAME_PART}(?: ?\.+ ?{_NAME_PART})*+"
_START = rf"(?<![{_WORD}.\[])"
_TOP = r"(?:top ?\([^)]*\) )?"
_NO_NAME = r"(?!(?:as|default|from|into|output|select|set|statistics|top|values)\b)"

# How statements name what they use: access, kind of object, and the words before the name.
_USES = [
    ("read", "table", rf"(?:(?<!delete (?:top ?\([^)]{{1,30}}\) )?)from|join|using) (?!{_NAME} ?\()"),
    ("write", "table", rf"(?:(?:insert|merge|update) {_TOP}|delete {_TOP}(?:from )?|into |truncate table )"),
    ("execute", "procedure", rf"exec(?:ute)? (?:@[{_WORD}]+ ?= ?)?"),
]


def _rewrite(text: Column, literals: bool) -> Column:
    """Comments as blanks, strings (and numbers, with ``literals``) as ``?``, A-Z in lower case, single blanks."""
    def part(p: Column) -> Column:
        kept = F.when(p.rlike(r"^(--|/\*)"), " ").when(p.rlike("^[Nn]?'"), "?")
        return (kept.when(p.rlike("^[0-9]"), "?") if literals else kept).otherwise(F.translate(p, _UPPER, _LOWER))

    parts = F.transform(F.regexp_extract_all(text, F.lit(_PARTS), F.lit(0)), part)
    return F.btrim(F.regexp_replace(F.array_join(parts, ""), r"[ \t\r\n]+", " "), F.lit(" ;"))


def statement_shape(text: Column) -> Column:
    """The statement without what differs from call to call: literals, comments, spacing, case.

    Read once from left to right, so quotes in comments and dashes in strings
    mean nothing. Unended comments and strings run to the end.
    """
    return _rewrite(text, literals=True)


def _statements(requests: DataFrame, sql_texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests (exact repeats once) and the distinct statements they ran, both with ``sql_handle``, ``_from`` and ``_to``.

    Texts are cut and read once for each statement, however many requests ran it.
    """
    placed = requests.filter(F.col("sql_handle").isNotNull()).dropDuplicates().withColumns({
        "_from": F.coalesce("statement_start_offset", F.lit(0)), "_to": F.coalesce("statement_end_offset", F.lit(-1)),
    })
    cut = cut_statement("text", "_from", "_to").alias("statement")
    places = placed.select("sql_handle", "_from", "_to").distinct()
    return placed, places.join(distinct_texts(sql_texts), "sql_handle").select("sql_handle", "_from", "_to", cut).filter("statement IS NOT NULL")


def statement_cost_change(requests: DataFrame, sql_texts: DataFrame, change_time: str) -> DataFrame:
    """Requests and median costs of each statement shape before and after ``change_time``, per server.

    Medians are exact, the lower of two middle values. Equal values are counted
    before the shuffle and running counts find the middle, so a statement with any
    number of requests fits. Requests carry a digest of the shape; its text joins last.
    """
    placed, statements = _statements(requests, sql_texts)
    shapes = statements.select("sql_handle", "_from", "_to", statement_shape(F.col("statement")).alias("shape")).withColumn("_shape", F.sha2("shape", 256))
    measures = {"elapsed_ms": "total_elapsed_time", "cpu_ms": "cpu_time", "logical_reads": "logical_reads"}
    after = F.col("collection_time") >= F.to_timestamp(F.lit(change_time))
    values = F.explode(F.create_map(*[c for name, column in measures.items() for c in (F.lit(name), F.col(column))])).alias("_measure", "_value")
    counts = (
        placed.join(shapes.drop("shape"), ["sql_handle", "_from", "_to"])
        .select("server_id", "_shape", F.when(after, "after").otherwise("before").alias("_side"), values)
        .groupBy("server_id", "_shape", "_side", "_measure", "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    group = Window.partitionBy("server_id", "_shape", "_side", "_measure")
    ranked = counts.withColumns({"_all": F.sum("_n").over(group), "_upto": F.sum("_n").over(group.orderBy("_value"))})

    def of(side: str, measure: str) -> Column:
        return (F.col("_side") == side) & (F.col("_measure") == measure)

    sides = ("before", "after")
    columns = [F.max(F.when(of(side, "elapsed_ms"), F.col("_all"))).alias(f"{side}_requests") for side in sides]
    columns += [F.min(F.when(of(side, m), F.col("_value"))).alias(f"{side}_{m}") for m in measures for side in sides]
    ratio = F.try_divide(F.col("after_elapsed_ms").cast("double"), F.col("before_elapsed_ms").cast("double"))
    return (
        ranked.filter(2 * F.col("_upto") >= F.col("_all"))
        .groupBy("server_id", "_shape")
        .agg(*columns)
        .filter("before_requests > 0 AND after_requests > 0")
        .join(shapes.select("_shape", "shape").dropDuplicates(["_shape"]), "_shape")
        .select(
            "server_id", "shape", *[f"{side}_requests" for side in sides],
            *[f"{side}_{m}" for m in measures for side in sides], ratio.alias("elapsed_ratio"),
        )
    )


def used_objects(statements: DataFrame) -> DataFrame:
    """One row for each table and procedure that a ``statement`` names: object_name, kind and access, beside the other columns.

    Names are in lower case without brackets or quotes. Temporary tables, table
    variables, functions and names defined in the statement itself are left out;
    a write to an alias counts for the table behind it. Names inside dynamic SQL
    and second tables of comma-separated lists aren't seen.
    """
    text = F.col("_text")
    aliased = F.lit(rf"{_START}(?:from|join|merge) ({_NAME})(?= (?:as )?({_NAME_PART}))")
    aliases = F.arrays_zip(F.regexp_extract_all(text, aliased, F.lit(1)).alias("name"), F.regexp_extract_all(text, aliased, F.lit(2)).alias("alias"))
    defined = F.regexp_extract_all(text, F.lit(rf"(?:{_START}with|,) ({_NAME_PART})(?: ?\([^)]*\))? as ?\("), F.lit(1))

    def found(access: str, kind: str, before: str) -> Column:
        names = F.regexp_extract_all(text, F.lit(rf"{_START}{before}{_NO_NAME}({_NAME})"), F.lit(1))
        if access == "write":
            names = F.transform(names, lambda n: F.coalesce(F.try_element_at(F.filter("_aliases", lambda a: a["alias"] == n), F.lit(1))["name"], n))
        names = F.filter(F.array_except(names, "_defined"), lambda n: ~n.rlike(r"^\[?[#@]"))
        return F.transform(names, lambda n: F.struct(
            F.regexp_replace(n, r'[\[\]"]| (?=\.)|(?<=\.) ', "").alias("object_name"), F.lit(kind).alias("kind"), F.lit(access).alias("access")
        ))

    # Separate steps, so that each text is rewritten and searched for aliases once.
    read = statements.withColumn("_text", _rewrite(F.col("statement"), literals=False)).withColumns({"_aliases": aliases, "_defined": defined})
    uses = read.withColumn("_use", F.explode(F.array_distinct(F.concat(*[found(*use) for use in _USES]))))
    return uses.select(*statements.columns, "_use.*")


def program_dependencies(requests: DataFrame, sessions: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Tables and procedures that each program and login used on every server, with how often and when.

    Requests without a session row count under NULL names. They are added up by
    statement first, so names are read from each statement once.
    """
    placed, statements = _statements(requests, sql_texts)
    who = sessions.dropDuplicates(SNAP_SESSION).select(*SNAP_SESSION, "program_name", "login_name")
    place, user = ["sql_handle", "_from", "_to"], ["server_id", "program_name", "login_name"]
    ran = placed.join(who, SNAP_SESSION, "left").groupBy(*user, *place).agg(
        F.count(F.lit(1)).alias("_n"), F.min("collection_time").alias("_first"), F.max("collection_time").alias("_last")
    )
    uses = used_objects(statements).drop("statement")
    return ran.join(uses, place).groupBy(*user, "object_name", "kind", "access").agg(
        F.sum("_n").alias("requests"), F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen")
    )


def migration_groups(servers: DataFrame, sessions: DataFrame, server_databases: DataFrame, min_logins: int = 3) -> DataFrame:
    """Servers that must move together: they share applications' logins or replicas of a database.

    Two servers are linked by ``min_logins`` common logins or one common replicated
    database. Logins on more than half of the fleet belong to administrators and
    don't count.

    Servers with equal logins and databases are compared as one. Two sets that share
    enough also share one of their rarer members, so sets meet only there, and
    each pair is kept at its first common member.
    """
    spark, path = servers.sparkSession, scratch_path(servers.sparkSession, "migration_groups")
    fleet = servers.select("server_id").distinct()
    size = fleet.count()
    logins = sessions.filter("is_user_process").select("server_id", F.lit(1).alias("kind"), F.col("login_name").alias("name"))
    replicas = server_databases.select("server_id", F.lit(0).alias("kind"), F.col("group_database_id").alias("name"))
    marks = logins.union(replicas).filter("name IS NOT NULL").distinct().join(fleet, "server_id", "left_semi")
    spread = marks.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("spread")).filter(
        (F.col("spread") > 1) & ((F.col("kind") == 0) | (2 * F.col("spread") <= size))
    )
    sets = marks.join(spread, ["kind", "name"]).groupBy("server_id").agg(F.sort_array(F.collect_list(F.struct("kind", "spread", "name"))).alias("marks"))

    def enough(common: Column) -> Column:
        return (F.size(common) >= min_logins) | F.exists(common, lambda m: m["kind"] == 0)

    equal = Window.partitionBy("marks")
    sets.filter(enough(F.col("marks"))).withColumns({
        "like": F.min("server_id").over(equal), "servers": F.count(F.lit(1)).over(equal),
    }).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")

    replicated = F.size(F.filter("marks", lambda m: m["kind"] == 0))
    rarer = F.slice("marks", F.lit(1), F.greatest(replicated, F.size("marks") - (min_logins - 1)))
    one = sets.filter("server_id = like").select(F.col("like").alias("node"), "servers", "marks", F.explode(rarer).alias("mark"))
    two = one.select(F.col("node").alias("other"), F.col("servers").alias("other_servers"), F.col("marks").alias("other_marks"), "mark")
    common = F.array_intersect("marks", "other_marks")
    met = one.join(two, "mark").filter(F.col("node") < F.col("other")).filter((common[0] == F.col("mark")) & enough(common))
    met.select(F.explode(F.array(
        F.struct("node", "other", F.col("other_servers").alias("servers")),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other"), "servers"),
    )).alias("link")).select("link.*").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    labels = smallest_linked(links.select("node", "other")).withColumnRenamed("node", "like")
    partners = links.groupBy(F.col("node").alias("like")).agg(F.sum("servers").alias("_partners"))
    grouped = (
        fleet.join(sets.select("server_id", "like", "servers"), "server_id", "left")
        .join(labels, "like", "left")
        .join(partners, "like", "left")
        .select(
            "server_id", F.coalesce("label", "like", "server_id").alias("group_id"),
            (F.coalesce("_partners", F.lit(0)) + F.coalesce("servers", F.lit(1)) - 1).alias("direct_links"),
        )
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_servers"))
    return grouped.join(sizes, "group_id").select("server_id", "group_id", "group_servers", "direct_links")
