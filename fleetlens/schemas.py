"""Declared schemas of the exported telemetry tables.

Every scan uses one of these instead of inferring, so a file whose stored
types differ fails at read time rather than being cast silently. Names are
snake_case; timestamps are UTC instants (``TimestampType``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D, T = StringType(), LongType(), IntegerType(), BooleanType(), DoubleType(), TimestampType()

SERVERS = _struct(
    ("server_id", L), ("server_name", S), ("instance_name", S), ("product_version", S),
    ("edition", S), ("profile", S), ("registered_at", T),
)

SERVER_DATABASES = _struct(
    ("server_id", L), ("collection_time", T), ("database_id", I), ("name", S), ("state_desc", S),
    ("is_read_only", B), ("source_database_id", I), ("group_database_id", S), ("replica_role", I),
    ("is_encrypted", B), ("recovery_model_desc", S), ("create_date", T),
)

COUNTER_SNAPSHOTS = _struct(
    ("server_id", L), ("collection_time", T), ("object_name", S), ("counter_name", S),
    ("instance_name", S), ("cntr_value", L), ("cntr_type", I),
)

COUNTER_LOG = _struct(("sample_time", T), ("path", S), ("value", S))

FILE_STATS = _struct(
    ("server_id", L), ("collection_time", T), ("database_id", I), ("file_id", I),
    ("num_of_reads", L), ("num_of_writes", L), ("num_of_bytes_read", L), ("num_of_bytes_written", L),
    ("io_stall_read_ms", L), ("io_stall_write_ms", L), ("size_on_disk_bytes", L), ("sample_ms", L),
    ("physical_name", S),
)

SESSIONS = _struct(
    ("server_id", L), ("collection_time", T), ("session_id", I), ("host_name", S),
    ("program_name", S), ("login_name", S), ("is_user_process", B),
)

CONNECTIONS = _struct(
    ("server_id", L), ("collection_time", T), ("session_id", I), ("connect_time", T),
    ("net_transport", S), ("protocol_type", S), ("encrypt_option", S), ("auth_scheme", S),
    ("client_net_address", S), ("most_recent_sql_handle", S),
)

REQUESTS = _struct(
    ("server_id", L), ("collection_time", T), ("session_id", I), ("request_id", I), ("status", S),
    ("command", S), ("blocking_session_id", I), ("sql_handle", S), ("plan_handle", S),
    ("statement_start_offset", I), ("statement_end_offset", I), ("total_elapsed_time", L),
    ("reads", L), ("writes", L), ("logical_reads", L), ("granted_query_memory", L), ("cpu_time", L),
)

WAITING_TASKS = _struct(
    ("server_id", L), ("collection_time", T), ("session_id", I), ("exec_context_id", I),
    ("wait_type", S), ("wait_duration_ms", L), ("resource_description", S), ("blocking_session_id", I),
)

SQL_TEXTS = _struct(("sql_handle", S), ("text", S))

COMPRESSION_ESTIMATE = _struct(
    ("requested_type", S), ("current_kb", L), ("requested_kb", L),
    ("sample_current_kb", L), ("sample_requested_kb", L),
)

WIDE_COLUMN = _struct(("column_name", S), ("type_name", S), ("max_length", I))

INDEX_STATS = _struct(
    ("server_id", L), ("collection_time", T), ("database_id", I), ("database_name", S),
    ("schema_name", S), ("object_id", I), ("table_name", S), ("index_id", I), ("index_name", S),
    ("index_type_desc", S), ("partition_number", I), ("index_level", I), ("alloc_unit_type_desc", S),
    ("avg_fragmentation_in_percent", D), ("page_count", L), ("used_page_count", L),
    ("reserved_page_count", L), ("range_scan_count", L), ("user_seeks", L), ("user_scans", L),
    ("user_lookups", L), ("user_updates", L), ("allow_page_locks", B), ("data_compression_desc", S),
    ("compression_estimate", COMPRESSION_ESTIMATE), ("wide_columns", ArrayType(WIDE_COLUMN, True)),
)

AUDIT_EVENTS = _struct(
    ("server_id", L), ("event_time", T), ("sequence_number", L), ("action_id", S), ("action_group", S),
    ("succeeded", B), ("session_id", I), ("server_principal_name", S), ("database_name", S),
    ("statement", S), ("client_ip", S), ("application_name", S), ("file_name", S),
)

# Snapshot tables: every row belongs to one (server_id, collection_time).
SNAPSHOT_TABLES = {
    "counter_snapshots": COUNTER_SNAPSHOTS,
    "file_stats": FILE_STATS,
    "sessions": SESSIONS,
    "connections": CONNECTIONS,
    "requests": REQUESTS,
    "waiting_tasks": WAITING_TASKS,
    "index_stats": INDEX_STATS,
}

TELEMETRY_TABLES = {
    "servers": SERVERS,
    "server_databases": SERVER_DATABASES,
    "counter_log": COUNTER_LOG,
    "sql_texts": SQL_TEXTS,
    "audit_events": AUDIT_EVENTS,
    **SNAPSHOT_TABLES,
}
