"""Declared schemas of the warehouse tables.

Bronze and audit tables have fixed, declared schemas. Names are lower case; the
control table stores bronze table names in upper case, and the helpers here
compare them case-insensitively.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LINEAGE_COLUMNS = ("source_file", "file_row_num", "load_timestamp")

_LINEAGE = [
    StructField("source_file", StringType()),
    StructField("file_row_num", LongType()),
    StructField("load_timestamp", TimestampNTZType()),
]


def _struct(cols: list[tuple[str, DataType]], lineage: bool) -> StructType:
    fields = [StructField(name, dtype) for name, dtype in cols]
    return StructType(fields + (list(_LINEAGE) if lineage else []))


S, D, L = StringType(), DateType(), LongType()

BRONZE_SCHEMAS: dict[str, StructType] = {
    "fact_trips": _struct(
        [
            ("trip_id", S),
            ("date", D),
            ("city_id", S),
            ("passenger_type", S),
            ("distance_travelled_km", L),
            ("fare_amount", L),
            ("passenger_rating", L),
            ("driver_rating", L),
        ],
        lineage=False,
    ),
    "dim_date": _struct(
        [("date", D), ("start_of_month", D), ("month_name", S), ("day_type", S)],
        lineage=False,
    ),
    "dim_city": _struct([("city_id", S), ("city_name", S)], lineage=True),
    "fact_passenger_summary": _struct(
        [
            ("month", S),
            ("city_id", S),
            ("new_passengers", S),
            ("repeat_passenger", S),
            ("total_passengers", S),
        ],
        lineage=True,
    ),
    "dim_repeat_trip_distribution": _struct(
        [("month", S), ("city_id", S), ("trip_count", S), ("repeat_passenger_count", S)],
        lineage=True,
    ),
    "monthly_target_trips": _struct(
        [("month", D), ("city_id", S), ("total_target_trips", L)], lineage=True
    ),
    "monthly_target_new_passengers": _struct(
        [("month", S), ("city_id", S), ("target_new_passengers", S)], lineage=True
    ),
    "city_target_passenger_rating": _struct(
        [("city_id", S), ("target_avg_passenger_rating", S)], lineage=True
    ),
}

BRONZE_TABLES = tuple(BRONZE_SCHEMAS)

FILE_CONTROL_SCHEMA = StructType(
    [
        StructField("metadata_id", L),
        StructField("bronze_table_name", S),
        StructField("stage_name", S),
        StructField("file_path", S),
        StructField("archive_file_path", S),
        StructField("complete_archive_file_path", S),
        StructField("file_pattern", S),
        StructField("file_format_type", S),
        StructField("is_active", S),
        StructField("created_by", S),
        StructField("created_at", TimestampNTZType()),
        StructField("updated_by", S),
        StructField("updated_at", TimestampNTZType()),
    ]
)

CONTROL_AUDIT_COLUMNS = ("created_by", "created_at", "updated_by", "updated_at")

LOAD_LOG_SCHEMA = StructType(
    [
        StructField("target_schema_name", S),
        StructField("file_name", S),
        StructField("target_table_name", S),
        StructField("last_load_time", TimestampNTZType()),
        StructField("status", S),
        StructField("row_count", L),
        StructField("row_parsed", L),
        StructField("first_error_message", S),
        StructField("first_error_line_number", L),
        StructField("first_error_col_name", S),
        StructField("error_count", L),
        StructField("created_by", S),
    ]
)

TABLE_REGISTRY_SCHEMA = StructType(
    [
        StructField("source_type", S),
        StructField("source_db", S),
        StructField("source_schema", S),
        StructField("source_table", S),
        StructField("target_db", S),
        StructField("target_schema", S),
        StructField("target_table", S),
        StructField("is_active", BooleanType()),
        StructField("current_username", S),
        StructField("last_updated_timestamp", TimestampType()),
        StructField("error_code", S),
        StructField("status", S),
    ]
)

GRANT_HISTORY_SCHEMA = StructType(
    [
        StructField("grant_id", L),
        StructField("granted_at", TimestampNTZType()),
        StructField("revoked_at", TimestampNTZType()),
        StructField("privilege", S),
        StructField("object_kind", S),
        StructField("schema_name", S),
        StructField("object_name", S),
        StructField("scope", S),
        StructField("grantee_kind", S),
        StructField("grantee", S),
    ]
)

CATALOG_OBJECTS_SCHEMA = StructType(
    [
        StructField("object_id", L),
        StructField("schema_name", S),
        StructField("object_kind", S),
        StructField("object_name", S),
        StructField("created_at", TimestampNTZType()),
        StructField("dropped_at", TimestampNTZType()),
    ]
)

LANDING_LINES_SCHEMA = StructType(
    [
        StructField("file_path", S),
        StructField("line_no", L),
        StructField("line", BinaryType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

REJECTED_LINES_SCHEMA = StructType(
    [
        StructField("metadata_id", L),
        StructField("file_path", S),
        StructField("line_no", L),
        StructField("line", BinaryType()),
        StructField("reason", S),
        StructField("column_name", S),
    ]
)

WITHDRAWN_FILES_SCHEMA = StructType(
    [
        StructField("table_name", S),
        StructField("source_file", S),
        StructField("kept_file", S),
        StructField("rows_removed", L),
    ]
)

JOB_JOURNAL_SCHEMA = StructType(
    [
        StructField("job", S),
        StructField("run", L),
        StructField("step", S),
        StructField("run_time", TimestampNTZType()),
        StructField("created_by", S),
    ]
)

AUDIT_SCHEMAS: dict[str, StructType] = {
    "file_control": FILE_CONTROL_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
    "rejected_lines": REJECTED_LINES_SCHEMA,
    "withdrawn_files": WITHDRAWN_FILES_SCHEMA,
    "job_journal": JOB_JOURNAL_SCHEMA,
    "table_registry": TABLE_REGISTRY_SCHEMA,
    "grant_history": GRANT_HISTORY_SCHEMA,
    "catalog_objects": CATALOG_OBJECTS_SCHEMA,
}

# Tables whose rows need a value in each of these columns to be loaded.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {"dim_date": ("date", "start_of_month", "month_name", "day_type")}

# Tables that hold each value of a column once; a load adds new values only.
UNIQUE_COLUMNS: dict[str, str] = {"dim_date": "date"}

# Silver tables keep their bronze columns; the list is checked by position.
SILVER_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(schema.fieldNames()) for name, schema in BRONZE_SCHEMAS.items()
}


def bronze_schema(name: str) -> StructType:
    """Declared schema of a bronze table, looked up case-insensitively."""
    key = name.lower()
    if key not in BRONZE_SCHEMAS:
        raise KeyError(f"unknown bronze table {name!r}")
    return BRONZE_SCHEMAS[key]


def has_lineage(name: str) -> bool:
    return "source_file" in bronze_schema(name).fieldNames()
