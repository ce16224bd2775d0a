"""Runnable jobs over a folder of warehouse tables.

Each job takes a Spark session and a folder holding the warehouse's tables as
``<name>.parquet`` (bronze tables, control rows, grants and catalog objects)
and returns a DataFrame. Jobs that store tables do so in a fresh warehouse
root under the session's checkpoint folder, never in the input folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import access, diagnostics, history, masking, quality
from fareline.operators.access_periods import access_over_time as access_periods
from fareline.operators.candidate_keys import candidate_keys as smallest_keys
from fareline.operators.column_inclusions import column_inclusions as shared_values
from fareline.operators.redundant_grants import redundant_grants as revocable_memberships
from fareline.plans import ingest, layers, marts, resent, scorecard
from fareline.schemas import AUDIT_SCHEMAS, BRONZE_SCHEMAS, BRONZE_TABLES
from fareline.streaming import silver as silver_stream
from fareline.streaming import totals as totals_stream
from fareline.warehouse import Warehouse

ANALYST_ROLE = "ANALYST_READ"
LOAD_USER = "loader_svc"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read with its declared schema when it has one."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = BRONZE_SCHEMAS.get(name) or AUDIT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def bronze_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in BRONZE_TABLES}


# ---- marts ---------------------------------------------------------------------


def executive_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the executive mart in a fresh gold layer and returns it as stored."""
    wh = Warehouse.over_tables(spark, tables_dir, "executive")
    df = layers.compute_executive(bronze_tables(spark, tables_dir))
    return layers.store_mart(wh, "executive_mart", df)


def city_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the executive mart, then the city mart built from it as stored."""
    wh = Warehouse.over_tables(spark, tables_dir, "city")
    tables = bronze_tables(spark, tables_dir)
    executive = layers.store_mart(wh, "executive_mart", layers.compute_executive(tables))
    city = marts.city_mart(executive, tables["dim_repeat_trip_distribution"])
    return layers.store_mart(wh, "city_mart", city)


def passenger_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the passenger mart as specified (calendar fan-out, first-day ratings) and returns it as stored."""
    wh = Warehouse.over_tables(spark, tables_dir, "passenger")
    df = layers.compute_passenger(bronze_tables(spark, tables_dir), corrected=False)
    return layers.store_mart(wh, "passenger_mart", df)


def passenger_mart_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the corrected passenger mart and returns it as stored."""
    wh = Warehouse.over_tables(spark, tables_dir, "passenger-corrected")
    df = layers.compute_passenger(bronze_tables(spark, tables_dir), corrected=True)
    return layers.store_mart(wh, "passenger_mart_corrected", df)


def monthly_trip_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips against the monthly trip target per city and month."""
    return marts.monthly_trip_attainment(layers.compute_executive(bronze_tables(spark, tables_dir)))


def city_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of trips, revenue and fare per km per city."""
    return marts.city_month_trend(layers.compute_executive(bronze_tables(spark, tables_dir)))


def monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly scorecard per city that counts every fact once; doubtful rows go to quarantine tables."""
    wh = Warehouse.over_tables(spark, tables_dir, "scorecard")
    settled = scorecard.quarantine_doubtful_rows(wh)
    return scorecard.monthly_scorecard({t: wh.read("bronze", t) for t in BRONZE_TABLES}, settled)


# ---- masked reads ----------------------------------------------------------------


def masked_executive_view(spark: SparkSession, tables_dir: str, role: str | None = ANALYST_ROLE) -> DataFrame:
    """The stored executive mart read as ``role``."""
    return masking.masked_view(executive_mart(spark, tables_dir), role)


def masked_city_view(spark: SparkSession, tables_dir: str, role: str | None = ANALYST_ROLE) -> DataFrame:
    """The stored city mart read as ``role``."""
    return masking.masked_view(city_mart(spark, tables_dir), role)


def masked_passenger_view(spark: SparkSession, tables_dir: str, role: str | None = ANALYST_ROLE) -> DataFrame:
    """The stored passenger mart read as ``role``."""
    return masking.masked_view(passenger_mart(spark, tables_dir), role)


# ---- layers ----------------------------------------------------------------------


def refresh_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the eight silver tables in a fresh warehouse; one row count per table."""
    wh = Warehouse.over_tables(spark, tables_dir, "silver")
    return layers.refresh_silver(wh)


def materialize_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of silver and gold in a fresh warehouse; one row count per stored table."""
    wh = Warehouse.over_tables(spark, tables_dir, "materialize")
    return layers.materialize_layers(wh)


def withdraw_resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files withdrawn because an earlier file holds the same lines; silver and the marts are rebuilt without them."""
    wh = Warehouse.over_tables(spark, tables_dir, "withdraw")
    return resent.withdraw_resent_files(wh, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), LOAD_USER)


# ---- quality and profiles --------------------------------------------------------


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze quality rules shipped with the package, over the folder's tables."""
    rules = quality.load_rules()
    return quality.quality_suite(bronze_tables(spark, tables_dir), rules)


def bronze_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every bronze column."""
    return quality.column_profile(bronze_tables(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and sketch-estimated distinct values of every bronze column."""
    return quality.column_profile(bronze_tables(spark, tables_dir), approximate=True)


def candidate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies the rows of a bronze table."""
    return smallest_keys(bronze_tables(spark, tables_dir))


def column_inclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of bronze columns that share values, and the rows that would find no partner."""
    return shared_values(bronze_tables(spark, tables_dir))


# ---- diagnostics -------------------------------------------------------------------


def trips_without_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips the star join drops for a missing calendar day or city."""
    t = bronze_tables(spark, tables_dir)
    return diagnostics.trips_without_dimension(t["fact_trips"], t["dim_date"], t["dim_city"])


def duplicate_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids on more than one row, exact resends told from conflicting versions."""
    return diagnostics.duplicate_trip_ids(read_table(spark, tables_dir, "fact_trips"))


def conflicting_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City ids carrying more than one name."""
    return diagnostics.conflicting_city_names(read_table(spark, tables_dir, "dim_city"))


def city_names_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with the name its city had on the trip's date."""
    return history.with_city_name_then(read_table(spark, tables_dir, "fact_trips"), read_table(spark, tables_dir, "dim_city"))


def invalid_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values the marts convert that will not convert or join."""
    return diagnostics.invalid_text_values(bronze_tables(spark, tables_dir))


def target_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip and target rows per city and month."""
    t = bronze_tables(spark, tables_dir)
    return diagnostics.target_coverage(
        t["fact_trips"], t["monthly_target_trips"], t["monthly_target_new_passengers"]
    )


# ---- access review -----------------------------------------------------------------


def role_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles each principal holds directly or through the hierarchy, with path length."""
    return access.role_closure(read_table(spark, tables_dir, "grant_history"))


def effective_privileges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per principal, live object and privilege held."""
    return access.effective_privileges(
        read_table(spark, tables_dir, "grant_history"), read_table(spark, tables_dir, "catalog_objects")
    )


def exempt_role_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who can act as a masking-exempt role."""
    return access.exempt_role_holders(role_closure(spark, tables_dir))


def gold_write_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principals holding more than read access on gold objects."""
    return access.gold_write_access(effective_privileges(spark, tables_dir))


def access_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each user could read each gold object."""
    return access_periods(read_table(spark, tables_dir, "grant_history"), read_table(spark, tables_dir, "catalog_objects"))


def redundant_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role memberships that can be revoked without anyone losing a role."""
    return revocable_memberships(read_table(spark, tables_dir, "grant_history"))


# ---- tags and masks ---------------------------------------------------------------


def masked_string_column(spark: SparkSession, tables_dir: str, role: str | None = ANALYST_ROLE) -> DataFrame:
    """Silver ``dim_city`` with ``city_name`` tagged as text PII, read as ``role``."""
    wh = Warehouse.over_tables(spark, tables_dir, "masked-city-names")
    layers.refresh_silver(wh, ("dim_city",))
    cities = wh.read("silver", "dim_city")
    tagged = masking.tag_columns(cities, {"city_name": {masking.PII_TAG: masking.STRING_INFO}})
    return masking.masked_view(tagged, role)


def mart_column_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags read back from the schemas of the marts stored by a full refresh."""
    wh = Warehouse.over_tables(spark, tables_dir, "tags")
    layers.materialize_layers(wh)
    rows = []
    for name in layers.GOLD_TABLES:
        stored = wh.read_stored("gold", name)
        rows += [(name, c, k, v) for c, k, v in masking.column_tags(stored)]
    return spark.createDataFrame(rows, "mart string, column_name string, tag_name string, tag_value string")


def discover_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each active control row would load next, with the landing stage
    listed from the ``landing_lines`` capture of landed files."""
    wh = Warehouse.over_tables(spark, tables_dir, "discover")
    listing = stage_listing_from_lines(read_table(spark, tables_dir, "landing_lines"))
    return ingest.discover_files(wh.read("audit", "file_control"), listing, ingest.loaded_files(wh))


def stage_listing_from_lines(landing_lines: DataFrame) -> DataFrame:
    """``(file_path, landed_at)`` per landed file of a line capture."""
    return landing_lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))


def promote_bronze_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deploys the folder's bronze tables to a fresh target environment root."""
    source = Warehouse.over_tables(spark, tables_dir, "promote-source")
    target = Warehouse.create(spark, "promote-target")
    return layers.promote_bronze_tables(spark, source, target.root)


# ---- streams -------------------------------------------------------------------


def streaming_silver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ``fact_trips`` once the bronze-to-silver stream has caught up."""
    wh = Warehouse.over_tables(spark, tables_dir, "silver-stream")
    return silver_stream.run_silver_trip_stream(wh)


def streaming_trip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running trip totals once the stream has read the whole trip table."""
    wh = Warehouse.over_tables(spark, tables_dir, "trip-totals")
    return totals_stream.run_trip_totals_stream(wh)
