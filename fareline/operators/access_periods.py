"""The periods in which users could read the objects of a schema.

A period begins at its first instant ``since`` and ends before ``until``, which
is NULL while it lasts. Roles come first: what a role is granted itself spreads
to the roles that hold it, cut to the time of each membership, until a round
adds nothing. There are few roles, so these rounds stay small. Users then join
the finished periods of the roles they hold once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.access import ALL_PRIVILEGES, is_membership

HOLDER = ["grantee_kind", "grantee"]
OBJECT = ["object_kind", "object_name"]


def merged_periods(periods: DataFrame) -> DataFrame:
    """Joins periods of equal other columns that overlap or touch; empty ones are dropped."""
    keys = [c for c in periods.columns if c not in ("since", "until")]
    valid = periods.where(F.col("until").isNull() | (F.col("since") < F.col("until"))).distinct()
    earlier = Window.partitionBy(*keys).orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.count_if(F.col("until").isNull()).over(earlier) > 0
    reached = F.coalesce(F.max("until").over(earlier) >= F.col("since"), F.lit(False))
    starts = valid.withColumn("first", F.when(open_before | reached, 0).otherwise(1))
    so_far = Window.partitionBy(*keys).orderBy("since", "until").rowsBetween(Window.unboundedPreceding, 0)
    runs = starts.withColumn("run", F.sum("first").over(so_far)).groupBy(*keys, "run")
    until = F.when(F.count("until") == F.count(F.lit(1)), F.max("until"))
    return runs.agg(F.min("since").alias("since"), until.alias("until")).drop("run")


def granted_periods(grants: DataFrame, objects: DataFrame, schema: str, privilege: str) -> DataFrame:
    """When each principal's own grants gave it ``privilege`` on an object of ``schema``."""
    implied = [kind for kind, privileges in ALL_PRIVILEGES.items() if privilege in privileges]
    gives = (F.col("privilege") == privilege) | ((F.col("privilege") == "ALL") & F.col("object_kind").isin(implied))
    given = grants.where(gives & ~is_membership())
    one, on_schema = F.col("scope") == "ONE", F.col("object_kind") == "SCHEMA"
    schemas = given.where(one & on_schema & (F.col("object_name") == schema)).select(
        *HOLDER, *OBJECT, F.col("granted_at").alias("since"), F.col("revoked_at").alias("until")
    )
    existing = objects.where(F.col("schema_name") == schema).select(
        "object_kind", F.col("object_name").alias("existing_name"), "created_at", "dropped_at"
    )
    covers = (
        F.when(one, ~on_schema & (F.col("object_name") == F.col("existing_name")))
        .when(F.col("scope") == "ALL", F.col("created_at") <= F.col("granted_at"))
        .when(F.col("scope") == "FUTURE", F.col("created_at") > F.col("granted_at"))
    )
    covered = given.where(F.col("schema_name") == schema).join(existing, "object_kind").where(covers)
    return schemas.unionByName(
        covered.select(
            *HOLDER,
            "object_kind",
            F.col("existing_name").alias("object_name"),
            F.greatest("granted_at", "created_at").alias("since"),
            F.least("revoked_at", "dropped_at").alias("until"),
        )
    )


def _through(members: DataFrame, role_periods: DataFrame) -> DataFrame:
    """What ``members`` get from the roles they hold, while they hold them."""
    return members.join(role_periods.withColumnRenamed("grantee", "role"), "role").select(
        *HOLDER,
        *OBJECT,
        F.greatest("since", "member_since").alias("since"),
        F.least("until", "member_until").alias("until"),
    )


def access_over_time(grants: DataFrame, objects: DataFrame, schema: str = "GOLD", privilege: str = "SELECT") -> DataFrame:
    """One row per user, object and unbroken period of access, revoked grants and dropped objects included.

    Every grant on the path from a user to an object must be active at once.
    """
    own = granted_periods(grants, objects, schema, privilege)
    members = grants.where(is_membership() & F.col("object_name").isNotNull()).select(
        *HOLDER,
        F.col("object_name").alias("role"),
        F.col("granted_at").alias("member_since"),
        F.col("revoked_at").alias("member_until"),
    )
    is_role = F.col("grantee_kind") == "ROLE"
    role_members = members.where(is_role).distinct().checkpoint()
    known = new = merged_periods(own.where(is_role)).checkpoint()
    while not new.isEmpty():
        spread = _through(role_members, new.drop("grantee_kind"))
        grown = merged_periods(known.unionByName(spread)).checkpoint()
        known, new = grown, grown.subtract(known)
    is_user = F.col("grantee_kind") == "USER"
    inherited = _through(members.where(is_user), known.drop("grantee_kind"))
    return merged_periods(own.where(is_user).unionByName(inherited)).select(
        "grantee", *OBJECT, F.col("since").alias("readable_from"), F.col("until").alias("readable_to")
    )
