"""Role memberships that can be revoked without anyone losing a role.

Memberships are judged latest first, and each must be redundant beside those
that stay. Roles that hold each other form a cycle and reach the same roles, so
a cycle counts as one holder. Outside cycles no order needs to be followed: a
membership stays when it is the holder's oldest into its target and no other
membership of the holder leads there. That is a join, however many users there
are. Only the memberships inside one cycle are tried one after the other; their
number is bounded by the roles of that cycle, whatever the number of users.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.access import is_membership, membership_edges, role_to_role_closure


def _reaches(links: set[tuple[str, str]], start: str, goal: str) -> bool:
    """Whether one or more links lead from ``start`` to ``goal``."""
    seen: set[str] = set()
    todo = [start]
    while todo:
        at = todo.pop()
        found = {b for a, b in links if a == at} - seen
        if goal in found:
            return True
        seen |= found
        todo += found
    return False


def _kept_in_cycle(members: pd.DataFrame) -> pd.DataFrame:
    """The memberships of one cycle that stay when they are tried latest first."""
    links = set(zip(members["grantee"], members["role"], strict=True))
    kept = []
    for row in members.sort_values(["granted_at", "grant_id"], ascending=False).itertuples():
        rest = links - {(row.grantee, row.role)}
        if _reaches(rest, row.grantee, row.role):
            links = rest
        else:
            kept.append(row.grant_id)
    return pd.DataFrame({"grant_id": kept}, dtype="int64")


def redundant_grants(grants: DataFrame) -> DataFrame:
    """``(grant_id, grantee_kind, grantee, role)`` of every active membership that can go.

    Revoking all of them together leaves every principal's roles as they are;
    revoking one more takes a role from someone.
    """
    members = grants.where(is_membership() & F.col("revoked_at").isNull() & F.col("object_name").isNotNull()).select(
        "grant_id", "granted_at", "grantee_kind", "grantee", F.col("object_name").alias("role")
    )
    reach = role_to_role_closure(membership_edges(grants)).select("src", "dst").checkpoint()
    mutual = reach.intersect(reach.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    cycles = mutual.groupBy("src").agg(F.min("dst").alias("cycle")).checkpoint()

    def with_cycle(df: DataFrame, role: str, name: str) -> DataFrame:
        named = df.join(cycles.withColumnRenamed("src", role), role, "left")
        return named.withColumn(name, F.coalesce("cycle", role)).drop("cycle")

    oldest = F.min(F.struct("granted_at", "grant_id")).alias("oldest")
    inside = (F.col("grantee_kind") == "ROLE") & (F.col("holder") == F.col("target"))
    roles = with_cycle(with_cycle(members.where("grantee_kind = 'ROLE'"), "grantee", "holder"), "role", "target")
    others = with_cycle(members.where("grantee_kind != 'ROLE'").withColumn("holder", F.col("grantee")), "role", "target")

    tried = roles.where(inside).groupBy("target", "grantee", "role").agg(oldest)
    tried = tried.select("target", "grantee", "role", "oldest.*").groupBy("target")
    kept_inside = tried.applyInPandas(_kept_in_cycle, "grant_id long")

    first = roles.where(~inside).unionByName(others).groupBy("grantee_kind", "holder", "target").agg(oldest)
    beyond = with_cycle(with_cycle(reach, "src", "via"), "dst", "target").where("via != target")
    beyond = beyond.select("via", "target").distinct()
    led_to = first.select("grantee_kind", "holder", F.col("target").alias("via")).join(beyond, "via").drop("via")
    kept = first.join(led_to, ["grantee_kind", "holder", "target"], "left_anti").select("oldest.grant_id")
    return members.join(kept.unionByName(kept_inside), "grant_id", "left_anti").drop("granted_at")
