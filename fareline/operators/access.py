"""Access review from grant history: role closure and effective privileges.

Membership edges are active ``USAGE`` grants on a ``ROLE``: the grantee (a
role or a user) holds the role named in ``object_name``. The closure is found
in two steps. First a breadth-first search runs over the role-to-role edges
only; that graph is the size of the role hierarchy, not of the user base, and
each round cuts its lineage with a reliable checkpoint. Then every principal's
direct edges join that role closure once, so users of any number cost one
join. Cycles end because a pair already reached is never expanded again.

Privileges come from active non-membership grants held by a principal itself
or by any role it reaches. ``ONE`` grants cover one live object (or a schema);
``ALL`` grants cover live objects of the kind in the schema created at or
before the grant, ``FUTURE`` grants those created after; privilege ``ALL``
expands to every privilege of the object kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.masking import EXEMPT_ROLES

# Privileges that privilege ALL stands for, by object kind.
ALL_PRIVILEGES = {
    "TABLE": ["SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES"],
    "DYNAMIC TABLE": ["SELECT", "MONITOR", "OPERATE"],
    "VIEW": ["SELECT", "REFERENCES"],
    "SCHEMA": ["USAGE"],
}
# Privileges that only read.
READ_PRIVILEGES = ["SELECT", "REFERENCES", "MONITOR", "USAGE"]


def is_membership() -> F.Column:
    """Whether a grant makes its grantee a member of a role."""
    return (F.col("privilege") == "USAGE") & (F.col("object_kind") == "ROLE")


def membership_edges(grants: DataFrame) -> DataFrame:
    """``(grantee_kind, grantee, role)`` for every active role grant."""
    return (
        grants.where(is_membership() & F.col("revoked_at").isNull() & F.col("object_name").isNotNull())
        .select("grantee_kind", "grantee", F.col("object_name").alias("role"))
        .distinct()
    )


def role_to_role_closure(edges: DataFrame) -> DataFrame:
    """``(src, dst, depth)``: roles reachable from each role in one or more
    steps, with the fewest steps.

    Each round keeps only pairs that no earlier round reached, so the rounds
    end however long the chains are, and each round is stored once.
    """
    step = edges.where(F.col("grantee_kind") == "ROLE").select(
        F.col("grantee").alias("src"), F.col("role").alias("dst")
    )
    step = step.checkpoint()
    frontier = known = step.select("src", "dst", F.lit(1).cast("bigint").alias("depth"))
    hop = step.select(F.col("src").alias("mid"), F.col("dst").alias("next"))
    while not frontier.isEmpty():
        frontier = (
            frontier.join(hop, F.col("dst") == F.col("mid"))
            .select("src", F.col("next").alias("dst"), (F.col("depth") + 1).alias("depth"))
            .join(known.select("src", "dst"), ["src", "dst"], "left_anti")
            .groupBy("src", "dst")
            .agg(F.min("depth").alias("depth"))
            .checkpoint()
        )
        known = known.unionByName(frontier)
    return known


def role_closure(grants: DataFrame) -> DataFrame:
    """Every principal with an active membership edge and each role it
    reaches, with the shortest path length."""
    edges = membership_edges(grants)
    roles = role_to_role_closure(edges)
    direct = edges.select("grantee_kind", "grantee", "role", F.lit(1).cast("bigint").alias("depth"))
    through = edges.join(roles, F.col("role") == F.col("src")).select(
        "grantee_kind", "grantee", F.col("dst").alias("role"), (F.col("depth") + 1).alias("depth")
    )
    return (
        direct.unionByName(through)
        .groupBy("grantee_kind", "grantee", "role")
        .agg(F.min("depth").alias("depth"))
    )


def _all_privileges_map() -> F.Column:
    pairs = []
    for kind, privs in ALL_PRIVILEGES.items():
        pairs += [F.lit(kind), F.array(*[F.lit(p) for p in privs])]
    return F.create_map(*pairs)


def covered_objects(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """``(holder_kind, holder, schema_name, object_kind, object_name,
    privilege)`` for each active privilege grant and object it covers."""
    active = grants.where(F.col("revoked_at").isNull() & ~is_membership()).select(
        F.col("grantee_kind").alias("holder_kind"),
        F.col("grantee").alias("holder"),
        "privilege",
        "object_kind",
        "schema_name",
        "object_name",
        "scope",
        "granted_at",
    )
    live = objects.where(F.col("dropped_at").isNull()).select(
        F.col("schema_name").alias("o_schema"),
        F.col("object_kind").alias("o_kind"),
        F.col("object_name").alias("o_name"),
        F.col("created_at").alias("o_created"),
    )
    cols = ["holder_kind", "holder", "schema_name", "object_kind", "object_name", "privilege"]
    schemas = active.where((F.col("scope") == "ONE") & (F.col("object_kind") == "SCHEMA")).select(
        "holder_kind", "holder",
        F.col("object_name").alias("schema_name"),
        "object_kind",
        "object_name",
        "privilege",
    )
    one = active.where((F.col("scope") == "ONE") & (F.col("object_kind") != "SCHEMA")).join(
        live,
        (F.col("schema_name") == F.col("o_schema"))
        & (F.col("object_kind") == F.col("o_kind"))
        & (F.col("object_name") == F.col("o_name")),
    )
    wide = active.where(F.col("scope").isin("ALL", "FUTURE")).join(
        live, (F.col("schema_name") == F.col("o_schema")) & (F.col("object_kind") == F.col("o_kind"))
    ).where(
        F.when(F.col("scope") == "ALL", F.col("o_created") <= F.col("granted_at")).otherwise(
            F.col("o_created") > F.col("granted_at")
        )
    )
    objs = one.unionByName(wide).select(
        "holder_kind", "holder",
        F.col("o_schema").alias("schema_name"),
        F.col("o_kind").alias("object_kind"),
        F.col("o_name").alias("object_name"),
        "privilege",
    )
    both = schemas.select(*cols).unionByName(objs.select(*cols))
    expanded = F.when(
        F.col("privilege") == "ALL",
        F.coalesce(F.try_element_at(_all_privileges_map(), F.col("object_kind")), F.array(F.lit("ALL"))),
    ).otherwise(F.array("privilege"))
    return both.select(*cols[:-1], F.explode(expanded).alias("privilege")).distinct()


def effective_privileges(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """One distinct row per principal, live object and privilege it holds,
    directly or through any role it reaches."""
    active = grants.where(F.col("revoked_at").isNull())
    principals = active.select("grantee_kind", "grantee").distinct()
    own = principals.select(
        "grantee_kind", "grantee",
        F.col("grantee_kind").alias("holder_kind"),
        F.col("grantee").alias("holder"),
    )
    inherited = role_closure(grants).select(
        "grantee_kind", "grantee", F.lit("ROLE").alias("holder_kind"), F.col("role").alias("holder")
    )
    holders = own.unionByName(inherited).distinct()
    covered = covered_objects(grants, objects)
    return (
        holders.join(covered, ["holder_kind", "holder"])
        .select("grantee_kind", "grantee", "schema_name", "object_kind", "object_name", "privilege")
        .distinct()
    )


def exempt_role_holders(closure: DataFrame, exempt_roles=EXEMPT_ROLES) -> DataFrame:
    """Users who reach a masking-exempt role, with the path length."""
    return closure.where((F.col("grantee_kind") == "USER") & F.col("role").isin(list(exempt_roles))).select(
        "grantee", F.col("role").alias("exempt_role"), "depth"
    )


def gold_write_access(privileges: DataFrame, schema: str = "GOLD") -> DataFrame:
    """Principals holding more than read access on objects of a schema."""
    writes = privileges.where(
        (F.col("schema_name") == schema)
        & (F.col("object_kind") != "SCHEMA")
        & ~F.col("privilege").isin(READ_PRIVILEGES)
    )
    return writes.groupBy("grantee_kind", "grantee", "object_kind", "object_name").agg(
        F.sort_array(F.collect_set("privilege")).alias("privileges")
    )
