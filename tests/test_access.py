"""Role closure and effective privileges on a small made-up grant history."""

import datetime as dt

import pytest

from fareline.operators import access
from fareline.schemas import CATALOG_OBJECTS_SCHEMA, GRANT_HISTORY_SCHEMA

T = dt.datetime


def grant(i, privilege, kind, schema, name, scope, gkind, grantee, at=T(2022, 1, 1), revoked=None):
    return (i, at, revoked, privilege, kind, schema, name, scope, gkind, grantee)


def member(i, role, gkind, grantee, revoked=None, at=T(2022, 1, 1)):
    return grant(i, "USAGE", "ROLE", None, role, "ONE", gkind, grantee, at, revoked)


@pytest.fixture(scope="module")
def grants(spark):
    rows = [
        member(1, "R2", "ROLE", "R1"),
        member(2, "R1", "ROLE", "R2"),  # a cycle
        member(3, "A", "USER", "u1"),
        member(4, "B", "USER", "u1"),
        member(5, "C", "ROLE", "A"),
        member(6, "D", "ROLE", "B"),
        member(7, "C", "ROLE", "D"),  # C reached by two paths
        member(8, "ACCOUNTADMIN", "USER", "u2", revoked=T(2022, 2, 1)),
        member(9, "ACCOUNTADMIN", "USER", "u2", at=T(2022, 3, 1)),  # re-granted
        member(10, "MASKING_ADMIN", "USER", "u3", revoked=T(2022, 2, 1)),
        member(11, "R1", "USER", "u4"),
        member(12, "R1", "USER", "u4"),  # repeated
        member(13, "READER", "USER", "u5"),
        grant(20, "USAGE", "SCHEMA", None, "GOLD", "ONE", "ROLE", "READER"),
        grant(21, "SELECT", "DYNAMIC TABLE", "GOLD", None, "ALL", "ROLE", "READER", at=T(2022, 6, 1)),
        grant(22, "ALL", "DYNAMIC TABLE", "GOLD", None, "FUTURE", "ROLE", "READER", at=T(2022, 6, 1)),
        grant(23, "ALL", "TABLE", "BRONZE", None, "ALL", "ROLE", "C", at=T(2022, 6, 1)),
        grant(24, "SELECT", "TABLE", "BRONZE", "T2", "ONE", "ROLE", "R2"),
        grant(25, "INSERT", "TABLE", "BRONZE", "T1", "ONE", "ROLE", "R2", revoked=T(2022, 7, 1)),
    ]
    return spark.createDataFrame(rows, GRANT_HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def objects(spark):
    rows = [
        (1, "GOLD", "DYNAMIC TABLE", "OLD_MART", T(2022, 1, 1), None),
        (2, "GOLD", "DYNAMIC TABLE", "NEW_MART", T(2023, 1, 1), None),
        (3, "GOLD", "DYNAMIC TABLE", "GONE_MART", T(2023, 1, 1), T(2023, 5, 1)),
        (4, "BRONZE", "TABLE", "T1", T(2022, 1, 1), None),
        (5, "BRONZE", "TABLE", "T2", T(2022, 1, 1), None),
        (6, "BRONZE", "TABLE", "T3", T(2023, 1, 1), None),
    ]
    return spark.createDataFrame(rows, CATALOG_OBJECTS_SCHEMA)


def closure_of(grants):
    return {(r.grantee_kind, r.grantee, r.role): r.depth for r in access.role_closure(grants).collect()}


def test_closure_cycles_paths_and_revokes(grants):
    c = closure_of(grants)
    assert c[("ROLE", "R1", "R2")] == 1 and c[("ROLE", "R1", "R1")] == 2
    assert c[("USER", "u4", "R1")] == 1 and c[("USER", "u4", "R2")] == 2
    assert c[("USER", "u1", "C")] == 2 and c[("USER", "u1", "D")] == 2
    assert ("USER", "u3", "MASKING_ADMIN") not in c
    assert c[("USER", "u2", "ACCOUNTADMIN")] == 1
    assert ("ROLE", "A", "A") not in c


def test_exempt_holders(grants):
    got = {(r.grantee, r.exempt_role, r.depth) for r in access.exempt_role_holders(access.role_closure(grants)).collect()}
    assert got == {("u2", "ACCOUNTADMIN", 1)}


def test_effective_privileges(grants, objects):
    p = {tuple(r) for r in access.effective_privileges(grants, objects).collect()}
    # ALL scope covers objects made at or before the grant; FUTURE those after.
    assert ("USER", "u5", "GOLD", "DYNAMIC TABLE", "OLD_MART", "SELECT") in p
    assert ("USER", "u5", "GOLD", "DYNAMIC TABLE", "NEW_MART", "OPERATE") in p
    assert ("USER", "u5", "GOLD", "DYNAMIC TABLE", "OLD_MART", "OPERATE") not in p
    assert not any(r[4] == "GONE_MART" for r in p)
    assert ("USER", "u5", "GOLD", "SCHEMA", "GOLD", "USAGE") in p
    # Privilege ALL on tables expands; inherited through two levels.
    for priv in ["SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES"]:
        assert ("USER", "u1", "BRONZE", "TABLE", "T1", priv) in p
    assert not any(r[1] == "u1" and r[4] == "T3" for r in p)
    # Grants held by a cycle reach both roles; revoked grants count for nothing.
    assert ("ROLE", "R1", "BRONZE", "TABLE", "T2", "SELECT") in p
    assert not any(r[5] == "INSERT" and r[4] == "T1" and r[1] in ("R1", "R2", "u4") for r in p)
    assert len(p) == access.effective_privileges(grants, objects).count()


def test_gold_write_access_flags_future_widening(grants, objects):
    rows = {(r.grantee, r.object_name): r.privileges for r in access.gold_write_access(access.effective_privileges(grants, objects)).collect()}
    assert rows[("READER", "NEW_MART")] == ["OPERATE"]
    assert rows[("u5", "NEW_MART")] == ["OPERATE"]
    assert ("READER", "OLD_MART") not in rows
