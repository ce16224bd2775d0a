"""Redundant memberships against trying every one of them in turn, on made-up role graphs."""

import datetime as dt
import random

import pytest

from fareline.operators import access
from fareline.operators.redundant_grants import redundant_grants
from fareline.schemas import GRANT_HISTORY_SCHEMA


def closure(links):
    """Pairs of a principal and every role it reaches."""
    pairs = set(links)
    while True:
        more = {(a, d) for a, b in pairs for c, d in links if c == ("ROLE", b)} - pairs
        if not more:
            return pairs
        pairs |= more


def tried_in_turn(members):
    left, gone = dict(members), set()
    roles = closure(set(left.values()))
    for key in sorted(members, reverse=True):
        rest = {k: v for k, v in left.items() if k != key}
        if closure(set(rest.values())) == roles:
            left = rest
            gone.add(key[1])
    return gone


@pytest.mark.parametrize("seed,n_roles,n_links", [(1, 9, 22), (2, 5, 18), (3, 14, 24)])
def test_equals_trying_each_membership(spark, seed, n_roles, n_links):
    rng = random.Random(seed)
    members = {}
    for i in range(n_links + 25):
        # Users may share a role's name; days repeat, so that ids must break ties.
        holder = ("ROLE", f"r{rng.randrange(n_roles)}") if i < n_links else ("USER", f"r{rng.randrange(5)}")
        members[(dt.datetime(2022, 1, rng.randrange(1, 20)), i)] = (holder, f"r{rng.randrange(n_roles)}")
    rows = [(i, at, None, "USAGE", "ROLE", None, role, "ONE", *holder) for (at, i), (holder, role) in members.items()]
    noise = [
        (900, dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1), "USAGE", "ROLE", None, "r1", "ONE", "USER", "r1"),
        (901, dt.datetime(2022, 1, 1), None, "USAGE", "ROLE", None, None, "ONE", "USER", "r1"),
        (902, dt.datetime(2022, 1, 1), None, "SELECT", "TABLE", "GOLD", "r1", "ONE", "USER", "r1"),
    ]
    got = redundant_grants(spark.createDataFrame(rows + noise, GRANT_HISTORY_SCHEMA)).collect()
    assert {r.grant_id for r in got} == tried_in_turn(members) and len(got) == len({r.grant_id for r in got})
    by_id = {i: (*holder, role) for (_, i), (holder, role) in members.items()}
    assert all((r.grantee_kind, r.grantee, r.role) == by_id[r.grant_id] for r in got)


def test_no_memberships(spark):
    assert redundant_grants(spark.createDataFrame([], GRANT_HISTORY_SCHEMA)).count() == 0


def test_revoking_them_changes_no_role(spark, sf001):
    grants = spark.read.parquet(f"{sf001}/grant_history.parquet")
    gone = redundant_grants(grants).select("grant_id").checkpoint()
    roles = ["grantee_kind", "grantee", "role"]
    before, after = (access.role_closure(g).select(*roles) for g in (grants, grants.join(gone, "grant_id", "left_anti")))
    assert gone.count() > 0 and before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
