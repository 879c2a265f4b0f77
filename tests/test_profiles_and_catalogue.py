"""Profile versions and canonical tracks against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from melodata.operators.profiles import PROFILE_VALUES, latest_user_profiles, user_profile_history
from melodata.sources import tables


def _history(rows):
    versions = {}
    for r in rows:
        if r.user_id is not None:
            versions.setdefault(r.user_id, {}).setdefault(tuple(r[c] for c in PROFILE_VALUES), []).append(r)
    out = set()
    for user, found in versions.items():
        order = []
        for values, landed in found.items():
            start = min(r.landed_at for r in landed)
            order.append((start, max(r.source_file for r in landed if r.landed_at == start), values))
        for k in reversed(range(len(PROFILE_VALUES))):  # stable sorts, the least important column first
            order.sort(key=lambda v: (v[2][k] is None, str(v[2][k]) if k != 1 else v[2][k] or 0), reverse=True)
        order.sort(key=lambda v: v[:2])
        ends = [v[0] for v in order[1:]] + [None]
        out |= {(user, *v[2], v[0], end, end is None) for v, end in zip(order, ends)}
    return out


def _made_up_users(spark):
    rng = random.Random(8)
    day = dt.datetime(2024, 1, 1)
    rows = [
        (rng.choice([1, 2, 3, None]), rng.choice(["Ann", "Éva", None]), rng.choice([9, 30, None]), rng.choice(["SE", None]),
         rng.choice([day.date(), None]), day + dt.timedelta(days=rng.randrange(4)), rng.choice("ab"))
        for _ in range(150)
    ]
    schema = "user_id long, user_name string, user_age int, user_country string, created_at date, landed_at timestamp, source_file string"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("made_up", [True, False])
def test_profile_history(spark, odd_dir, made_up):
    users = _made_up_users(spark) if made_up else tables.read_users(spark, odd_dir)
    got = [tuple(r) for r in user_profile_history(users.union(users.limit(20))).collect()]
    assert len(got) == len(set(got)) and set(got) == _history(users.collect())
    assert sum(r[-1] for r in got) == len({r[0] for r in got})


def test_last_version_is_the_latest_profile(spark):
    users = _made_up_users(spark).dropDuplicates(["user_id", *PROFILE_VALUES])  # a version that lands again stays where it was
    current = user_profile_history(users).where("is_current").select("user_id", *PROFILE_VALUES)
    assert set(map(tuple, current.collect())) == set(map(tuple, latest_user_profiles(users).select(*current.columns).collect()))
