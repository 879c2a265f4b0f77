"""Risk of leaving, on made-up listeners."""

from __future__ import annotations

import datetime as dt
import random

from melodata.operators import churn

CUT_OFF = dt.date(2024, 4, 1)


def _plays(rng, n=400):
    """Half of the listeners play nearly every day; the others play rarely and so often pause for weeks."""
    rows = []
    for user in range(n):
        for day in range(150):
            if rng.random() < (0.6 if user % 2 else 0.03):
                rows.append((user, dt.date(2023, 12, 1) + dt.timedelta(days=day)))
    return rows


def _risk(spark, plays, folder):
    odd = [(None, "2024-03-20 10:00:00"), (1, "soon"), (1, None)]
    listens = spark.createDataFrame([(u, f"{d} 10:00:00") for u, d in plays] + odd, "user_id long, listen_time string")
    result = churn.churn_risk(churn.play_days(listens).cache(), CUT_OFF, str(folder))
    return {r.user_id: (r.churn_probability, r.churned) for r in result.predictions.collect()}, result.metrics.first()


def test_scored_listeners_and_quality(spark, tmp_path):
    plays = _plays(random.Random(5))
    got, metrics = _risk(spark, plays, tmp_path)
    period = dt.timedelta(days=28)
    active = {u for u, d in plays if CUT_OFF - period <= d < CUT_OFF}
    stayed = {u for u, d in plays if CUT_OFF <= d < CUT_OFF + period}
    assert {u: churned for u, (_, churned) in got.items()} == {u: u not in stayed for u in active}
    gone, left = ([p for p, churned in got.values() if churned is c] for c in (True, False))
    auc = sum((a > b) + (a == b) / 2 for a in gone for b in left) / (len(gone) * len(left))
    assert auc > 0.8 and abs(metrics.auc - auc) < 1e-6
    assert abs(metrics.mean_probability - metrics.churned_share) < 0.05
    assert (tmp_path / "churn_risk" / "metadata").exists()


def test_later_plays_never_change_the_chances(spark, tmp_path):
    plays = _plays(random.Random(6), 100)
    early = [p for p in plays if p[1] < CUT_OFF]
    (all_plays, _), (past_only, _) = _risk(spark, plays, tmp_path / "a"), _risk(spark, early, tmp_path / "b")
    assert all(churned for _, churned in past_only.values())
    assert {u: round(p, 9) for u, (p, _) in all_plays.items()} == {u: round(p, 9) for u, (p, _) in past_only.items()}


def test_nothing_to_learn_from_and_no_plays(spark, tmp_path):
    got, _ = _risk(spark, [(7, CUT_OFF - dt.timedelta(days=1))], tmp_path)
    assert got == {7: (0.5, True)}
    assert _risk(spark, [], tmp_path)[0] == {}
