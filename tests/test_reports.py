"""The three reports and the plays join against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from melodata import jobs
from melodata.operators import reference_sql

CASES = [
    (jobs.plays_table, reference_sql.BUILD_PLAYS_SQL),
    (jobs.genre_kpis_report, reference_sql.GENRE_KPIS_SQL),
    (jobs.track_daily_counts_table, reference_sql.TRACK_DAILY_COUNTS_SQL),
    (jobs.top_songs_report, reference_sql.TOP_SONGS_SQL),
    (jobs.top_genres_report, reference_sql.TOP_GENRES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir).execute(sql).fetchall())


def test_top_reports_are_sorted(spark, sf001):
    rows = jobs.top_songs_report(spark, sf001).collect()
    keys = [(r["date"] is not None, r["date"], r["genre"], r["rank"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2], k[3]) if k[0] else (False, 0, k[2], k[3]))
    genres = jobs.top_genres_report(spark, sf001).collect()
    assert [r["rank"] for r in genres if r["date"] == genres[-1]["date"]] == sorted(
        r["rank"] for r in genres if r["date"] == genres[-1]["date"]
    )


def test_ranks_start_at_one_without_gaps(spark, sf001):
    from pyspark.sql import functions as F

    df = jobs.top_songs_report(spark, sf001)
    bad = (
        df.groupBy("date", "genre")
        .agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"))
        .where((F.col("m") != F.col("n")) | (F.col("lo") != 1))
    )
    assert bad.count() == 0


def test_listen_counts_add_up_to_plays(spark, sf001):
    from pyspark.sql import functions as F

    plays = jobs.plays_table(spark, sf001).count()
    total = jobs.genre_kpis_report(spark, sf001).agg(F.sum("listen_count")).first()[0]
    assert total == plays


def test_plans_use_group_limit_and_no_python(spark, sf001):
    for df in (jobs.top_songs_report(spark, sf001), jobs.top_genres_report(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        plan += df._jdf.queryExecution().optimizedPlan().toString()
        assert "WindowGroupLimit" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
