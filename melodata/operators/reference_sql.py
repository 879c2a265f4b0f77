"""DuckDB SQL stating what the report queries return, over tables named users, songs and listens.

Tests run these next to the Spark jobs on the same Parquet tables and compare the
rows. They restate the rules independently (``strptime`` instead of field
assembly, ``regexp_full_match`` instead of ``rlike``), so a shared mistake is
unlikely.
"""

from __future__ import annotations

# Plays: listens joined to every catalogue listing of the exact track_id, with the
# cleaned genre, the UTC listen date and the raw duration text.
PLAYS_CTE = r"""
plays AS (
  SELECT l.user_id, l.track_id,
         coalesce(nullif(nullif(regexp_replace(s.track_genre, '[0-9]+', '', 'g'), ''), '.'),
                  'Unknown') AS genre,
         CASE
           WHEN regexp_full_match(l.listen_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
             THEN CAST(try_strptime(l.listen_time, '%m/%d/%Y %H:%M') AS DATE)
           WHEN regexp_full_match(l.listen_time,
                                  '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
             THEN CAST(try_strptime(substr(l.listen_time, 1, 10) || ' ' || substr(l.listen_time, 12, 8),
                                    '%Y-%m-%d %H:%M:%S') AS DATE)
         END AS date,
         s.duration_ms,
         CASE
           WHEN regexp_full_match(trim(s.duration_ms), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(trim(s.duration_ms) AS DOUBLE))
             THEN try_cast(trim(s.duration_ms) AS DOUBLE)
         END AS ms
  FROM listens l JOIN songs s ON l.track_id = s.track_id
)"""

BUILD_PLAYS_SQL = f"""
WITH {PLAYS_CTE}
SELECT user_id, track_id, genre, date, duration_ms FROM plays
"""

GENRE_KPIS_CTE = f"""
{PLAYS_CTE},
genre_kpis AS (
  SELECT date, genre, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
         sum(ms) / 60000 AS total_listening_time,
         sum(ms) / nullif(count(ms), 0) / 60000 AS avg_listening_time_per_user
  FROM plays GROUP BY date, genre
)"""

GENRE_KPIS_SQL = f"""
WITH {GENRE_KPIS_CTE}
SELECT * FROM genre_kpis
"""

TRACK_DAILY_COUNTS_SQL = f"""
WITH {PLAYS_CTE}
SELECT date, genre, track_id, count(*) AS listen_count FROM plays GROUP BY date, genre, track_id
"""

TOP_SONGS_SQL = f"""
WITH {PLAYS_CTE},
counts AS (SELECT date, genre, track_id, count(*) AS listen_count
           FROM plays GROUP BY date, genre, track_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY date, genre
                                            ORDER BY listen_count DESC, track_id) AS INT) AS rank
           FROM counts)
SELECT * FROM ranked WHERE rank <= 3 ORDER BY date NULLS FIRST, genre NULLS FIRST, rank
"""

TOP_GENRES_SQL = f"""
WITH {GENRE_KPIS_CTE},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY date
                                            ORDER BY listen_count DESC, genre) AS INT) AS rank
           FROM genre_kpis)
SELECT * FROM ranked WHERE rank <= 5 ORDER BY date NULLS FIRST, rank
"""
