"""DuckDB SQL stating what the analytic queries return, over tables named users, songs and listens.

Each constant restates one query's rules in plain SQL. Tests run them next to the
Spark jobs on the same Parquet tables and compare the rows.
"""

from __future__ import annotations

from melodata.operators.reference_sql import GENRE_KPIS_CTE, PLAYS_CTE


def _listen_date(col: str) -> str:
    return rf"""(CASE
  WHEN regexp_full_match({col}, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}')
    THEN CAST(try_strptime({col}, '%m/%d/%Y %H:%M') AS DATE)
  WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?Z?')
    THEN CAST(try_strptime(substr({col}, 1, 10) || ' ' || substr({col}, 12, 8), '%Y-%m-%d %H:%M:%S') AS DATE)
END)"""


def _listen_ts(col: str) -> str:
    return rf"""(CASE
  WHEN regexp_full_match({col}, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}')
    THEN try_strptime({col}, '%m/%d/%Y %H:%M')
  WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?Z?')
    THEN try_strptime(substr({col}, 1, 10) || ' ' || substr({col}, 12, 8), '%Y-%m-%d %H:%M:%S')
END)"""


def _strip(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _decimal(col: str) -> str:
    t = _strip(col)
    return (
        rf"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        rf"AND isfinite(try_cast({t} AS DOUBLE)) THEN try_cast({t} AS DOUBLE) END)"
    )


def _genre(col: str) -> str:
    return (
        f"coalesce(nullif(nullif(regexp_replace({col}, '[0-9]+', '', 'g'), ''), '.'), 'Unknown')"
    )


DATED_LISTENS_CTE = f"""
dated AS (
  SELECT user_id, track_id, {_listen_date('listen_time')} AS date FROM listens
  WHERE user_id IS NOT NULL
),
dated_ok AS (SELECT * FROM dated WHERE date IS NOT NULL)"""

LATEST_PROFILES_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id
      ORDER BY landed_at DESC, source_file DESC, user_name ASC NULLS LAST,
               user_age ASC NULLS LAST, user_country ASC NULLS LAST, created_at ASC NULLS LAST) AS n
    FROM users WHERE user_id IS NOT NULL) WHERE n = 1
)"""

CLEAN_GENRE_SQL = f"""
SELECT DISTINCT track_genre AS raw_genre, {_genre('track_genre')} AS genre FROM songs
"""

DURATION_MINUTES_SQL = f"""
SELECT DISTINCT duration_ms, {_decimal('duration_ms')} / 60000 AS minutes FROM songs
"""

PARSE_LISTEN_DATE_SQL = f"""
SELECT DISTINCT listen_time, {_listen_date('listen_time')} AS listen_date FROM listens
"""

LISTENER_GENRE_PROFILE_SQL = f"""
WITH {PLAYS_CTE},
g AS (SELECT user_id, genre, count(*) AS listen_count, sum(ms) / 60000 AS minutes
      FROM plays WHERE user_id IS NOT NULL GROUP BY user_id, genre)
SELECT user_id, genre, listen_count, minutes,
       listen_count / sum(listen_count) OVER (PARTITION BY user_id) AS share
FROM g
"""

GENRE_SHARE_OF_DAY_SQL = f"""
WITH {GENRE_KPIS_CTE}
SELECT date, genre, listen_count,
       listen_count / sum(listen_count) OVER (PARTITION BY date) AS share
FROM genre_kpis
"""

GENRE_DAY_OVER_DAY_SQL = f"""
WITH {GENRE_KPIS_CTE},
k AS (SELECT date, genre, listen_count FROM genre_kpis WHERE date IS NOT NULL)
SELECT a.date, a.genre, a.listen_count, coalesce(b.listen_count, 0) AS prev_count,
       a.listen_count - coalesce(b.listen_count, 0) AS change,
       CASE WHEN coalesce(b.listen_count, 0) = 0 THEN NULL
            ELSE (a.listen_count - b.listen_count) / b.listen_count END AS pct_change
FROM k a LEFT JOIN k b ON b.genre = a.genre AND b.date = a.date - INTERVAL 1 DAY
"""

GENRE_ROLLING_7DAY_SQL = f"""
WITH {PLAYS_CTE},
p AS (SELECT * FROM plays WHERE date IS NOT NULL),
days AS (SELECT DISTINCT date, genre FROM p)
SELECT d.date, d.genre, count(*) AS plays_7d, count(DISTINCT p.user_id) AS listeners_7d
FROM days d JOIN p ON p.genre = d.genre AND p.date BETWEEN d.date - INTERVAL 6 DAY AND d.date
GROUP BY d.date, d.genre
"""

NEW_VS_RETURNING_SQL = f"""
WITH {DATED_LISTENS_CTE},
firsts AS (SELECT user_id, min(date) AS first_date FROM dated_ok GROUP BY user_id)
SELECT d.date,
       count(DISTINCT CASE WHEN d.date = f.first_date THEN d.user_id END) AS new_listeners,
       count(DISTINCT CASE WHEN d.date > f.first_date THEN d.user_id END) AS returning_listeners
FROM dated_ok d JOIN firsts f USING (user_id) GROUP BY d.date
"""

WEEKLY_RETENTION_SQL = f"""
WITH {DATED_LISTENS_CTE},
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM dated_ok),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INT) AS week_offset,
       s.cohort_size, count(*) AS active_listeners, count(*) / s.cohort_size AS retention
FROM w JOIN c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""

LISTENER_DAILY_STREAKS_SQL = f"""
WITH {DATED_LISTENS_CTE},
d AS (SELECT DISTINCT user_id, date FROM dated_ok),
i AS (SELECT user_id, date,
             date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INT) AS island
      FROM d),
runs AS (SELECT user_id, island, CAST(count(*) AS INT) AS length, min(date) AS start
         FROM i GROUP BY user_id, island),
best AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY length DESC, start) AS n FROM runs)
SELECT b.user_id, t.active_days, b.length AS longest_streak, b.start AS streak_start
FROM best b JOIN (SELECT user_id, sum(length) AS active_days FROM runs GROUP BY user_id) t USING (user_id)
WHERE b.n = 1
"""

DUPLICATE_LISTEN_EVENTS_SQL = """
SELECT user_id, track_id, listen_time, source_file, landed_at, count(*) AS n_copies
FROM listens GROUP BY ALL HAVING count(*) >= 2
"""

ORPHAN_TRACK_LISTENS_SQL = rf"""
WITH ids AS (SELECT DISTINCT track_id FROM songs),
o AS (SELECT track_id, count(*) AS n_plays FROM listens l
      WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.track_id = l.track_id)
      GROUP BY track_id)
SELECT track_id, n_plays,
  CASE WHEN track_id IS NULL THEN 'null'
       WHEN EXISTS (SELECT 1 FROM ids WHERE ids.track_id = {_strip('o.track_id')}) THEN 'trim'
       WHEN EXISTS (SELECT 1 FROM ids WHERE lower({_strip('ids.track_id')}) = lower({_strip('o.track_id')}))
         THEN 'case'
       ELSE 'none' END AS match
FROM o
"""

UNKNOWN_LISTENER_PLAYS_SQL = f"""
WITH known AS (SELECT DISTINCT user_id FROM users)
SELECT {_listen_date('listen_time')} AS date, count(*) AS n_plays,
       count(*) FILTER (WHERE l.user_id IS NULL) AS n_null_user,
       count(*) FILTER (WHERE l.user_id IS NOT NULL AND k.user_id IS NULL) AS n_unknown_user
FROM listens l LEFT JOIN known k ON k.user_id = l.user_id
GROUP BY 1
"""

LATE_LISTEN_ARRIVALS_SQL = f"""
SELECT CAST(CAST(timezone('UTC', landed_at) AS DATE) - {_listen_date('listen_time')} AS INT) AS lag_days,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM listens GROUP BY 1
"""

SOURCE_FILE_STATS_SQL = f"""
WITH d AS (SELECT *, {_listen_date('listen_time')} AS date FROM listens)
SELECT source_file, min(landed_at) AS landed_at, count(*) AS n_rows,
       count(*) FILTER (WHERE date IS NULL) AS n_bad_time, min(date) AS min_date, max(date) AS max_date,
       count(DISTINCT user_id) AS n_users
FROM d GROUP BY source_file
"""

INVALID_USER_VALUES_SQL = rf"""
SELECT * FROM (
  SELECT user_id, user_name, user_age, created_at, source_file,
    CASE WHEN user_age IS NOT NULL AND (user_age < 10 OR user_age > 110) THEN 'age'
         WHEN user_name IS NULL OR {_strip('user_name')} = '' THEN 'name_blank'
         WHEN length(user_name) > 200 THEN 'name_long'
         WHEN created_at > CAST(timezone('UTC', landed_at) AS DATE) THEN 'signup_future'
    END AS reason
  FROM users) WHERE reason IS NOT NULL
"""

USER_COUNTRY_NORMALIZATION_SQL = rf"""
SELECT user_country AS raw_country,
       nullif(lower({_strip('user_country')}), '') AS country, count(*) AS n_rows
FROM users GROUP BY user_country
"""

HOURLY_LISTEN_HISTOGRAM_SQL = f"""
WITH p AS (
  SELECT {_genre('s.track_genre')} AS genre, {_listen_ts('l.listen_time')} AS ts
  FROM listens l JOIN songs s ON l.track_id = s.track_id)
SELECT CAST(hour(ts) AS INT) AS hour, genre, count(*) AS listen_count
FROM p WHERE ts IS NOT NULL GROUP BY ALL
"""

EXPLICIT_SHARE_BY_GENRE_SQL = f"""
WITH p AS (
  SELECT {_genre('s.track_genre')} AS genre, {_listen_date('l.listen_time')} AS date,
         lower({_strip('s.explicit')}) AS e
  FROM listens l JOIN songs s ON l.track_id = s.track_id),
c AS (SELECT date, genre, count(*) AS listen_count,
             count(*) FILTER (WHERE e IN ('true', '1')) AS explicit_plays,
             count(*) FILTER (WHERE e IS NULL OR e NOT IN ('true', '1', 'false', '0')) AS unknown_plays
      FROM p GROUP BY date, genre)
SELECT *, CASE WHEN listen_count - unknown_plays = 0 THEN NULL
               ELSE explicit_plays / (listen_count - unknown_plays) END AS explicit_share
FROM c
"""

ARTIST_CREDITS_CTE = rf"""
credits AS (
  SELECT DISTINCT p.play_id, p.user_id, p.genre, p.date, {_strip('a.name')} AS artist
  FROM (SELECT row_number() OVER () AS play_id, l.user_id, {_genre('s.track_genre')} AS genre,
               {_listen_date('l.listen_time')} AS date, s.artists
        FROM listens l JOIN songs s ON l.track_id = s.track_id) p,
       unnest(string_split(p.artists, ';')) AS a(name)
  WHERE {_strip('a.name')} <> ''
)"""

ARTIST_DAILY_PLAYS_SQL = f"""
WITH {ARTIST_CREDITS_CTE}
SELECT date, artist, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners
FROM credits GROUP BY date, artist
"""

TOP_ARTISTS_PER_GENRE_SQL = f"""
WITH {ARTIST_CREDITS_CTE},
c AS (SELECT genre, artist, count(*) AS listen_count FROM credits GROUP BY genre, artist),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY listen_count DESC, artist) AS INT) AS rank
      FROM c)
SELECT genre, rank, artist, listen_count FROM r WHERE rank <= 10
"""

AUDIO_FEATURES_BY_GENRE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM songs)
SELECT {_genre('track_genre')} AS genre, count(DISTINCT track_id) AS n_tracks,
       avg({_decimal('danceability')}) AS danceability, avg({_decimal('energy')}) AS energy,
       avg(CASE WHEN isfinite(tempo) THEN tempo END) AS tempo
FROM s GROUP BY 1
"""

LATEST_USER_PROFILES_SQL = f"""
WITH {LATEST_PROFILES_CTE}
SELECT user_id, user_name, user_age, user_country, created_at, landed_at FROM latest
"""

COUNTRY_GENRE_KPIS_SQL = rf"""
WITH {PLAYS_CTE}, {LATEST_PROFILES_CTE}
SELECT nullif(lower({_strip('u.user_country')}), '') AS country, p.genre,
       count(*) AS listen_count, count(DISTINCT p.user_id) AS unique_listeners
FROM plays p LEFT JOIN latest u ON u.user_id = p.user_id
GROUP BY 1, 2
"""

SIGNUP_COHORT_PLAYS_SQL = f"""
WITH {DATED_LISTENS_CTE}, {LATEST_PROFILES_CTE}
SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS signup_month,
       CAST(date_trunc('month', d.date) AS DATE) AS listen_month,
       count(*) AS n_plays, count(DISTINCT d.user_id) AS n_listeners
FROM dated_ok d JOIN latest u ON u.user_id = d.user_id
WHERE u.created_at IS NOT NULL GROUP BY 1, 2
"""

GENRE_KPIS_ROLLUP_SQL = f"""
WITH {PLAYS_CTE},
p AS (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week FROM plays WHERE date IS NOT NULL)
SELECT 'week' AS level, week, genre, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       sum(ms) / 60000 AS total_listening_time FROM p GROUP BY week, genre
UNION ALL
SELECT 'genre', NULL, genre, count(*), count(DISTINCT user_id), sum(ms) / 60000 FROM p GROUP BY genre
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(DISTINCT user_id), sum(ms) / 60000 FROM p
"""

TRENDING_TRACKS_SLIDING_SQL = f"""
WITH t AS (SELECT track_id, {_listen_ts('listen_time')} AS ts FROM listens WHERE track_id IS NOT NULL),
w AS (SELECT track_id,
             time_bucket(INTERVAL 6 HOUR, ts) - INTERVAL (6 * k) HOUR AS window_start
      FROM t, range(4) r(k) WHERE ts IS NOT NULL),
c AS (SELECT window_start, track_id, count(*) AS listen_count FROM w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY listen_count DESC, track_id) AS INT)
          AS rank FROM c)
SELECT window_start, rank, track_id, listen_count FROM r WHERE rank <= 5
"""

LISTENING_SESSIONS_SQL = f"""
WITH t AS (SELECT user_id, track_id, {_listen_ts('listen_time')} AS ts FROM listens
           WHERE user_id IS NOT NULL),
o AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE
                     THEN 0 ELSE 1 END AS brk
      FROM t WHERE ts IS NOT NULL),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_plays,
       count(DISTINCT track_id) AS n_tracks
FROM s GROUP BY user_id, sid
"""

LATE_PLAYS_BEYOND_WATERMARK_SQL = f"""
WITH t AS (SELECT source_file, landed_at, {_listen_ts('listen_time')} AS ts FROM listens),
ok AS (SELECT * FROM t WHERE ts IS NOT NULL),
f AS (SELECT source_file, min(landed_at) AS fl, max(ts) AS fm FROM ok GROUP BY source_file),
m AS (SELECT source_file,
             max(fm) OVER (ORDER BY fl, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 48 HOUR AS watermark
      FROM f)
SELECT CAST(ok.ts AS DATE) AS date, count(*) AS n_plays,
       count(*) FILTER (WHERE m.watermark IS NOT NULL AND ok.ts < m.watermark) AS n_late
FROM ok JOIN m USING (source_file) GROUP BY 1
"""

DEDUP_LISTEN_EVENTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id, track_id, listen_time
                                        ORDER BY landed_at, source_file) AS n,
                  count(*) OVER (PARTITION BY user_id, track_id, listen_time) AS n_copies
           FROM listens)
SELECT user_id, track_id, listen_time, landed_at AS first_landed_at, source_file, n_copies
FROM r WHERE n = 1
"""

SONGS_CAST_FAILURES_SQL = rf"""
WITH v AS (
  SELECT 'popularity' AS column_name, popularity AS x, 'i' AS kind FROM songs
  UNION ALL SELECT 'key', key, 'i' FROM songs
  UNION ALL SELECT 'mode', mode, 'i' FROM songs
  UNION ALL SELECT 'duration_ms', duration_ms, 'd' FROM songs
  UNION ALL SELECT 'danceability', danceability, 'd' FROM songs
  UNION ALL SELECT 'energy', energy, 'd' FROM songs
  UNION ALL SELECT 'loudness', loudness, 'd' FROM songs
  UNION ALL SELECT 'speechiness', speechiness, 'd' FROM songs
  UNION ALL SELECT 'acousticness', acousticness, 'd' FROM songs
  UNION ALL SELECT 'liveness', liveness, 'd' FROM songs
  UNION ALL SELECT 'valence', valence, 'd' FROM songs
  UNION ALL SELECT 'explicit', explicit, 'b' FROM songs
)
SELECT column_name, count(x) AS n_values,
  count(*) FILTER (WHERE x IS NOT NULL AND NOT CASE kind
    WHEN 'i' THEN regexp_full_match({_strip('x')}, '[+-]?[0-9]+') AND try_cast({_strip('x')} AS INTEGER) IS NOT NULL
    WHEN 'd' THEN {_decimal('x')} IS NOT NULL
    ELSE lower({_strip('x')}) IN ('true', 'false', '1', '0') END) AS n_failed
FROM v GROUP BY column_name
"""
