"""Reference SQL (DuckDB dialect) for the feed jobs, over a view ``number_feed``."""

SUM_PER_FEED_SQL = "SELECT feed_id, sum(value)::BIGINT AS value_sum FROM number_feed GROUP BY feed_id"

FEED_VALUE_SUMMARY_SQL = """
SELECT count(*) AS rows, count(*) - count(value) AS null_values, max(value) AS max_value,
       avg(value) AS mean_value, count(DISTINCT value) AS distinct_count
FROM number_feed"""

PER_FEED_READING_STATS_SQL = """
WITH r AS (SELECT feed_id, seq, count(*) AS copies,
                  first(value ORDER BY arrival_ts, event_ts NULLS LAST, value) FILTER (WHERE value IS NOT NULL) AS value
           FROM number_feed GROUP BY feed_id, seq)
SELECT feed_id, sum(copies)::BIGINT AS delivered_rows, count(value) AS readings,
       max(value) AS max_value, avg(value) AS mean_value, count(DISTINCT value) AS distinct_values
FROM r GROUP BY feed_id"""

DISTINCT_VALUES_PER_FEED_SQL = """
SELECT feed_id, count(DISTINCT value) AS distinct_count FROM number_feed GROUP BY feed_id"""

LATE_ROWS_PER_FEED_SQL = """
WITH d AS (SELECT feed_id, (epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6 AS delay
           FROM number_feed WHERE event_ts IS NOT NULL)
SELECT feed_id, count(*) AS timed_rows, count(*) FILTER (WHERE delay > 180) AS late_rows,
       max(delay)::DOUBLE AS max_delay_seconds
FROM d GROUP BY feed_id"""

REPEATED_DELIVERIES_SQL = """
SELECT feed_id, seq, count(*) AS copies, min(arrival_ts) AS first_arrival_ts,
       max(arrival_ts) AS last_arrival_ts
FROM number_feed GROUP BY feed_id, seq HAVING count(*) >= 2"""


def first_copies(condition: str) -> str:
    """One row per (feed_id, seq) among rows meeting ``condition``: its first delivered copy.

    Copies are ordered by arrival, then by event time, then by value.
    """
    return f"""
(SELECT feed_id, seq, event_ts, value, arrival_ts FROM number_feed WHERE {condition}
 QUALIFY row_number() OVER (PARTITION BY feed_id, seq
                            ORDER BY arrival_ts, event_ts NULLS LAST, value) = 1)"""


# One row per reading with event time and value present.
READINGS = first_copies("event_ts IS NOT NULL AND value IS NOT NULL")


def _windows(source: str, time_col: str, keys: str, size_panes: int, stats: str) -> str:
    key_list = f"{keys}, " if keys else ""
    return f"""
WITH p AS (SELECT {key_list}floor(epoch_us({time_col}) / 60000000)::BIGINT AS pane, value
           FROM {source} WHERE value IS NOT NULL AND {time_col} IS NOT NULL),
w AS (SELECT {key_list}pane + k AS last_pane, value FROM p, range(0, {size_panes}) t(k))
SELECT {key_list}make_timestamp((last_pane - {size_panes - 1}) * 60000000) AS window_start,
       make_timestamp((last_pane + 1) * 60000000) AS window_end, {stats}
FROM w GROUP BY {key_list}last_pane"""


_ALL_STATS = "count(*) AS rows, max(value) AS max_value, avg(value) AS mean_value"

ARRIVAL_WINDOW_STATS_SQL = _windows("number_feed", "arrival_ts", "", 3, _ALL_STATS)

ARRIVAL_WINDOW_MAX_SQL = _windows("number_feed", "arrival_ts", "", 3,
                                  "count(*) AS rows, max(value) AS max_value")

ARRIVAL_WINDOW_MEAN_SQL = _windows("number_feed", "arrival_ts", "", 3,
                                   "count(*) AS rows, avg(value) AS mean_value")

ARRIVAL_WINDOW_STATS_PER_FEED_SQL = _windows("number_feed", "arrival_ts", "feed_id", 3, _ALL_STATS)

EVENT_WINDOW_READING_STATS_PER_FEED_SQL = _windows(
    READINGS, "event_ts", "feed_id", 3,
    "count(*) AS readings, max(value) AS max_value, avg(value) AS mean_value")

EVENT_MINUTE_READING_STATS_PER_FEED_SQL = f"""
SELECT feed_id, window_start AS minute_start, readings, max_value, mean_value FROM ({_windows(
    READINGS, "event_ts", "feed_id", 1,
    "count(*) AS readings, max(value) AS max_value, avg(value) AS mean_value")})"""

SEQUENCE_WINDOW_MEAN_PER_FEED_SQL = f"""
WITH r AS {first_copies("value IS NOT NULL")},
w AS (SELECT feed_id, (floor(seq / 10)::BIGINT + k + 1) * 60 AS window_end, value
      FROM r, range(0, 3) t(k))
SELECT feed_id, window_end::BIGINT AS window_end, count(*) AS readings, avg(value) AS mean_value
FROM w GROUP BY feed_id, window_end"""

# The clean readings table of the ingest stream: one row per reading with a
# valid copy, as first delivered.
FIRST_ARRIVAL_READINGS_SQL = f"SELECT feed_id, seq, event_ts, value, arrival_ts FROM {READINGS}"

# Each feed's reading with the largest valid seq, and its number of valid seqs.
LATEST_READING_PER_FEED_SQL = f"""
SELECT feed_id, max(seq) AS seq, arg_max(event_ts, seq) AS event_ts, arg_max(value, seq) AS value,
       count(*) AS readings
FROM {READINGS} GROUP BY feed_id"""

# Gaps between a feed's arrivals of more than half an hour, and the last one if the table goes on that long.
SILENCE_ALARMS_SQL = """
WITH a AS (SELECT DISTINCT feed_id, arrival_ts FROM number_feed),
n AS (SELECT *, lead(arrival_ts) OVER (PARTITION BY feed_id ORDER BY arrival_ts) AS following,
             max(arrival_ts) OVER () AS now FROM a)
SELECT feed_id, arrival_ts AS last_arrival_ts, arrival_ts + INTERVAL 30 MINUTE AS alarm_ts
FROM n WHERE CASE WHEN following IS NULL THEN arrival_ts + INTERVAL 30 MINUTE <= now
             ELSE following > arrival_ts + INTERVAL 30 MINUTE END"""

REDELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT feed_id, seq, arrival_ts FROM number_feed),
p AS (SELECT b.feed_id, b.seq, b.arrival_ts, min(a.arrival_ts) AS earlier_arrival_ts
      FROM d a JOIN d b ON a.feed_id = b.feed_id AND a.seq = b.seq AND a.arrival_ts < b.arrival_ts
                       AND b.arrival_ts <= a.arrival_ts + INTERVAL 900 SECOND GROUP BY ALL)
SELECT p.*, EXISTS (SELECT 1 FROM number_feed r WHERE (r.feed_id, r.seq, r.arrival_ts) = (p.feed_id, p.seq, p.arrival_ts)
                    AND NOT EXISTS (SELECT 1 FROM number_feed e WHERE (e.feed_id, e.seq, e.arrival_ts) = (p.feed_id, p.seq, p.earlier_arrival_ts)
                                    AND e.event_ts IS NOT DISTINCT FROM r.event_ts AND e.value IS NOT DISTINCT FROM r.value)) AS changed
FROM p"""
