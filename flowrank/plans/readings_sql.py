"""Reference SQL (DuckDB dialect) for the jobs over readings, over a view ``number_feed``."""

from flowrank.plans.feed_sql import READINGS

BURSTS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN epoch_us(event_ts) - epoch_us(lag(event_ts) OVER f) <= 300000000 THEN 0 ELSE 1 END AS starts
           FROM {READINGS} WINDOW f AS (PARTITION BY feed_id ORDER BY event_ts)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY feed_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS burst FROM r)
SELECT feed_id, min(event_ts) AS burst_start, max(event_ts) AS burst_end, count(*) AS readings,
       max(value) AS max_value, avg(value) AS mean_value
FROM b GROUP BY feed_id, burst"""

OUTAGES_SQL = f"""
WITH r AS {READINGS},
s AS (SELECT feed_id, lag(event_ts) OVER (PARTITION BY feed_id ORDER BY event_ts) AS silence_start,
             event_ts AS silence_end FROM r)
SELECT s.*, (SELECT count(*) FROM r WHERE r.feed_id <> s.feed_id AND r.event_ts > silence_start
                                      AND r.event_ts < silence_end) AS other_readings
FROM s WHERE epoch_us(silence_end) - epoch_us(silence_start) >= 1800000000"""

READINGS_BESIDE_REFERENCE_SQL = f"""
WITH r AS {READINGS},
most AS (SELECT feed_id FROM r GROUP BY feed_id ORDER BY count(*) DESC, feed_id LIMIT 1),
known AS (SELECT event_ts, arg_max(value, seq) AS value FROM r WHERE feed_id = (FROM most) GROUP BY event_ts)
SELECT r.feed_id, r.seq, r.event_ts, r.value, known.event_ts AS reference_ts, known.value AS reference_value
FROM r ASOF LEFT JOIN known ON r.event_ts >= known.event_ts WHERE r.feed_id <> (FROM most)"""

OUTLIER_READINGS_SQL = f"""
WITH r AS {READINGS},
u AS (SELECT r.feed_id, seq, event_ts, value, usual_value, abs(value::HUGEINT - usual_value) AS distance
      FROM r JOIN (SELECT feed_id, quantile_disc(value, 0.5) AS usual_value FROM r GROUP BY feed_id) USING (feed_id))
SELECT feed_id, seq, event_ts, value, usual_value, usual_distance::BIGINT AS usual_distance
FROM u JOIN (SELECT feed_id, quantile_disc(distance, 0.5) AS usual_distance FROM u GROUP BY feed_id) USING (feed_id)
WHERE distance > 10 * usual_distance"""

# Exact totals; the job estimates the distinct values.
TOTALS_BY_FEED_AND_DAY_SQL = f"""
SELECT feed_id, event_ts::DATE AS day, count(*) AS readings, count(DISTINCT value) AS distinct_values
FROM {READINGS} GROUP BY CUBE (feed_id, day) HAVING count(*) > 0"""
