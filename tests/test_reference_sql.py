"""Every job with a fixed result equals its reference SQL run by DuckDB.

The tables are the small generated ones and the odd copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from flowrank.plans import centrality, feed, graph, numbers, readings, streams
from flowrank.plans import centrality_sql, feed_sql, graph_sql, numbers_sql, readings_sql

TABLES = ["number_lines", "number_feed", "link_lines", "label_lines", "score_lines"]

CASES = [
    (numbers.number_lines_parsed, numbers_sql.VALID_INTEGER_LINES_SQL),
    (numbers.number_lines_rejected, numbers_sql.INVALID_INTEGER_LINES_SQL),
    (numbers.number_files_max, numbers_sql.MAX_OF_VALID_INTEGERS_SQL),
    (numbers.number_files_mean, numbers_sql.MEAN_OF_VALID_DECIMALS_SQL),
    (numbers.number_files_distinct, numbers_sql.DISTINCT_VALID_INTEGERS_SQL),
    (numbers.number_files_distinct_count, numbers_sql.DISTINCT_VALID_INTEGER_COUNT_SQL),
    (numbers.number_value_frequencies, numbers_sql.VALID_INTEGER_FREQUENCIES_SQL),
    (numbers.number_summary, numbers_sql.NUMBER_SUMMARY_SQL),
    (numbers.number_file_stats, numbers_sql.PER_FILE_NUMBER_STATS_SQL),
    (feed.feed_sum_by_key, feed_sql.SUM_PER_FEED_SQL),
    (feed.feed_value_summary, feed_sql.FEED_VALUE_SUMMARY_SQL),
    (feed.feed_stats_by_feed, feed_sql.PER_FEED_READING_STATS_SQL),
    (feed.feed_late_rows_report, feed_sql.LATE_ROWS_PER_FEED_SQL),
    (feed.feed_duplicate_deliveries, feed_sql.REPEATED_DELIVERIES_SQL),
    (feed.feed_arrival_window_stats, feed_sql.ARRIVAL_WINDOW_STATS_SQL),
    (feed.feed_event_window_stats_by_feed, feed_sql.EVENT_WINDOW_READING_STATS_PER_FEED_SQL),
    (feed.feed_tumbling_event_minute_stats, feed_sql.EVENT_MINUTE_READING_STATS_PER_FEED_SQL),
    (feed.feed_sequence_sliding_mean, feed_sql.SEQUENCE_WINDOW_MEAN_PER_FEED_SQL),
    (readings.feed_bursts, readings_sql.BURSTS_SQL),
    (readings.feed_outages, readings_sql.OUTAGES_SQL),
    (readings.feed_readings_beside_reference, readings_sql.READINGS_BESIDE_REFERENCE_SQL),
    (readings.feed_outlier_readings, readings_sql.OUTLIER_READINGS_SQL),
    (graph.link_lines_edges, graph_sql.LINK_EDGES_SQL),
    (graph.unreturned_links, graph_sql.UNRETURNED_LINKS_SQL),
    (graph.link_lines_rejected, graph_sql.INVALID_LINK_LINES_SQL),
    (graph.page_adjacency, graph_sql.ADJACENCY_SQL),
    (graph.label_lines_nodes, graph_sql.NODES_SQL),
    (graph.label_lines_rejected, graph_sql.INVALID_LABEL_LINES_SQL),
    (graph.score_lines_vector, graph_sql.SCORE_VECTOR_SQL),
    (graph.label_conflicts, graph_sql.LABEL_CONFLICTS_SQL),
    (graph.reversed_edges, graph_sql.REVERSED_EDGES_SQL),
    (graph.page_in_links, graph_sql.IN_LINKS_SQL),
    (graph.page_in_links_with_score, graph_sql.IN_LINKS_WITH_SCORE_SQL),
    (graph.page_degrees, graph_sql.DEGREES_SQL),
    (graph.dangling_link_targets, graph_sql.DANGLING_TARGETS_SQL),
    (graph.graph_profile, graph_sql.GRAPH_PROFILE_SQL),
    (graph.uniform_start_vector, graph_sql.UNIFORM_START_SQL),
    (graph.score_vector_norm, graph_sql.SCORE_NORM_SQL),
    (graph.score_vector_normalized, graph_sql.SCORE_NORMALIZED_SQL),
    (graph.top_pages_labeled, graph_sql.TOP_START_SCORES_LABELED_SQL),
    (graph.edge_target_scores, graph_sql.EDGE_TARGET_SCORES_SQL),
    (graph.matvec_replicated, graph_sql.PRODUCT_OVER_SOURCES_SQL),
    (graph.matvec_endpoints, graph_sql.PRODUCT_OVER_ENDPOINTS_SQL),
    (graph.two_step_product_job, graph_sql.PRODUCT_OVER_ENDPOINTS_SQL),
    (graph.uniform_matvec_job, graph_sql.UNIFORM_PRODUCT_SQL),
    (graph.walk_score_top_page, graph_sql.POSITIVE_PRODUCT_TOP_SQL),
    (graph.walk_scores_k_steps, graph_sql.THREE_STEP_WALK_SQL),
    (graph.uniform_walk_top_page, graph_sql.UNIFORM_PRODUCT_TOP_SQL),
    (centrality.eigenvector_centrality_job, centrality_sql.NINE_ROUND_CENTRALITY_SQL),
    (centrality.most_central_page, centrality_sql.NINE_ROUND_TOP_PAGE_SQL),
    (centrality.most_central_top10, centrality_sql.NINE_ROUND_TOP10_LABELED_SQL),
    (centrality.centrality_rank_labeled, centrality_sql.NINE_ROUND_FULL_RANKING_SQL),
    (centrality.in_link_centrality, centrality_sql.IN_LINK_CENTRALITY_SQL),
    (centrality.in_link_most_central_top10, centrality_sql.IN_LINK_TOP10_LABELED_SQL),
    (centrality.centrality_shifted_shards, centrality_sql.SHIFTED_CENTRALITY_SQL),
    (centrality.shifted_top_page, centrality_sql.SHIFTED_TOP_PAGE_SQL),
    (centrality.centrality_round_trace, centrality_sql.ROUND_TRACE_SQL),
    (centrality.centrality_to_tolerance, centrality_sql.CENTRALITY_TO_TOLERANCE_SQL),
    (centrality.centrality_resume_after_stop, centrality_sql.NINE_ROUND_CENTRALITY_SQL),
    (centrality.centrality_vector_export, centrality_sql.NINE_ROUND_CENTRALITY_SQL),
    (streams.feed_sliding_max_stream, feed_sql.ARRIVAL_WINDOW_MAX_SQL),
    (streams.feed_sliding_mean_stream, feed_sql.ARRIVAL_WINDOW_MEAN_SQL),
    (streams.feed_sliding_stats_by_feed_stream, feed_sql.ARRIVAL_WINDOW_STATS_PER_FEED_SQL),
    (streams.number_replay_sliding_max, numbers_sql.REPLAY_WINDOW_MAX_SQL),
    (streams.number_replay_sliding_mean, numbers_sql.REPLAY_WINDOW_MEAN_SQL),
    (streams.feed_stream_distinct_count, feed_sql.DISTINCT_VALUES_PER_FEED_SQL),
    (streams.feed_ingest_stream, feed_sql.FIRST_ARRIVAL_READINGS_SQL),
    (streams.feed_silence_alarms_stream, feed_sql.SILENCE_ALARMS_SQL),
    (streams.feed_redeliveries_stream, feed_sql.REDELIVERIES_SQL),
    (streams.feed_latest_reading_upsert, feed_sql.LATEST_READING_PER_FEED_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if x is None else (1, x if isinstance(x, (int, float)) else str(x))
                 for x in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder_and_db(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, folder_and_db, job, sql):
    folder, con = folder_and_db
    df = job(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    rel = con.sql(sql)
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert df.columns == rel.columns
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert _close(a, b), (a, b)
