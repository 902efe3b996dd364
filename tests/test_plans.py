"""Physical plans: requested join strategies, pruning, no Python, bounded growth."""

from __future__ import annotations

from flowrank.operators import linalg
from flowrank.operators.centrality import LinkMatrix, multiply
from flowrank.plans import feed, graph, numbers
from tests.conftest import edge_frame, vector_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_strategies(spark):
    edges = edge_frame(spark, [(1, 2), (2, 3)])
    x = vector_frame(spark, [(2, 1.0), (3, 2.0)])
    assert "BroadcastHashJoin" in _plan(linalg.attach_scores(edges, x, "broadcast"))
    shuffled = _plan(linalg.attach_scores(edges, x, "shuffle"))
    assert "BroadcastHashJoin" not in shuffled and "ShuffledHashJoin" in shuffled


def test_scans_prune_columns_and_use_no_python(spark, small_tables):
    for df in (numbers.number_summary(spark, small_tables),
               feed.feed_late_rows_report(spark, small_tables),
               graph.page_degrees(spark, small_tables)):
        text = _plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text
    late = _plan(feed.feed_late_rows_report(spark, small_tables))
    assert "ReadSchema: struct<feed_id:string,event_ts:timestamp,arrival_ts:timestamp>" in late
    assert "PushedFilters: [IsNotNull(event_ts)]" in late


def test_partial_aggregation_before_shuffle(spark, small_tables):
    text = _plan(feed.feed_sum_by_key(spark, small_tables))
    assert "partial_sum" in text


def test_round_plan_does_not_grow(spark):
    edges = edge_frame(spark, [(i, (i * 7) % 50) for i in range(50)])
    matrix = LinkMatrix.prepare(edges, 1.0)
    x = vector_frame(spark, [(i, 1.0) for i in range(50)])
    sizes = []
    from flowrank.session import cut_lineage
    for _ in range(4):
        y = cut_lineage(multiply(matrix, x))
        sizes.append(len(_plan(multiply(matrix, y))))
        x = y
    matrix.release()
    assert max(sizes) - min(sizes) < 200


def test_reading_aggregates_are_hash_based(spark, small_tables):
    for df in (feed.feed_stats_by_feed(spark, small_tables),
               feed.feed_event_window_stats_by_feed(spark, small_tables),
               feed.feed_sequence_sliding_mean(spark, small_tables)):
        text = _plan(df)
        assert "SortAggregate" not in text and "HashAggregate" in text


def test_link_parsing_stays_in_generated_code(spark, small_tables):
    from flowrank.plans.graph import edges_of

    text = _plan(edges_of(spark, small_tables))
    assert "lambdafunction" not in text
    assert "regexp_replace" not in text


def test_top_k_labels_filter_nodes_by_broadcast_ids(spark, small_tables):
    text = _plan(graph.top_pages_labeled(spark, small_tables))
    assert "LeftSemi" in text
