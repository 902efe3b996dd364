"""Graph operators, products and centrality on small graphs with known results."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowrank.operators import graph as g
from flowrank.operators import linalg
from flowrank.operators.centrality import eigenvector_centrality, power_iteration
from tests.conftest import as_dict, edge_frame, vector_frame

# Node 4 is a dead end, node 3 links only to it, node 5 is isolated.
SIX = [(0, 1), (0, 2), (0, 3), (1, 0), (1, 2), (2, 0), (3, 4)]
SIX_NODES = [0, 1, 2, 3, 4, 5]


def _nodes(spark, ids, labels=None):
    labels = labels or {}
    return spark.createDataFrame([(i, labels.get(i)) for i in ids], "id bigint, label string")


def test_matvec_strategies_on_six_nodes(spark):
    edges = edge_frame(spark, SIX)
    x = linalg.uniform_vector(_nodes(spark, SIX_NODES))
    replicated = as_dict(linalg.matvec(edges, x, "broadcast"))
    assert replicated == pytest.approx({0: 3 / 6, 1: 2 / 6, 2: 1 / 6, 3: 1 / 6})
    endpoints = as_dict(linalg.matvec(edges, x, "shuffle", keep="endpoints"))
    assert endpoints == pytest.approx({0: 3 / 6, 1: 2 / 6, 2: 1 / 6, 3: 1 / 6, 4: 0.0})
    assert as_dict(linalg.matvec(edges, x, "auto")) == pytest.approx(replicated)


def test_centrality_on_six_nodes(spark):
    edges = edge_frame(spark, SIX)
    nodes = _nodes(spark, SIX_NODES)
    g4 = as_dict(eigenvector_centrality(edges, nodes, 9))
    assert g4 == pytest.approx({0: 0.647961011, 1: 0.647961011, 2: 0.400366153}, abs=1e-9)
    g7 = as_dict(eigenvector_centrality(edges, nodes, 10, shift=1.0))
    assert g7 == pytest.approx({0: 0.648054149, 1: 0.647789378, 2: 0.400493016,
                                3: 0.000291248, 4: 0.000026477, 5: 0.000026477}, abs=1e-9)
    reverse = as_dict(eigenvector_centrality(g.reverse_edges(edges), nodes, 9))
    assert reverse == pytest.approx({0: 0.586237214, 1: 0.362281425, 2: 0.586237214,
                                     3: 0.362281425, 4: 0.223955790}, abs=1e-9)


def test_two_way_star_oscillates(spark):
    edges = edge_frame(spark, [(0, 1), (0, 2), (1, 0), (2, 0)])
    nodes = _nodes(spark, [0, 1, 2])
    assert as_dict(eigenvector_centrality(edges, nodes, 9))[0] == pytest.approx(0.816496581)
    assert as_dict(eigenvector_centrality(edges, nodes, 10))[0] == pytest.approx(0.577350269)
    assert as_dict(eigenvector_centrality(edges, nodes, 10, shift=1.0))[0] == \
        pytest.approx(0.707106779, abs=1e-8)


def test_chain_empties_and_trace(spark):
    edges = edge_frame(spark, [(0, 1), (1, 2)])
    nodes = _nodes(spark, [0, 1, 2])
    trace = []
    x, done = power_iteration(edges, linalg.uniform_vector(nodes), 9, on_round=trace.append,
                              track_change=True)
    assert x.count() == 0
    assert [s.rows for s in trace] == [2, 1, 0, 0, 0, 0, 0, 0, 0]
    assert trace[2].norm is None and trace[2].change is None
    assert trace[0].change is not None


def test_repeats_self_loops_and_unknown_targets(spark):
    edges = edge_frame(spark, [(0, 1), (0, 1), (1, 1)])
    x = vector_frame(spark, [(0, 1.0), (1, 2.0)])
    assert as_dict(linalg.matvec(edges, x, "broadcast")) == {0: 4.0, 1: 2.0}
    unknown = edge_frame(spark, [(0, 1), (0, 9)])
    for strategy in ("broadcast", "shuffle", "auto"):
        assert as_dict(linalg.matvec(unknown, x, strategy)) == {0: 2.0}


def test_hot_target_split_gives_same_product(spark):
    pairs = [(i, 0) for i in range(1, 200)] + [(i, i + 1) for i in range(1, 199)]
    edges = edge_frame(spark, pairs)
    nodes = _nodes(spark, list(range(0, 200)))
    split = as_dict(eigenvector_centrality(edges, nodes, 5, hot_share=0.05))
    plain = as_dict(eigenvector_centrality(edges, nodes, 5, hot_share=1.0))
    assert split == pytest.approx(plain, rel=1e-12)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 7), st.integers(0, 9)), min_size=1, max_size=40),
       st.lists(st.floats(0.0, 10.0), min_size=10, max_size=10))
def test_matvec_equals_dense_product(spark, pairs, values):
    scored = {i: v for i, v in enumerate(values) if i % 4 != 3}
    edges = edge_frame(spark, pairs)
    x = vector_frame(spark, list(scored.items()))
    dense = np.zeros((10, 10))
    for s, d in pairs:
        dense[s, d] += 1
    vec = np.array([scored.get(i, 0.0) for i in range(10)])
    expected = dense @ vec
    linked = {s for s, d in pairs if d in scored}
    for strategy in ("broadcast", "shuffle"):
        got = as_dict(linalg.matvec(edges, x, strategy))
        assert set(got) == linked
        for i in linked:
            assert got[i] == pytest.approx(expected[i])


def test_normalize_and_norm(spark):
    x = vector_frame(spark, [(1, 3.0), (2, 4.0)])
    assert linalg.l2_norm(x).first()["norm"] == 5.0
    assert as_dict(linalg.l2_normalize(x)) == pytest.approx({1: 0.6, 2: 0.8})
    zero = vector_frame(spark, [(1, 0.0)])
    assert as_dict(linalg.l2_normalize(zero)) == {1: 0.0}


def test_in_neighbors_cogroup_and_degrees(spark):
    edges = edge_frame(spark, [(2, 1), (3, 1), (2, 1), (1, 1)])
    lists = {r["id"]: (r["sources"], r["in_degree"]) for r in g.in_neighbors(edges).collect()}
    assert lists == {1: ([1, 2, 2, 3], 4)}
    x = vector_frame(spark, [(1, 0.5), (7, 1.0)])
    joined = {r["id"]: (r["sources"], r["score"])
              for r in g.in_neighbors_with_score(edges, x).collect()}
    assert joined == {1: ([1, 2, 2, 3], 0.5), 7: ([], 1.0)}
    ids = spark.createDataFrame([(1,), (9,)], "id bigint")
    deg = {r["id"]: (r["out_degree"], r["in_degree"], r["labelled"])
           for r in g.degrees(edges, ids).collect()}
    assert deg == {1: (1, 4, True), 2: (2, 0, False), 3: (1, 0, False), 9: (0, 0, True)}
    dangling = {r["id"]: (r["links"], r["linking_pages"])
                for r in g.dangling_targets(edge_frame(spark, [(1, 5), (2, 5), (2, 5)]), ids).collect()}
    assert dangling == {5: (3, 2)}


def test_centrality_independent_of_partitioning_and_order(spark):
    import random

    rng = random.Random(11)
    pairs = [(rng.randint(0, 40), rng.randint(0, 40)) for _ in range(300)]
    nodes = _nodes(spark, list(range(0, 41)))
    base = as_dict(eigenvector_centrality(edge_frame(spark, pairs), nodes, 9))
    shuffled = pairs[:]
    rng.shuffle(shuffled)
    other = edge_frame(spark, shuffled).repartition(13)
    assert as_dict(eigenvector_centrality(other, nodes.repartition(3), 9)) == \
        pytest.approx(base, rel=1e-12)


def test_normalised_rounds_have_unit_length(spark):
    edges = edge_frame(spark, [(i, (i * 3 + 1) % 20) for i in range(20)] + [(1, 1), (2, 5)])
    x = eigenvector_centrality(edges, _nodes(spark, list(range(20))), 4)
    assert sum(v * v for v in as_dict(x).values()) == pytest.approx(1.0)
