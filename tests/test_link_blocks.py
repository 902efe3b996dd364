"""Centrality in blocks: what blocks send each other, and the same scores as round by round over the link table."""

import random

import numpy as np
import pytest

from flowrank.operators import link_blocks
from flowrank.operators.centrality import power_iteration
from flowrank.operators.linalg import uniform_vector
from tests.conftest import as_dict, edge_frame


def test_each_exchange_sends_the_fewer_numbers_and_every_link():
    # Page 1 reads fifty pages, fifty pages read page 200, and one link comes twice.
    links = [(1, 100 + i) for i in range(50)] + [(2 + i, 200) for i in range(50)] + [(60, 201), (60, 201)]
    src, dst = np.array(links).T
    (sent, slot), (readers, read) = link_blocks.plan_exchange(src, dst)
    assert slot.max() + 1 == 3
    scores = np.arange(300.0)
    message = np.bincount(slot, scores[sent])
    assert np.array_equal(np.bincount(readers, message[read], 300), np.bincount(src, scores[dst], 300))


@pytest.mark.parametrize("rounds", [1, 13])
def test_blocks_give_the_scores_of_the_link_table(spark, monkeypatch, rounds):
    monkeypatch.setattr(link_blocks, "LEAST_LINKS_PER_BLOCK", 60)
    rng = random.Random(5)
    # Some links lead to pages that are no nodes or have no links, and page 7 is linked and links very often.
    pairs = [(rng.randint(0, 40), rng.randint(0, 60)) for _ in range(300)]
    pairs += [(7, i) for i in range(60)] + [(i, 7) for i in range(40)] + [(70, 71), (71, 72)]
    edges = edge_frame(spark, pairs)
    nodes = spark.createDataFrame([(i,) for i in [*range(10, 50), 72]], "id bigint")
    scores, done = link_blocks.centrality_until_stable(edges, nodes, 0.0, rounds)
    expected, expected_done = power_iteration(edges, uniform_vector(nodes), rounds, tolerance=0.0)
    assert done == expected_done == rounds
    assert as_dict(scores) == pytest.approx(as_dict(expected), rel=1e-9)


def test_scores_end_when_no_page_leads_on(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    scores, done = link_blocks.centrality_until_stable(edge_frame(spark, [(1, 2), (2, 3)]), nodes, 1e-6, 100)
    assert (scores.count(), done) == (0, 3)
    none, _ = link_blocks.centrality_until_stable(edge_frame(spark, [(1, 2)]), nodes.limit(0), 1e-6, 100)
    assert none.count() == 0
