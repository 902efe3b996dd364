"""One-sided links, the title index, and hubs and authorities, on small made-up graphs."""

from __future__ import annotations

import random

import numpy as np

from flowrank.operators.graph import title_index, unreturned_links
from flowrank.operators.hubs import hubs_and_authorities
from tests.conftest import edge_frame


def test_three_links_one_way_and_one_back_leave_two(spark):
    links = [(1, 2)] * 3 + [(2, 1)] + [(3, 1), (1, 3)] + [(4, 4)] * 2 + [(9, 5)]
    assert {tuple(r) for r in unreturned_links(edge_frame(spark, links)).collect()} == {(1, 2, 2), (9, 5, 1)}


def test_title_index(spark):
    links = [(i, 7) for i in range(3)] + [(1, 8), (1, 9)]
    titles = [(7, "Éa sea-SEA 12"), (8, "The sea"), (9, "the SEA"), (7, "Old sea"), (5, None), (5, " ?"), (6, "sea")]
    titles += [(100 + i, "many") for i in range(15)]
    index = title_index(edge_frame(spark, links), spark.createDataFrame(titles, "id bigint, label string")).collect()
    found: dict = {}
    for word, rank, page, in_links in sorted(map(tuple, index)):
        assert rank == len(found.setdefault(word, [])) + 1
        found[word].append((page, in_links))
    assert found == {"éa": [(7, 3)], "12": [(7, 3)], "old": [(7, 3)], "the": [(8, 1), (9, 1)],
                     "sea": [(7, 3), (8, 1), (9, 1), (6, 0)], "many": [(100 + i, 0) for i in range(10)]}


def test_hubs_and_authorities_equal_dense_rounds(spark):
    rng = random.Random(4)
    links = [(rng.randrange(12), rng.randrange(15)) for _ in range(60)] + [(1, 20)] * 3
    a = np.zeros((21, 21))
    for i, j in links:
        a[i, j] += 1
    hub = (a.sum(axis=1) > 0).astype(float)
    for _ in range(8):
        before = hub
        authority = a.T @ hub
        authority /= np.linalg.norm(authority)
        hub = a @ authority
        hub /= np.linalg.norm(hub)
        if np.abs(hub - before).sum() < 1e-3:
            break
    found = {r.id: (r.hub, r.authority) for r in hubs_and_authorities(edge_frame(spark, links), 1e-3, 8).collect()}
    assert set(found) == {i for link in links for i in link}
    for i, scores in found.items():
        assert np.allclose(scores, (hub[i], authority[i]), atol=1e-9)


def test_no_links(spark):
    none = edge_frame(spark, [])
    assert hubs_and_authorities(none).collect() == unreturned_links(none).collect() == []
