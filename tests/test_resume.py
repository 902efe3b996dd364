"""A centrality run stopped after any round resumes to the same vector."""

from __future__ import annotations

import pytest

from flowrank.operators.centrality import StopAfterRound
from flowrank.plans.centrality import resumable_centrality
from tests.conftest import as_dict


@pytest.mark.parametrize("stop", [1, 5, 8])
def test_resume_after_stop(spark, small_tables, tmp_path, stop):
    full = as_dict(resumable_centrality(spark, small_tables, str(tmp_path / "full")))
    state = str(tmp_path / "stopped")
    with pytest.raises(StopAfterRound):
        resumable_centrality(spark, small_tables, state, stop_after=stop)
    resumed = as_dict(resumable_centrality(spark, small_tables, state))
    assert resumed.keys() == full.keys()
    assert resumed == pytest.approx(full, rel=1e-12)
