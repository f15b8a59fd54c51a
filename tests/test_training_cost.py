"""Tests for the write, sort and disk usage costs of the training jobs."""

import time
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadcast.models import encoding
from loadcast.operators.correlation import _rank_values
from loadcast.plans import inputs
from loadcast.plans.inputs import read_features
from loadcast.settings import MODELS
from tests.helpers import SimulatedCrash


def stop(*_):
    raise SimulatedCrash


FAILING_FIT_STUBS = dict.fromkeys(MODELS, stop)


@pytest.fixture
def windy_dir(landing):
    """Write a single-zone dataset whose load depends only on one wind column."""
    start = datetime(2024, 12, 1)
    loads = [float(day * day % 17) for day in range(45)] + [None] * 3
    rows = [
        {"row_id": day, "zone_id": 1, "ts": start + timedelta(days=day)}
        for day in range(len(loads))
    ]
    landing.add(
        "load_dataset",
        [row | {"actual_load": load, "u10_1": load} for row, load in zip(rows, loads)],
    )
    landing.add("holidays", [])
    return landing.path


def test_lag_join_uses_shuffled_hash_join_instead_of_sort_merge(
    spark, windy_dir, capsys
):
    read_features(spark, windy_dir).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_ranking_skips_sort_for_constant_column():
    with patch.object(np, "unique", wraps=np.unique) as unique_spy:
        assert list(_rank_values(np.full(3, 2.5))) == [0, 0, 0]
        assert list(_rank_values(np.array([2.5, 1.0, 2.5]))) == [1, -2, 1]
    assert unique_spy.call_count == 1
