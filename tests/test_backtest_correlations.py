"""Backtests by quarter and correlations between stations."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tramair.operators import correlations
from tramair.operators.fences import exact_fences, mask_outliers
from tramair.plans import sensors
from tramair.plans import sensors_sql as S

from compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_correlations_match_sql(spark, data_root, folder):
    found = sensors.station_correlations(spark, f"{data_root}/{folder}")
    assert_same_rows(found, S.STATION_CORRELATIONS_SQL, f"{data_root}/{folder}", rel=1e-6)


def test_blocks_change_no_pair_and_flat_stations_have_no_correlation(spark):
    rng = random.Random(3)
    start = datetime(2023, 3, 1)
    rows = [(f"s{i}", start + timedelta(hours=h), 2.0 if i == 0 else rng.random()) for i in range(9) for h in range(96) if rng.random() < 0.6]
    rows += [("far", datetime(1999, 1, 1), 1.0), ("s1", start, None)]
    table = spark.createDataFrame(rows, "station string, ts timestamp_ntz, pollution_index double")
    whole, split = ({(r.station_a, r.station_b): (r.n_hours, r.correlation) for r in correlations.station_correlations(table, b).collect()}
                    for b in (64, 2))
    assert len(whole) == 36 and whole.keys() == split.keys()
    for pair, (n, value) in whole.items():
        assert n == split[pair][0]
        assert (value is None) == (pair[0] == "s0")
        assert value is None or math.isclose(value, split[pair][1], abs_tol=1e-12)


def test_series_are_not_copied_for_each_pair_of_blocks(spark, capsys):
    rows = [(f"s{k}", datetime(2023, 1, 1) + timedelta(hours=i), float((i * (k + 3)) % 17)) for k in range(6) for i in range(48)]
    table = spark.createDataFrame(rows, "station string, ts timestamp_ntz, pollution_index double")
    found = correlations.station_correlations(table, block_stations=1)
    assert found.count() == 15
    capsys.readouterr()
    found.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_small_spreads_far_from_zero_are_exact():
    rng = np.random.default_rng(1)
    a, b = 5 + 1e-7 * rng.random(50), 3 + rng.random(50)
    n, found = correlations._correlate(*([{"slots": list(range(50)), "deviations": x.tolist()}] for x in (a, b)))
    assert n[0, 0] == 50 and math.isclose(found[0, 0], np.corrcoef(a, b)[0, 1], rel_tol=1e-9)
