"""Hand-derived cases: the linear ramp, signal thresholds and forecast metrics."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.helpers import ticks
from tickcast.operators import snapshots as snap


def test_ramp_summary_and_volatility(spark):
    rows = [(i, "RAMP", dt.datetime(2023, 1, 1) + dt.timedelta(days=i), 101 + 0.5 * i,
             None, None, None, float(1_000_000 + 10_000 * i)) for i in range(50)]
    t = ticks(spark, rows)
    s = snap.price_volume_summary(t).first()
    assert (s.rows, s.min_price, s.max_price) == (50, 101.0, 125.5)
    assert s.mean_volume == pytest.approx(1_245_000)
    assert snap.recent_volatility(t).first().volatility == pytest.approx(0.005)


SIGNAL_CASES = [
    (None, None, 0.0, 2.0, 102.0, "HOLD", None),
    (float("nan"), float("nan"), 0.0, 2.0, 101.0, "HOLD", None),
    (None, None, 0.0, 2.0, 104.0, "BUY", "MODERATE"),
    (None, None, 0.0, 2.0, 105.0, "BUY", "STRONG"),
    (-3.0, 0.5, 0.0, 2.0, 97.0, "SELL", "MODERATE"),
    (0.8, 0.6, 70.0, 0.95, 98.0, "SELL", "STRONG"),
    (1.0, 1.0, 100.0, 0.5, 100.75, "BUY", "MODERATE"),
]
