"""Model kernels and the grouped model jobs."""

from __future__ import annotations

import copy
import datetime as dt
import os

import numpy as np
import pytest

from tests.helpers import ticks
from tickcast.sources.tables import read_table


def learnable_ticks(spark, n=120, symbols=("AAA", "BBB")):
    """Made-up ticks of a smooth price path per symbol."""
    start = dt.datetime(2026, 2, 2, 14, 30)
    rows = []
    k = 0
    for s_i, s in enumerate(symbols):
        for i in range(n):
            p = 50 + 5 * np.sin(i / 6 + s_i)
            rows.append((k, s, start + dt.timedelta(minutes=i), float(p), float(p - 0.1),
                         float(p + 0.2), float(p - 0.3), float(1000 + i)))
            k += 1
    return ticks(spark, rows)


def plain_forest_price(trees, names, mean, std, tick) -> float:
    """The mean of all trees' leaves, walked node by node in 64-bit precision."""
    x = {n: (tick[n] - m) / (s or 1.0) for n, m, s in zip(names, mean, std)}
    leaves = []
    for nodes in trees:
        at, by_id = 1, {n.node: n for n in nodes}
        while by_id[at].input is not None:
            at = 2 * at + (x[by_id[at].input] > by_id[at].threshold)
        leaves.append(by_id[at].value)
    return sum(leaves) / len(leaves)


def test_store_audit_names_the_first_problem(spark):
    """Made-up versions: one of each problem, a serving forest and an older one."""
    from tickcast.operators.registry import store_audit

    def version(model_id, number, kind="forest", symbol="A", mean=(0.0,)):
        return (model_id, symbol, kind, number, dt.datetime(2026, 1, number), ["open"], list(mean), [1.0], None, None)

    registry = spark.createDataFrame(
        [version(1, 1), version(2, 2), version(3, 1, symbol="B"), version(4, 1, "lstm"),
         version(5, 1, "lstm", "B", ()), version(6, 1, symbol="C")],
        "model_id long, symbol string, model_type string, version long, saved_at timestamp_ntz, "
        "feature_names array<string>, scaler_mean array<double>, scaler_std array<double>, "
        "coefficients array<double>, intercept double")
    trees = spark.range(100).selectExpr("explode(array(1L, 2L)) AS model_id").unionByName(
        spark.range(99).selectExpr("3L AS model_id"))
    weights = spark.createDataFrame([(5,), (9,)], "model_id long")
    found = {r.model_id: (r.problem, r.newest, r.serves) for r in store_audit(registry, trees, weights).collect()}
    assert found == {1: (None, False, False), 2: (None, True, True), 3: ("incomplete_forest", True, False),
                     4: ("missing_artifact", True, False), 5: ("invalid", True, False),
                     6: ("missing_artifact", True, False), 9: ("unregistered", False, False)}
