"""Streams equal their batch jobs over several micro-batches and across restarts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.oracle import rows_of
from tickcast.plans.quotes import tick_feature_table
from tickcast.sources.tables import read_table
from tickcast.streaming import collector, latest


def land(table: pd.DataFrame, name: str, folder: str, parts: int, start: int = 0,
         stop: int | None = None) -> None:
    """Write ``table`` as ``parts`` files in arrival order (some of them)."""
    os.makedirs(folder, exist_ok=True)
    chunks = np.array_split(np.arange(len(table)), parts)
    for i in range(start, parts if stop is None else stop):
        pq.write_table(pa.Table.from_pandas(table.iloc[chunks[i]], preserve_index=False),
                       os.path.join(folder, f"{name}-{i:03d}.parquet"), coerce_timestamps="us")


def arrival_order(tables_root: str, scale: str = "sf0.001") -> pd.DataFrame:
    t = pq.read_table(os.path.join(tables_root, scale, "quote_ticks.parquet")).to_pandas()
    return t.sort_values(["received_at", "tick_id"]).reset_index(drop=True)


def same_rows(a: pd.DataFrame, b: pd.DataFrame, columns: list[str]) -> bool:
    ra, rb = sorted(rows_of(a, columns), key=str), sorted(rows_of(b, columns), key=str)
    if len(ra) != len(rb):
        return False
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not np.isclose(u, v, rtol=1e-9, atol=1e-9):
                    return False
            elif u != v:
                return False
    return True


def land_folder(table: pd.DataFrame, name: str, source_dir: str, parts: int = 3) -> None:
    """Write ``table`` as a folder ``<name>.parquet`` of part files."""
    land(table, "part", os.path.join(source_dir, f"{name}.parquet"), parts)


def test_payloads_landed_as_a_folder_are_collected(spark, scratch):
    """Made-up payloads; the last one is broken."""
    import datetime as dt

    noon, src = dt.datetime(2026, 3, 2, 12, 0), os.path.join(scratch, "src")
    bodies = ['{"c": 1.5}', '{"c": 2.5}', '{"c": 3.5}', "{"]
    land_folder(pd.DataFrame([(k, "AB"[k % 2], noon, body) for k, body in enumerate(bodies)],
                             columns=["payload_id", "symbol", "fetched_at", "body"]), "quote_payloads", src)
    got = collector.collect_quote_payloads(spark, src, os.path.join(scratch, "run")).collect()
    assert {(r.payload_id, r.symbol, r.current_price) for r in got} == {(0, "A", 1.5), (1, "B", 2.5), (2, "A", 3.5)}


def test_messages_landed_as_a_folder_are_consumed(spark, scratch):
    """Made-up messages; the last one sends the first again."""
    import datetime as dt

    from tickcast.streaming import consumer

    noon, src = dt.datetime(2026, 3, 2, 12, 0), os.path.join(scratch, "src")
    values = [f'{{"timestamp": "2026-03-02T12:00:0{k}", "symbol": "A", "current_price": {k + 1}.5}}' for k in (0, 1, 0)]
    land_folder(pd.DataFrame([(k, 0, k, "A", value, noon) for k, value in enumerate(values)],
                             columns=["message_id", "topic_partition", "msg_offset", "msg_key", "msg_value",
                                      "broker_ts"]), "quote_messages", src)
    got = consumer.consume_quote_messages(spark, src, os.path.join(scratch, "run")).collect()
    assert {(r.message_id, r.current_price) for r in got} == {(0, 1.5), (1, 2.5)}


def folder_ticks(spark, source_dir: str) -> None:
    """Six made-up ticks of one symbol, two minutes apart, in a folder of part files."""
    import datetime as dt

    from tests.helpers import ticks

    noon = dt.datetime(2026, 3, 2, 12, 0)
    rows = [(k, "A", noon + dt.timedelta(minutes=2 * k), 1.0 + k, 1.0, 9.0, 1.0, 5.0) for k in range(6)]
    land_folder(ticks(spark, rows).toPandas(), "quote_ticks", source_dir)


def test_latest_quote_of_ticks_landed_as_a_folder(spark, scratch):
    src = os.path.join(scratch, "src")
    folder_ticks(spark, src)
    got = latest.stream_latest_quote(spark, src, os.path.join(scratch, "run")).collect()
    assert [(r.symbol, r.tick_id, r.current_price) for r in got] == [("A", 5, 6.0)]
