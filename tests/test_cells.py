"""Cell-export jobs against a plain-Python reading of the same cells."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from compare import data_dir
from webreach.plans import cells, streams


def _decode(raw: bytes | None) -> str | None:
    return None if raw is None else bytes(raw).decode("utf-8", errors="replace")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def raw_cells(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/action_cells.parquet").collect()]


def brute_force_actions(raw_cells):
    """One event per prefix-1 key of 9+ bytes with a ua:nt or ua:url cell."""
    newest = {}
    for key, family, qualifier, version, value in raw_cells:
        key = bytes(key)
        if family != "ua" or qualifier not in ("nt", "url"):
            continue
        slot = newest.setdefault(key, {})
        if qualifier not in slot or version > slot[qualifier][0]:
            slot[qualifier] = (version, value)
    events = {}
    for key, slot in newest.items():
        if len(key) < 9 or key[0] != 1:
            continue
        ms = int.from_bytes(key[1:9], "big", signed=True)
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        logged = max(v for v, _ in slot.values())
        events[key] = (
            ts,
            _decode(key[9:]),
            _decode(slot.get("nt", (None, None))[1]),
            _decode(slot.get("url", (None, None))[1]),
            dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=logged),
        )
    return events


def test_cells_to_actions(spark, folder, raw_cells):
    expected = sorted(brute_force_actions(raw_cells).values(), key=repr)
    got = sorted((tuple(r) for r in cells.cells_to_actions(spark, folder).collect()), key=repr)
    assert got == expected


def test_pivot_cells(spark, folder, raw_cells):
    newest = {}
    for key, family, qualifier, version, value in raw_cells:
        if family == "ua" and qualifier in ("nt", "url"):
            slot = newest.setdefault(bytes(key), {})
            if qualifier not in slot or version > slot[qualifier][0]:
                slot[qualifier] = (version, value)
    expected = {k: (_decode(s.get("nt", (0, None))[1]), _decode(s.get("url", (0, None))[1])) for k, s in newest.items()}
    got = {bytes(r.row_key): (r.nation, r.url) for r in cells.pivot_cells(spark, folder).collect()}
    assert got == expected


def test_decode_row_keys(spark, folder, raw_cells):
    keys = {bytes(k) for k, *_ in raw_cells if len(k) >= 9}
    expected = {
        k: (k[0], dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int.from_bytes(k[1:9], "big", signed=True)), _decode(k[9:]))
        for k in keys
    }
    got = {bytes(r.row_key): (r.prefix, r.ts, r.uid) for r in cells.decode_row_keys(spark, folder).collect()}
    assert got == expected


def test_counts_from_cells_match_counts_of_decoded_events(spark, folder):
    from webreach.operators import counting

    decoded = cells.cells_to_actions(spark, folder)
    expected = {tuple(r) for r in counting.collect_host_counts(decoded, 30, "2026-04-01").collect()}
    got = {tuple(r) for r in cells.collect_host_counts_from_cells(spark, folder).collect()}
    assert got == expected


def test_stream_cells_to_actions_equals_batch(spark, folder, out):
    streamed = sorted((tuple(r) for r in streams.stream_cells_to_actions(spark, folder, root=out).collect()), key=repr)
    batch = sorted((tuple(r) for r in cells.cells_to_actions(spark, folder).collect()), key=repr)
    assert streamed == batch


def test_cells_to_actions_writes_day_partitions(spark, out):
    folder = data_dir("sf0.001")
    target = f"{out}/actions"
    first = cells.cells_to_actions(spark, folder, out=target, quarantine=f"{out}/short").count()
    again = cells.cells_to_actions(spark, folder, out=target).count()
    assert first == again == cells.cells_to_actions(spark, folder).count()
    assert any(p.name.startswith("day=") for p in Path(target).iterdir())
