"""Streams give the batch jobs' results for any batch split, and after a restart."""

import os
import tempfile

import pytest

from rota import entrypoints as E
from rota.sources.tables import TABLE_COLUMNS, read_table
from rota.streaming import jobs as streams


@pytest.fixture(scope="module")
def split_root(spark, data_root):
    """A copy of sf0.001 whose streamed tables are split into several files,
    ordered by arrival, so a stream reading one file per batch sees many
    small batches in arrival order."""
    src = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="rota-split-")
    order = {"roster_docs": "received_at", "availability_replies": "answered_at", "swap_requests": "requested_at"}
    for name in TABLE_COLUMNS:
        df = read_table(spark, src, name)
        if name in order:
            df = df.repartitionByRange(4, order[name]).sortWithinPartitions(order[name])
        else:
            df = df.coalesce(1)
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("stream, batch", [
    ("stream_roster_docs", "current_revisions"),
    ("stream_availability", "availability_upsert"),
    ("stream_swap_status", "apply_replacements"),
    ("stream_violation_feed", "rule_violations"),
])
def test_stream_matches_batch_in_small_batches_and_after_restart(spark, split_root, stream, batch):
    out = tempfile.mkdtemp(prefix="rota-stream-")
    first = _rows(getattr(streams, stream)(spark, split_root, out, max_files_per_trigger=1))
    expected = _rows(getattr(E, batch)(spark, split_root))
    assert first == expected
    again = _rows(getattr(streams, stream)(spark, split_root, out, max_files_per_trigger=1))
    assert again == expected


def test_arrival_lateness_counts_each_delivery_once(spark, split_root):
    out = tempfile.mkdtemp(prefix="rota-stream-")
    got = _rows(streams.stream_arrival_lateness(spark, split_root, out, max_files_per_trigger=1))
    docs = read_table(spark, split_root, "roster_docs").select("doc_path", "received_at").distinct().collect()
    per_day = {}
    for path, received in docs:
        day = received.date()
        ym = path[-12:-5]
        year, month = int(ym[:4]), int(ym[5:7])
        nxt = (year + (month == 12), month % 12 + 1)
        late = (day.year, day.month) >= nxt
        d, n = per_day.get(day, (0, 0))
        per_day[day] = (d + 1, n + int(late))
    assert got == {(day, d, n) for day, (d, n) in per_day.items()}
    assert sum(r[1] for r in got) == len(docs)


@pytest.mark.parametrize("stream, batch, table, order", [
    ("stream_roster_docs", "current_revisions", "roster_docs", "received_at"),
    ("stream_availability", "availability_upsert", "availability_replies", "answered_at"),
])
def test_stream_resumes_when_more_files_land(spark, data_root, stream, batch, table, order):
    """Half the files land, the stream runs and stops; the rest land and the
    stream resumes from its checkpoint. The result is the batch result."""
    src = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="rota-landing-")
    for name in TABLE_COLUMNS:
        if name != table:
            read_table(spark, src, name).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    rows = read_table(spark, src, table)
    staged = os.path.join(tempfile.mkdtemp(prefix="rota-staged-"), "parts")
    rows.repartitionByRange(4, order).write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = os.path.join(root, f"{table}.parquet")
    os.makedirs(landing)
    out = tempfile.mkdtemp(prefix="rota-stream-")
    for chunk in (parts[:len(parts) // 2], parts[len(parts) // 2:]):
        for f in chunk:
            os.link(os.path.join(staged, f), os.path.join(landing, f))
        result = _rows(getattr(streams, stream)(spark, root, out, max_files_per_trigger=1))
    assert result == _rows(getattr(E, batch)(spark, root))
