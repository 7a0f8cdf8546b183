"""Heartbeat liveness and the eviction replay, checked against a step-by-step simulation."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from logloom.operators import membership as M
from logloom.plans import membership as plans
from logloom.plans import membership_sql
from tests.conftest import data_root
from tests.oracle import assert_same

UTC = dt.timezone.utc
STEP = 15_000_000


def _us(ts):
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def simulate(rows, check_us=STEP, timeout_us=STEP):
    """Apply rows in time order (registers first at equal times), checking every 15 s."""
    key = lambda r: (_us(r[2]), 0 if r[1] == "register" else 1, -(r[3] or -(1 << 40)), -(r[4] or -(1 << 40)))
    rows = sorted([r for r in rows if r[1] in ("register", "beat")], key=key)
    if not rows:
        return []
    first, last = _us(rows[0][2]), max(_us(r[2]) for r in rows)
    check = -(-first // check_us) * check_us
    members = {}
    periods = []
    i = 0
    while True:
        limit = check if check <= last else None
        while i < len(rows) and (limit is None or _us(rows[i][2]) <= limit):
            node, kind, ts, mem, cores = rows[i]
            if kind == "register" and node not in members:
                members[node] = {"joined": ts, "memory": mem, "cores": cores, "beats": 0, "last": None}
            elif kind == "beat" and node in members:
                members[node]["beats"] += 1
                members[node]["last"] = _us(ts)
            i += 1
        if limit is None:
            break
        for node in list(members):
            m = members[node]
            if m["last"] is None or check - m["last"] > timeout_us:
                periods.append((node, m["joined"], m["memory"], m["cores"], m["beats"], dt.datetime.fromtimestamp(check / 1e6, UTC)))
                del members[node]
        check += check_us
    for node, m in members.items():
        periods.append((node, m["joined"], m["memory"], m["cores"], m["beats"], None))
    return periods


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r))
    return sorted(out, key=repr)


def _events(spark, rows):
    return spark.createDataFrame(rows, "node_id string, kind string, ts timestamp, memory int, cores int")


def t(sec, us=0):
    return dt.datetime(2024, 5, 13, 11, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=sec, microseconds=us)


# Invented heartbeat rows covering the edge cases of the replay.
EDGE_ROWS = [
    ("a", "register", t(0), 1024, 4),
    ("a", "beat", t(10), None, None),
    ("a", "beat", t(20), None, None),
    ("a", "beat", t(40), None, None),  # gap of 20 s: removed at the check after 35 s
    ("a", "register", t(45), 2048, 8),  # rejoins
    ("a", "beat", t(45), None, None),  # same instant: applied after the register
    ("a", "register", t(50), 4096, 16),  # ignored while a member
    ("a", "beat", t(55), None, None),
    ("b", "beat", t(3), None, None),  # beats without registration are ignored
    ("b", "register", t(30), 512, 2),  # no beat before the check at 30 s: removed at once
    ("b", "beat", t(31), None, None),
    ("c", "register", t(1), 256, 1),
    ("c", "register", t(1), 999, 9),  # same instant, more memory: applied first
    ("c", "beat", t(14, 999_999), None, None),
    ("c", "beat", t(30), None, None),
    ("c", "beat", t(30), None, None),  # a repeated beat counts twice
    ("d", "beat", t(100), None, None),
    ("d", "register", t(101), 128, 1),
    ("d", "beat", t(106), None, None),
    ("e", "beat", t(195), None, None),
    ("e", "register", t(200), 64, 1),
    ("e", "beat", t(205), None, None),  # two beats at the first instant after the register
    ("e", "beat", t(205), None, None),
    ("e", "beat", t(212), None, None),
]


@pytest.mark.parametrize("bucket", [1, 7, 60, 900])
def test_replay_edge_cases(spark, bucket):
    got = M.eviction_replay(_events(spark, EDGE_ROWS), bucket_seconds=bucket).collect()
    assert _norm([tuple(r) for r in got]) == _norm(simulate(EDGE_ROWS))


def test_replay_does_not_depend_on_bucket_width(spark, data_dir):
    hb = plans.heartbeats(spark, data_dir)
    results = [sorted(map(tuple, M.eviction_replay(hb, bucket_seconds=b).collect()), key=repr) for b in (1, 13, 900, 86400)]
    assert all(r == results[0] for r in results)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_simulation_on_log(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    table = pq.read_table(os.path.join(data_dir, "heartbeats.parquet")).to_pylist()
    rows = [(r["node_id"], r["kind"], r["ts"], r["memory"], r["cores"]) for r in table]
    got = plans.heartbeat_eviction_replay(spark, data_dir).collect()
    assert _norm([tuple(r) for r in got]) == _norm(simulate(rows))


def test_liveness_matches_sql(spark, data_dir):
    assert_same(plans.heartbeat_liveness(spark, data_dir), data_dir, membership_sql.HEARTBEAT_LIVENESS_SQL)


def test_capacity_matches_sql(spark, data_dir):
    assert_same(plans.cluster_capacity(spark, data_dir), data_dir, membership_sql.CLUSTER_CAPACITY_SQL)


def test_liveness_boundary_is_inclusive(spark):
    as_of = t(100)
    rows = [
        ("x", "register", t(0), 1, 1),
        ("x", "beat", t(85), None, None),  # exactly 15 s before: alive
        ("y", "register", t(0), 1, 1),
        ("y", "beat", t(84, 999_999), None, None),  # one microsecond more: dead
        ("z", "beat", t(99), None, None),  # never registered: not listed
        ("w", "register", t(50), 1, 1),
        ("w", "beat", t(40), None, None),  # beat before registration does not count
    ]
    got = {r["node_id"]: (r["alive"], r["last_beat"]) for r in M.liveness(_events(spark, rows), as_of).collect()}
    assert set(got) == {"x", "y", "w"}
    assert got["x"][0] is True and got["y"][0] is False
    assert got["w"] == (False, None)
