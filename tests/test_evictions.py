"""Live removal of silent nodes against a step-by-step simulation, in any order of arrival."""

import os
import random

import pytest

from logloom.plans import membership as plans
from logloom.streaming import evictions
from logloom.streaming import queries as Q
from tests.test_membership import EDGE_ROWS, _events, _norm, simulate, t
from tests.test_streaming import _restart, _rows


def made_up_rows(pick):
    """Beats of made-up nodes with gaps, registrations again and again, and equal times."""
    rows = []
    for node in "pqrs":
        at = 0
        for _ in range(pick.randint(15, 40)):
            at += pick.choice([0, 5, 10, 10, 10, 15, 31, 70])
            register = pick.random() < 0.25
            rows.append((node, "register", t(at), pick.choice([None, 1024, 2048]), 4) if register else (node, "beat", t(at), None, None))
    return rows


@pytest.mark.parametrize("order", ["edges", "some late", "any order"])
def test_batches_give_what_a_simulation_gives(spark, scratch, order):
    pick = random.Random(order)
    rows = EDGE_ROWS if order == "edges" else made_up_rows(pick)
    late = 30 if order == "some late" else 10_000
    rows = sorted(rows, key=lambda r: (r[2] - t(0)).total_seconds() + pick.random() * late)
    sink = evictions.EvictionSink(scratch, snapshot_every=2)
    sizes = [0, len(rows) // 3, len(rows) // 2, len(rows)]
    for number, (start, end) in enumerate(zip(sizes, sizes[1:])):
        batch = _events(spark, rows[start:end])
        sink(batch, number)
        if number == 1:  # the same batch again, after a restart
            sink = evictions.EvictionSink(scratch, snapshot_every=2)
            sink(batch, number)
    assert _norm(map(tuple, evictions.current_periods(spark, scratch).collect())) == _norm(simulate(rows))


def test_silent_node_is_removed_by_the_clock_of_others(spark, scratch):
    sink = evictions.EvictionSink(scratch)
    left = lambda: {r.node_id: r.left_at is not None for r in evictions.current_periods(spark, scratch).collect()}
    sink(_events(spark, [(n, "register", t(1), 1, 1) for n in "ab"] + [(n, "beat", t(5), None, None) for n in "ab"]), 0)
    assert left() == {"a": False, "b": False}
    sink(_events(spark, [("b", "beat", t(s), None, None) for s in (15, 25, 35)]), 1)
    assert left() == {"a": True, "b": False}


def test_stream_restarts(spark, small_dir, scratch):
    got = _restart(spark, small_dir, scratch, "heartbeats", Q.stream_node_evictions)
    assert _rows(got) == _rows(plans.heartbeat_eviction_replay(spark, small_dir))


def test_empty_stream(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    assert Q.stream_node_evictions(spark, os.path.join(scratch, "in")).count() == 0
