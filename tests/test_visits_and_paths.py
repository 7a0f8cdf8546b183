"""Stored visits, daily summaries and frequent paths on small logs made up for these tests."""

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from logloom.operators import paths, sessions, visit_store
from logloom.operators.weblog import clean_access_log, valid_requests
from tests.conftest import data_root

NOON = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)
VALID = "remote_addr string, remote_user string, ts timestamp, request string, referer string, user_agent string, bytes_sent long, status int"


def requests(spark, views):
    """Valid requests from (address, seconds after noon, page)."""
    return spark.createDataFrame([(a, "-", NOON + dt.timedelta(seconds=s), p, '"-"', "x", 1, 200) for a, s, p in views], VALID)


def stored(spark, path):
    return sorted((r.remote_addr, int((r.in_time.astimezone(dt.timezone.utc) - NOON).total_seconds()), r.in_page, r.out_page, r.page_visits) for r in visit_store.read_visits(spark, path).collect())


def test_late_requests_lengthen_and_join_visits(spark, scratch):
    first = [("a", 0, "/p"), ("a", 1799, "/q"), ("a", 5000, "/r"), ("b", 0, "/p"), ("c", 0, "/p")]
    late = [("a", 3400, "/s"), ("b", 1800, "/t"), ("c", -10, "/u")]
    visit_store.load_requests(spark, scratch, requests(spark, first), 0)
    assert stored(spark, scratch) == [("a", 0, "/p", "/q", 2), ("a", 5000, "/r", "/r", 1), ("b", 0, "/p", "/p", 1), ("c", 0, "/p", "/p", 1)]
    for _ in range(2):  # the same load again changes nothing
        visit_store.load_requests(spark, scratch, requests(spark, late), 1)
        after = [("a", 0, "/p", "/r", 4), ("b", 0, "/p", "/p", 1), ("b", 1800, "/t", "/t", 1), ("c", -10, "/u", "/p", 2)]
        assert stored(spark, scratch) == after
    changes = {(r.remote_addr, r.change, r.pages_before, r.pages_after) for r in visit_store.visit_changes(spark, scratch, 1).collect()}
    # The first visit of b is not near its late request, so it isn't written again.
    assert changes == {("a", "changed", 2, 4), ("a", "removed", 1, None), ("b", "added", None, 1), ("c", "added", None, 2), ("c", "removed", 1, None)}


def test_loads_in_any_order_give_the_visits_of_the_whole_log(spark, scratch):
    pick = random.Random(7)
    views = [(pick.choice("ab"), pick.randint(0, 400) * 300, pick.choice(["/p", "/q", "/r"])) for _ in range(120)]
    for load in range(3):
        visit_store.load_requests(spark, scratch, requests(spark, views[load::3]), load)
    whole = sessions.visits(sessions.session_views(requests(spark, views))).drop("session_id")
    got = visit_store.read_visits(spark, scratch).select(whole.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def brute_force_paths(visits, least):
    found = {}

    def grow(path, places):
        longer = collections.defaultdict(list)
        for pages, at in places:
            for page in set(pages[at:]):
                longer[page].append((pages, pages.index(page, at) + 1))
        for page, rest in longer.items():
            if len(rest) >= least:
                found[path + (page,)] = len(rest)
                grow(path + (page,), rest)

    grow((), [(pages, 0) for pages in visits])
    return {" ".join(path): n for path, n in found.items() if len(path) > 1}


@pytest.mark.parametrize("block", [64, 2])
def test_frequent_paths_equal_all_paths(spark, monkeypatch, block):
    monkeypatch.setattr(paths, "STEP_BLOCK", block)
    pick = random.Random(3)
    visits = [[pick.choice("ppqrs") for _ in range(pick.randint(1, 6))] for _ in range(40)] + [list("pqrs" * 20)]
    rows = [(str(i), step, page) for i, pages in enumerate(visits) for step, page in enumerate(pages, 1)]
    views = spark.createDataFrame(rows, "session_id string, step long, request string")
    got = paths.frequent_paths(views, 0.1).collect()
    want = brute_force_paths(visits, 5)
    assert {r.path: r.sessions for r in got} == want and max(r.length for r in got) > 2
    assert all(r.length == len(r.path.split()) and r.share == r.sessions / 41 for r in got)
    assert paths.frequent_paths(views.limit(0)).count() == 0


def test_transitions_and_retention_by_hand(spark):
    views = [("a", 0, "/p"), ("a", 10, "/q"), ("a", 20, "/p"), ("a", 86_400, "/p"), ("b", 5, "/p")]
    pageviews = sessions.page_views(requests(spark, views))
    got = {(r.from_page, r.to_page): (r.transitions, r.share) for r in sessions.page_transitions(pageviews).collect()}
    assert got == {(None, "/p"): (3, 1.0), ("/p", "/q"): (1, 0.25), ("/q", "/p"): (1, 1.0), ("/p", None): (3, 0.75)}
    kept = {(r.cohort_day.day, r.days_later): (r.visitors, r.cohort_size) for r in sessions.visitor_retention(pageviews).collect()}
    assert kept == {(6, 0): (2, 2), (6, 1): (1, 2)}


def test_corrections_add_up_to_the_late_lines(spark):
    from logloom.plans import weblog

    odd = os.path.join(data_root(), "odd")
    late = valid_requests(clean_access_log(weblog.access_lines(spark, odd))).where(F.col("path").startswith(weblog.LATE_FILES)).count()
    total = weblog.visit_corrections(spark, odd).agg(F.sum(F.coalesce("pages_after", F.lit(0)) - F.coalesce("pages_before", F.lit(0)))).first()[0]
    assert total == late > 0
