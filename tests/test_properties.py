"""Property tests: field splitting and sessions against straightforward Python versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.functions import split_fields
from logloom.operators import sessions as S


def split_like_logs(line: str, sep: str) -> list[str]:
    """Split keeping inner and leading empty fields and dropping trailing ones."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=" ab\t|", max_size=12), min_size=1, max_size=30), st.sampled_from([" ", "\t", "|"]))
def test_split_fields_matches_rule(spark, lines, sep):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields(F.col("v"), sep).alias("f")).collect()}
    assert all(got[i] == split_like_logs(v, sep) for i, v in enumerate(lines))


def sessions_by_hand(rows, gap=1800, last=60):
    """Sort each address's views and cut sessions at gaps of ``gap`` seconds or more."""
    out = []
    by_addr = {}
    for addr, sec, req in rows:
        by_addr.setdefault(addr, []).append((sec, req))
    for addr, views in by_addr.items():
        views.sort()
        n, step = 0, 0
        for i, (sec, req) in enumerate(views):
            if i == 0 or sec - views[i - 1][0] >= gap:
                n, step = n + 1, 0
            step += 1
            nxt = views[i + 1][0] if i + 1 < len(views) else None
            stay = nxt - sec if nxt is not None and nxt - sec < gap else last
            out.append((f"{addr}#{n}", sec, req, step, stay))
    return sorted(out)


BASE = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
offsets = st.one_of(st.integers(0, 200_000), st.sampled_from([0, 1799, 1800, 1801, 3600, 3599, 900, 899, 901]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), offsets, st.sampled_from(["/p", "/q"])), min_size=1, max_size=60),
    st.sampled_from([1, 60, 900, 3600]),
)
def test_sessions_match_brute_force(spark, rows, bucket):
    data = [(a, "-", BASE + dt.timedelta(seconds=s), r, "-", "A", 1, 200) for a, s, r in rows]
    df = spark.createDataFrame(
        data,
        "remote_addr string, remote_user string, ts timestamp, request string, referer string, "
        "user_agent string, bytes_sent long, status int",
    )
    base = int(BASE.timestamp())
    got = sorted(
        (r["session_id"], int(r["ts"].timestamp()) - base, r["request"], r["step"], r["stay_seconds"])
        for r in S.page_views(df, bucket_seconds=bucket).collect()
    )
    assert got == sessions_by_hand(rows)


# Random heartbeat timelines: made-up nodes, registers and beats a few seconds apart.
heartbeat_rows = st.lists(
    st.tuples(
        st.sampled_from(["n1", "n2", "n3"]),
        st.sampled_from(["register", "beat", "beat", "beat"]),
        st.integers(0, 120),
        st.sampled_from([0, 250_000, 999_999]),
        st.sampled_from([1024, 2048]),
        st.sampled_from([1, 2]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(heartbeat_rows, st.sampled_from([1, 15, 60, 900]))
def test_eviction_replay_matches_simulation(spark, rows, bucket):
    from logloom.operators import membership as M
    from tests.test_membership import _norm, simulate

    events = [
        (node, kind, BASE + dt.timedelta(seconds=sec, microseconds=us), mem if kind == "register" else None,
         cores if kind == "register" else None)
        for node, kind, sec, us, mem, cores in rows
    ]
    df = spark.createDataFrame(events, "node_id string, kind string, ts timestamp, memory int, cores int")
    got = M.eviction_replay(df, bucket_seconds=bucket).collect()
    assert _norm([tuple(r) for r in got]) == _norm(simulate(events))
