"""Approximate queries stay within their stated tolerances of the exact answers."""

from logloom.plans import rules, text, weblog


def test_distinct_words_within_two_percent(spark, data_dir):
    est = text.approx_distinct_words(spark, data_dir).first()["words_estimate"]
    exact = text.word_count_files(spark, data_dir).count()
    assert abs(est - exact) <= 0.02 * exact


def test_daily_visitors_within_five_percent(spark, data_dir):
    exact = {r["day"]: (r["pv"], r["uv"]) for r in weblog.daily_pv_uv(spark, data_dir).collect()}
    est = {r["day"]: (r["pv"], r["uv_estimate"]) for r in weblog.approx_unique_visitors_by_day(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for day, (pv, uv) in exact.items():
        assert est[day][0] == pv and abs(est[day][1] - uv) <= 0.05 * uv


def test_rule_users_within_five_percent(spark, data_dir):
    exact = {(r["job_id"], r["day"]): (r["pv"], r["uv"]) for r in rules.rule_pv_uv(spark, data_dir).collect()}
    est = {(r["job_id"], r["day"]): (r["pv"], r["uv_estimate"]) for r in rules.approx_rule_uv(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for key, (pv, uv) in exact.items():
        assert est[key][0] == pv and abs(est[key][1] - uv) <= 0.05 * uv


def test_top_referrer_estimates(spark, data_dir):
    exact = {r["referer"]: r["count"] for r in weblog.top_referrers(spark, data_dir).collect()}
    est = weblog.approx_top_referrers(spark, data_dir).collect()
    assert len(est) == len(exact)
    for r in est:
        assert abs(r["count_estimate"] - exact[r["referer"]]) <= 0.01 * exact[r["referer"]]


def test_visit_duration_quantiles_within_rank_error(spark, data_dir):
    import collections
    import math

    durations = collections.defaultdict(list)
    for r in weblog.access_visits(spark, data_dir).collect():
        durations[r["in_time"].date()].append(int((r["out_time"] - r["in_time"]).total_seconds()))
    got = {r["day"]: r for r in weblog.visit_duration_quantiles(spark, data_dir).collect()}
    assert set(got) == set(durations)
    for day, values in durations.items():
        values.sort()
        n = len(values)
        slack = max(1, math.ceil(n / weblog.QUANTILE_ACCURACY))
        assert got[day]["visits"] == n
        for p, col in ((0.5, "p50_duration_seconds"), (0.9, "p90_duration_seconds")):
            target = max(0, math.ceil(p * n) - 1)
            lo, hi = values[max(0, target - slack)], values[min(n - 1, target + slack)]
            assert lo <= got[day][col] <= hi
