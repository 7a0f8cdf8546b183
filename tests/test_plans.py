"""Plan shapes: no Python evaluation, pruned scans, no nested loops or single-partition windows on fact data."""

import pytest

from logloom.plans import cells, geo, membership, orders, rules, text, traffic, weblog

BATCH = [
    weblog.clean_access_log, weblog.access_pageviews, weblog.access_visits, weblog.page_view_total,
    weblog.unique_visitor_total, weblog.distinct_visitor_ips, weblog.top_referrers, weblog.approx_top_referrers,
    weblog.access_log_quality, weblog.daily_pv_uv, weblog.approx_unique_visitors_by_day, weblog.hourly_page_views,
    weblog.visits_by_entry_page, weblog.visits_by_referer, weblog.visit_length_histogram, weblog.page_dwell_by_page,
    weblog.visits_per_address, weblog.visit_duration_by_day, weblog.visit_duration_quantiles,
    weblog.visits_by_referer_host,
    traffic.parse_flow_records, traffic.phone_traffic_totals, traffic.phone_traffic_ranking,
    traffic.province_traffic_files, traffic.traffic_by_province, traffic.top_phones_per_province,
    geo.parse_ip_ranges, geo.extract_ip_numbers, geo.geolocate_requests, geo.ip_location_counts,
    geo.requests_by_location_day, geo.visits_by_location, orders.parse_payments, orders.order_totals,
    orders.orders_by_category, orders.orders_by_shop, orders.orders_by_product, orders.order_dashboard,
    orders.top_shops, orders.orders_by_province, orders.republish_payments, rules.parse_click_log,
    rules.active_rule_conditions, rules.rule_matches, rules.rule_pv_uv, rules.approx_rule_uv,
    rules.rule_minute_report, cells.load_cells, cells.current_cells, cells.get_cells, cells.scan_cells,
    cells.filter_cells_by_value, cells.assemble_rows, membership.heartbeat_liveness, membership.cluster_capacity,
    membership.heartbeat_eviction_replay, text.tokenize_lines, text.word_count_files, text.word_count_ranked,
    text.approx_distinct_words,
]

# A one-row table of the latest check time is joined to every period.
ONE_ROW_CROSS_JOINS = {"heartbeat_eviction_replay"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH, ids=[f.__name__ for f in BATCH])
def test_plan_stays_in_the_jvm(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
    assert "CartesianProduct" not in plan
    if fn.__name__ not in ONE_ROW_CROSS_JOINS:
        assert "NestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    assert "ReadSchema: struct<>" in _plan(weblog.page_view_total(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in _plan(weblog.unique_visitor_total(spark, small_dir))
    plan = _plan(cells.current_cells(spark, small_dir))
    assert "ReadSchema: struct<row_key:string,family:string,qualifier:string,value:binary,version:bigint>" in plan


def test_family_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(cells.get_cells(spark, small_dir))
    assert "PushedFilters: [" in plan and "In(family" in plan or "EqualTo(family,base_info)" in plan


def test_rankings_have_no_single_partition_window(spark, small_dir):
    for fn in (traffic.phone_traffic_ranking, text.word_count_ranked, cells.scan_cells):
        plan = fn(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "row_number()" not in plan
        # The ranked rows are saved; the one window left adds up the sizes of their partitions.
        assert plan.count("Window [") == 1 and "sum(_n" in plan
