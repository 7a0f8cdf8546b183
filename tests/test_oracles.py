"""Every query with a SQL statement returns what DuckDB computes from the raw tables."""

import os

import pytest

from logloom.plans import cells, cells_sql, geo, geo_sql, membership, membership_sql, orders, orders_sql
from logloom.plans import products, products_sql, rules, rules_sql, text, text_sql, traffic, traffic_sql, weblog, weblog_sql
from logloom.streaming import queries as streams
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (weblog.clean_access_log, weblog_sql.CLEAN_ACCESS_LOG_SQL),
    (weblog.access_pageviews, weblog_sql.ACCESS_PAGEVIEWS_SQL),
    (weblog.access_visits, weblog_sql.ACCESS_VISITS_SQL),
    (weblog.page_transitions, weblog_sql.PAGE_TRANSITIONS_SQL),
    (weblog.visitor_retention, weblog_sql.VISITOR_RETENTION_SQL),
    (products.purchase_funnel, products_sql.PURCHASE_FUNNEL_SQL),
    (products.related_products, products_sql.RELATED_PRODUCTS_SQL),
    (products.purchase_last_click, products_sql.PURCHASE_LAST_CLICK_SQL),
    (orders.category_tree, orders_sql.CATEGORY_TREE_SQL),
    (cells.cell_history, cells_sql.CELL_HISTORY_SQL),
    (text.text_index, text_sql.TEXT_INDEX_SQL),
    (weblog.visit_corrections, weblog_sql.VISIT_CORRECTIONS_SQL),
    (streams.stream_search_conversions, rules_sql.SEARCH_CONVERSIONS_SQL),
    (streams.stream_visits, weblog_sql.STREAM_VISITS_SQL),
    (streams.payment_ledger, orders_sql.PAYMENT_LEDGER_SQL),
    (weblog.page_view_total, weblog_sql.PAGE_VIEW_TOTAL_SQL),
    (weblog.unique_visitor_total, weblog_sql.UNIQUE_VISITOR_TOTAL_SQL),
    (weblog.distinct_visitor_ips, weblog_sql.DISTINCT_VISITOR_IPS_SQL),
    (weblog.top_referrers, weblog_sql.TOP_REFERRERS_SQL),
    (weblog.access_log_quality, weblog_sql.ACCESS_LOG_QUALITY_SQL),
    (weblog.daily_pv_uv, weblog_sql.DAILY_PV_UV_SQL),
    (weblog.hourly_page_views, weblog_sql.HOURLY_PAGE_VIEWS_SQL),
    (weblog.visits_by_entry_page, weblog_sql.VISITS_BY_ENTRY_PAGE_SQL),
    (weblog.visits_by_referer, weblog_sql.VISITS_BY_REFERER_SQL),
    (weblog.visit_length_histogram, weblog_sql.VISIT_LENGTH_HISTOGRAM_SQL),
    (weblog.page_dwell_by_page, weblog_sql.PAGE_DWELL_BY_PAGE_SQL),
    (weblog.visits_per_address, weblog_sql.VISITS_PER_ADDRESS_SQL),
    (weblog.visit_duration_by_day, weblog_sql.VISIT_DURATION_BY_DAY_SQL),
    (weblog.visits_by_referer_host, weblog_sql.VISITS_BY_REFERER_HOST_SQL),
    (traffic.parse_flow_records, traffic_sql.PARSE_FLOW_RECORDS_SQL),
    (traffic.phone_traffic_totals, traffic_sql.PHONE_TRAFFIC_TOTALS_SQL),
    (traffic.phone_traffic_ranking, traffic_sql.PHONE_TRAFFIC_RANKING_SQL),
    (traffic.province_traffic_files, traffic_sql.PROVINCE_TRAFFIC_FILES_SQL),
    (traffic.traffic_by_province, traffic_sql.TRAFFIC_BY_PROVINCE_SQL),
    (traffic.top_phones_per_province, traffic_sql.TOP_PHONES_PER_PROVINCE_SQL),
    (geo.parse_ip_ranges, geo_sql.PARSE_IP_RANGES_SQL),
    (geo.extract_ip_numbers, geo_sql.EXTRACT_IP_NUMBERS_SQL),
    (geo.geolocate_requests, geo_sql.GEOLOCATE_REQUESTS_SQL),
    (geo.ip_location_counts, geo_sql.IP_LOCATION_COUNTS_SQL),
    (geo.requests_by_location_day, geo_sql.REQUESTS_BY_LOCATION_DAY_SQL),
    (geo.visits_by_location, geo_sql.VISITS_BY_LOCATION_SQL),
    (orders.parse_payments, orders_sql.PARSE_PAYMENTS_SQL),
    (orders.order_totals, orders_sql.ORDER_TOTALS_SQL),
    (orders.orders_by_category, orders_sql.ORDERS_BY_CATEGORY_SQL),
    (orders.orders_by_shop, orders_sql.ORDERS_BY_SHOP_SQL),
    (orders.orders_by_product, orders_sql.ORDERS_BY_PRODUCT_SQL),
    (orders.order_dashboard, orders_sql.ORDER_DASHBOARD_SQL),
    (orders.top_shops, orders_sql.TOP_SHOPS_SQL),
    (orders.orders_by_province, orders_sql.ORDERS_BY_PROVINCE_SQL),
    (rules.parse_click_log, rules_sql.PARSE_CLICK_LOG_SQL),
    (rules.active_rule_conditions, rules_sql.ACTIVE_RULE_CONDITIONS_SQL),
    (rules.rule_matches, rules_sql.RULE_MATCHES_SQL),
    (rules.rule_pv_uv, rules_sql.RULE_PV_UV_SQL),
    (cells.load_cells, cells_sql.LOAD_CELLS_SQL),
    (cells.current_cells, cells_sql.CURRENT_CELLS_SQL),
    (cells.get_cells, cells_sql.GET_CELLS_SQL),
    (cells.scan_cells, cells_sql.SCAN_CELLS_SQL),
    (cells.filter_cells_by_value, cells_sql.FILTER_CELLS_BY_VALUE_SQL),
    (cells.assemble_rows, cells_sql.ASSEMBLE_ROWS_SQL),
    (membership.heartbeat_liveness, membership_sql.HEARTBEAT_LIVENESS_SQL),
    (membership.cluster_capacity, membership_sql.CLUSTER_CAPACITY_SQL),
    (text.tokenize_lines, text_sql.TOKENIZE_LINES_SQL),
    (text.word_count_files, text_sql.WORD_COUNT_FILES_SQL),
    (text.word_count_ranked, text_sql.WORD_COUNT_RANKED_SQL),
    (orders.payment_rejects, orders_sql.PAYMENT_REJECTS_SQL),
    (rules.click_rejects, rules_sql.CLICK_REJECTS_SQL),
    (cells.undeclared_cell_puts, cells_sql.UNDECLARED_CELL_PUTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_dir, fn, sql):
    assert_same(fn(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_on_odd_rows(spark, fn, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same(fn(spark, odd), odd, sql)


STREAM_CASES = [
    (streams.stream_clean_access_log, weblog_sql.CLEAN_ACCESS_LOG_SQL),
    (streams.stream_pv_uv, weblog_sql.PV_UV_TOTALS_SQL),
    (streams.stream_cell_upserts, cells_sql.CURRENT_CELLS_SQL),
    (streams.stream_ip_location_counts, geo_sql.IP_LOCATION_COUNTS_SQL),
    (streams.stream_running_word_count, text_sql.WORD_COUNT_FILES_SQL),
    (streams.stream_window_word_count, text_sql.TEXT_WINDOW_COUNTS_10S_SQL),
    (streams.stream_batch_word_count, text_sql.TEXT_BATCH_COUNTS_5S_SQL),
    (streams.stream_hot_words, text_sql.HOT_WORDS_SQL),
    (streams.kafka_direct_word_count, text_sql.TOPIC_WORD_COUNTS_5S_SQL),
    (streams.kafka_receiver_word_count, text_sql.TOPIC_WORD_COUNTS_5S_SQL),
    (streams.kafka_short_batch_word_count, text_sql.TOPIC_WORD_COUNTS_3S_SQL),
    (streams.kafka_batch_token_count, text_sql.TOPIC_TOKEN_COUNTS_3S_SQL),
    (streams.stream_heartbeat_liveness, membership_sql.LIVENESS_AT_LATEST_SQL),
    (streams.stream_order_dashboard, orders_sql.DASHBOARD_COUNTERS_SQL),
    (streams.stream_rule_pv_uv, rules_sql.RULE_COUNTERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", STREAM_CASES, ids=[f.__name__ for f, _ in STREAM_CASES])
def test_stream_final_table_matches_sql(spark, fn, sql, folder):
    data = os.path.join(data_root(), folder)
    assert_same(fn(spark, data), data, sql)
