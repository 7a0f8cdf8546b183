"""Traffic records, rankings and IP range lookups on hand-made rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logloom.functions import ipv4_number
from logloom.operators import geo as G
from logloom.operators import traffic as T
from logloom.operators.ranking import global_rank


def _lines(spark, values):
    return spark.createDataFrame([(f"/f", i + 1, v) for i, v in enumerate(values)], "path string, line_no long, value string")


def test_flow_records_and_provinces(spark):
    # Made-up capture records, with the malformed shapes the parser must drop.
    lines = [
        "\ufeff1700000000000 \t13500000001\tap-1\t192.0.2.1\t\t\t2\t3\t100\t250\t200",
        "1700000000001 \t13600000002\tap-1\t192.0.2.1\t\t2\t3\t7\t8\t200",  # 10 fields
        "1700000000002 \t13500000001\tap\t1\t2\t3\t4\t5\t1\t1\t200\t",  # trailing tab
        "1700000000003 \t13700000003\tap\t1\th\tc\t1\t1\t-\t5\t200",  # '-' bytes
        "1700000000004 \t13800000004\tap\t1\th\tc\t1\t1\t1.2e3\t5\t200",
        "",
        "a line of prose",
        "1700000000005 \t12\tap\t1\th\tc\t1\t1\t3\t4\t200",
        "1700000000006 \t+8613900000000\tap\t1\th\tc\t1\t1\t5\t6\t200",
    ]
    flows = T.parse_flow_records(_lines(spark, lines))
    assert flows.count() == 5
    totals = T.assign_province(T.traffic_totals(flows))
    got = {r["phone"]: (r["up_flow"], r["down_flow"], r["total_flow"], r["province"]) for r in totals.collect()}
    assert got == {
        "13500000001": (101, 251, 352, 0),
        "13600000002": (7, 8, 15, 1),
        "12": (3, 4, 7, 5),
        "+8613900000000": (5, 6, 11, 5),
    }


def test_ranking_keeps_ties_in_phone_order(spark):
    rows = [("b", 1, 1), ("a", 2, 0), ("c", 5, 5), ("d", 0, 0)]
    df = spark.createDataFrame(rows, "phone string, up_flow long, down_flow long").withColumn("total_flow", F.lit(0))
    got = [(r["rank"], r["phone"], r["total_flow"]) for r in T.rank_traffic(df).orderBy("rank").collect()]
    assert got == [(1, "c", 10), (2, "a", 2), (3, "b", 2), (4, "d", 0)]


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id").cast("string").alias("s"))
    order = [F.desc("k"), F.asc("s")]
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    got = global_rank(df.repartition(7), order)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("advisory", ["64m", "4m"])
def test_global_rank_keeps_every_row_of_a_large_table(spark, advisory):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {k: spark.conf.get(k) for k in (key, "spark.sql.shuffle.partitions")}
    spark.conf.set(key, advisory)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.range(2_000_000).select((F.col("id") * 7919 % 100_003).alias("k"), "id", F.sha2(F.col("id").cast("string"), 256).alias("more"))
        got = global_rank(df, [F.desc("k"), F.asc("id")]).agg(
            F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("id")
        )
        assert tuple(got.first()) == (2_000_000, 2_000_000, 1, 2_000_000, 2_000_000)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_odd_addresses_and_huge_ranges(spark):
    odd = ["1.2.3.4", "1.2.3.4\r", "1.2.3.4\n", "1.2.3.4\u0085", "1.2.3.\u0664"]
    got = spark.createDataFrame([(v,) for v in odd], "ip string").select(ipv4_number(F.col("ip")).alias("n")).collect()
    assert [r["n"] for r in got] == [16909060, None, None, None, None]
    ranges = _ranges(spark, [(4_294_967_040, 999_999_999_999_999_999, "Z", "9", "9"), (2**40, 2**41, "Y", "8", "8")])
    probes = spark.createDataFrame([(4_294_967_295,), (5,)], "ip_num long")
    assert {r["ip_num"]: r["location"] for r in G.geolocate(probes, ranges).collect()} == {4_294_967_295: "Z", 5: None}


def _ranges(spark, rows):
    return spark.createDataFrame(rows, "ip_start long, ip_end long, location string, longitude string, latitude string")


def test_range_join_bounds_misses_and_overlaps(spark):
    ranges = _ranges(
        spark,
        [
            (100, 199, "A", "1", "1"),
            (300, 4_000_000, "B", "2", "2"),
            (3_000_000, 3_000_100, "C", "3", "3"),  # nested in B
            (5_000_000, 4_000_000, "X", "9", "9"),  # inverted: matches nothing
        ],
    )
    probes = spark.createDataFrame([(v,) for v in [99, 100, 199, 200, 3_000_050, None, 4_000_000]], "ip_num long")
    for bits in (16, 8):
        got = G.geolocate(probes, ranges, how="left", bucket_bits=bits).collect()
        expected = [(99, None), (100, "A"), (199, "A"), (200, None), (3_000_050, "B"), (3_000_050, "C"), (None, None), (4_000_000, "B")]
        assert sorted(((r["ip_num"], r["location"]) for r in got), key=repr) == sorted(expected, key=repr)


def test_range_join_plans_as_hash_join(spark):
    ranges = _ranges(spark, [(0, 1000, "A", "1", "1")])
    probes = spark.range(10).select(F.col("id").alias("ip_num"))
    plan = G.geolocate(probes, ranges, how="inner")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan


def test_ip_range_lines(spark):
    # Made-up range lines.
    lines = spark.createDataFrame(
        [
            (1, "10.0.0.0|10.0.0.199|167772160|167772359|Asia|Land|North|Town|Ward|||||100.5|20.25"),
            (2, "start|end|a|b|c|d|e|f|g|h|i|j|k|l|m"),  # header-like
            (3, "# comment"),
            (4, "10.0.1.0|10.0.1.9| 167772416|167772425|A|B|C|D|E|||||1|2"),  # leading space
        ],
        "line_no long, value string",
    )
    got = G.parse_ip_ranges(lines).collect()
    assert [(r["line_no"], r["ip_start"], r["ip_end"], r["location"], r["longitude"], r["latitude"]) for r in got] == [
        (1, 167772160, 167772359, "Asia-Land-North-Town-Ward", "100.5", "20.25")
    ]


def test_range_edges_and_shared_coordinates(spark):
    # Made-up ranges: one spanning several /16 buckets, a gap, the top of the space,
    # and two ranges sharing a coordinate pair.
    ranges = _ranges(
        spark,
        [
            (0, 199_999, "A", "1.5", "2.5"),
            (300_000, 399_999, "B", "1.5", "2.5"),
            (4_294_967_040, 4_294_967_295, "Z", "9", "9"),
        ],
    )
    probes = spark.createDataFrame(
        [(v,) for v in ["0.0.0.0", "0.3.13.63", "0.3.13.64", "0.4.147.224", "255.255.255.255", "10.0.300.1", "1.2.3"]],
        "ip string",
    ).select("ip", ipv4_number(F.col("ip")).alias("ip_num"))
    located = G.geolocate(probes, ranges, how="left")
    got = {r["ip"]: r["location"] for r in located.collect()}
    assert got == {
        "0.0.0.0": "A",
        "0.3.13.63": "A",  # 199999, the upper bound
        "0.3.13.64": None,  # 200000, in the gap
        "0.4.147.224": "B",  # 300000, the lower bound
        "255.255.255.255": "Z",
        "10.0.300.1": None,
        "1.2.3": None,
    }
    counts = {(r["longitude"], r["latitude"]): r["total_count"] for r in G.hits_by_location(located).collect()}
    assert counts == {("1.5", "2.5"): 3, ("9", "9"): 1}
