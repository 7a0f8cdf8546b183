"""SQL statements (DuckDB dialect) stating what the traffic queries return."""

FLOW_TOKENS = (
    "CASE WHEN v = '' THEN [''] WHEN rtrim(v, chr(9)) = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(v, chr(9)), chr(9)) END"
)

PARSE_FLOW_RECORDS_SQL = f"""
WITH l AS (SELECT path, line_no,
                  CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v
           FROM traffic_records),
t AS (SELECT path, line_no, {FLOW_TOKENS} AS f FROM l),
p AS (SELECT path, line_no, f[2] AS phone,
             CASE WHEN regexp_full_match(f[len(f) - 2], '[0-9]+') THEN TRY_CAST(f[len(f) - 2] AS BIGINT) END AS up_flow,
             CASE WHEN regexp_full_match(f[len(f) - 1], '[0-9]+') THEN TRY_CAST(f[len(f) - 1] AS BIGINT) END AS down_flow
      FROM t WHERE len(f) >= 5)
SELECT path, line_no, phone, up_flow, down_flow, up_flow + down_flow AS total_flow
FROM p WHERE up_flow IS NOT NULL AND down_flow IS NOT NULL
"""

PHONE_TRAFFIC_TOTALS_SQL = f"""
WITH r AS ({PARSE_FLOW_RECORDS_SQL})
SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
FROM r GROUP BY phone
"""

PHONE_TRAFFIC_RANKING_SQL = f"""
WITH t AS ({PHONE_TRAFFIC_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_flow DESC, phone) AS BIGINT) AS rank,
       phone, up_flow, down_flow, total_flow
FROM t
"""

PROVINCE_TRAFFIC_FILES_SQL = f"""
WITH t AS ({PHONE_TRAFFIC_TOTALS_SQL})
SELECT CAST(CASE WHEN length(phone) < 3 THEN 5
            WHEN substr(phone, 1, 3) = '135' THEN 0 WHEN substr(phone, 1, 3) = '136' THEN 1
            WHEN substr(phone, 1, 3) = '137' THEN 2 WHEN substr(phone, 1, 3) = '138' THEN 3
            WHEN substr(phone, 1, 3) = '139' THEN 4 ELSE 5 END AS INTEGER) AS province,
       phone, up_flow, down_flow, total_flow
FROM t
"""

TRAFFIC_BY_PROVINCE_SQL = f"""
WITH p AS ({PROVINCE_TRAFFIC_FILES_SQL})
SELECT province, count(*) AS phones, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(total_flow) AS BIGINT) AS total_flow
FROM p GROUP BY province
"""

TOP_PHONES_PER_PROVINCE_SQL = f"""
WITH p AS ({PROVINCE_TRAFFIC_FILES_SQL}),
r AS (SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY total_flow DESC, phone) AS INTEGER) AS rank,
             phone, total_flow FROM p)
SELECT * FROM r WHERE rank <= 3
"""
