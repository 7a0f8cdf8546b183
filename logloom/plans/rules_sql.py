"""SQL statements (DuckDB dialect) stating what the click-rule queries return."""

CLICK_TOKENS = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, chr(9)), chr(9)) END"
)

PARSE_CLICK_LOG_SQL = f"""
WITH t AS (SELECT msg_id, received_at, {CLICK_TOKENS} AS f FROM click_log)
SELECT msg_id, received_at, f[1] AS ref_url, f[2] AS request_url, f[3] AS req_time, f[4] AS log_type,
       f[5] AS dwell, f[6] AS ip, f[7] AS sid, f[8] AS user_name, f[9] AS clstag, f[10] AS os,
       f[11] AS browser, f[12] AS screen, f[13] AS click_pos
FROM t WHERE len(f) = 13
"""

ACTIVE_RULE_CONDITIONS_SQL = """
SELECT r.job_id, r.job_name, r.job_type, c.id AS cond_id, c.field, c.value, c.compare
FROM log_rules r LEFT JOIN rule_conditions c ON c.job_id = r.job_id
WHERE r.status = 1
"""

RULE_MATCHES_SQL = f"""
WITH c AS (SELECT *, row_number() OVER () AS rid FROM ({PARSE_CLICK_LOG_SQL})),
r AS ({ACTIVE_RULE_CONDITIONS_SQL}),
p AS (SELECT c.*, r.job_id, r.cond_id, r.field, r.value AS cval, r.compare
      FROM c JOIN r ON c.log_type = CAST(r.job_type AS VARCHAR)),
e AS (SELECT *, CASE
        WHEN field IN ('refUrl', 'referrerUrl', 'ref_url') THEN ref_url
        WHEN field IN ('requestUrl', 'request_url') THEN request_url
        WHEN field IN ('reqTime', 'req_time') THEN req_time
        WHEN field IN ('type', 'log_type') THEN log_type
        WHEN field IN ('time', 'dwell') THEN dwell
        WHEN field = 'ip' THEN ip
        WHEN field = 'sid' THEN sid
        WHEN field IN ('user', 'user_name') THEN user_name
        WHEN field = 'clstag' THEN clstag
        WHEN field = 'os' THEN os
        WHEN field IN ('br', 'browser') THEN browser
        WHEN field IN ('cc', 'screen') THEN screen
        WHEN field IN ('wz', 'click_pos') THEN click_pos END AS fv FROM p),
h AS (SELECT rid, msg_id, received_at, job_id, user_name,
             CASE WHEN cond_id IS NULL THEN false
                  WHEN compare = 1 THEN coalesce(contains(fv, cval), false)
                  WHEN compare = 2 THEN coalesce(fv = cval, false)
                  ELSE false END AS holds
      FROM e)
SELECT msg_id, received_at, job_id, user_name
FROM h GROUP BY rid, msg_id, received_at, job_id, user_name HAVING bool_and(holds)
"""

RULE_PV_UV_SQL = f"""
WITH m AS ({RULE_MATCHES_SQL})
SELECT job_id, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS pv, count(DISTINCT user_name) AS uv
FROM m GROUP BY 1, 2
"""

CLICK_REJECTS_SQL = f"""
SELECT msg_id, received_at, value FROM click_log WHERE len({CLICK_TOKENS}) <> 13
"""

RULE_COUNTERS_SQL = f"""
WITH r AS ({RULE_PV_UV_SQL})
SELECT 'loganalyzer:' || CAST(job_id AS VARCHAR) || ':pv:' || strftime(day, '%Y%m%d') AS counter, pv AS value FROM r
UNION ALL
SELECT 'loganalyzer:' || CAST(job_id AS VARCHAR) || ':uv:' || strftime(day, '%Y%m%d'), uv FROM r
"""

SEARCH_CONVERSIONS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, user_name, log_type, CAST(req_time AS BIGINT) AS sec, epoch_us(received_at) AS arrived
           FROM ({PARSE_CLICK_LOG_SQL})
           WHERE user_name <> '' AND regexp_full_match(req_time, '[0-9]{{1,18}}')),
t AS (SELECT * FROM m WHERE abs(CAST(sec AS HUGEINT) * 1000000 - arrived) <= 3600000000),
r AS (SELECT s.msg_id AS search_id, s.user_name, make_timestamp(s.sec * 1000000) AS searched_at,
             p.msg_id AS purchase_id, make_timestamp(p.sec * 1000000) AS purchased_at,
             row_number() OVER (PARTITION BY s.msg_id ORDER BY p.sec NULLS LAST, p.msg_id) AS n
      FROM t s LEFT JOIN t p ON p.log_type = '4' AND p.user_name = s.user_name AND p.sec BETWEEN s.sec AND s.sec + 1800
      WHERE s.log_type = '3')
SELECT search_id, user_name, searched_at, purchase_id, purchased_at FROM r WHERE n = 1
"""
