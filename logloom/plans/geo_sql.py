"""SQL statements (DuckDB dialect) stating what the geolocation queries return."""

from logloom.plans.weblog_sql import ACCESS_VISITS_SQL


def _pipe_tokens(col: str) -> str:
    return (
        f"CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, '|') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, '|'), '|') END"
    )


def _ip_number(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
        f"AND TRY_CAST(split_part({col}, '.', 1) AS INTEGER) <= 255 AND TRY_CAST(split_part({col}, '.', 2) AS INTEGER) <= 255 "
        f"AND TRY_CAST(split_part({col}, '.', 3) AS INTEGER) <= 255 AND TRY_CAST(split_part({col}, '.', 4) AS INTEGER) <= 255 "
        f"THEN CAST(split_part({col}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({col}, '.', 2) AS BIGINT) * 65536 "
        f"+ CAST(split_part({col}, '.', 3) AS BIGINT) * 256 + CAST(split_part({col}, '.', 4) AS BIGINT) END"
    )


PARSE_IP_RANGES_SQL = f"""
WITH t AS (SELECT line_no, {_pipe_tokens('value')} AS f FROM ip_ranges)
SELECT line_no, CAST(f[3] AS BIGINT) AS ip_start, CAST(f[4] AS BIGINT) AS ip_end,
       concat_ws('-', f[5], f[6], f[7], f[8], f[9]) AS location, f[14] AS longitude, f[15] AS latitude
FROM t
WHERE len(f) >= 15 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
"""

EXTRACT_IP_NUMBERS_SQL = f"""
WITH t AS (SELECT path, line_no, {_pipe_tokens('value')}[2] AS ip FROM ip_requests)
SELECT path, line_no, ip, {_ip_number('ip')} AS ip_num FROM t
"""

GEOLOCATE_REQUESTS_SQL = f"""
WITH r AS ({EXTRACT_IP_NUMBERS_SQL}), g AS ({PARSE_IP_RANGES_SQL})
SELECT r.path, r.line_no, r.ip, r.ip_num, g.location, g.longitude, g.latitude
FROM r LEFT JOIN g ON r.ip_num BETWEEN g.ip_start AND g.ip_end
"""

IP_LOCATION_COUNTS_SQL = f"""
WITH r AS ({EXTRACT_IP_NUMBERS_SQL}), g AS ({PARSE_IP_RANGES_SQL})
SELECT g.longitude, g.latitude, count(*) AS total_count
FROM r JOIN g ON r.ip_num BETWEEN g.ip_start AND g.ip_end
GROUP BY g.longitude, g.latitude
"""

REQUESTS_BY_LOCATION_DAY_SQL = f"""
WITH t AS (SELECT {_pipe_tokens('value')} AS f FROM ip_requests),
r AS (SELECT CAST(CASE WHEN regexp_full_match(f[1], '[0-9]{{14}}') THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS DATE) AS day,
             f[2] AS ip FROM t),
n AS (SELECT day, {_ip_number('ip')} AS ip_num FROM r WHERE day IS NOT NULL),
g AS ({PARSE_IP_RANGES_SQL})
SELECT n.day, g.longitude, g.latitude, count(*) AS total_count
FROM n JOIN g ON n.ip_num BETWEEN g.ip_start AND g.ip_end
GROUP BY n.day, g.longitude, g.latitude
"""

VISITS_BY_LOCATION_SQL = f"""
WITH v AS ({ACCESS_VISITS_SQL}),
n AS (SELECT page_visits, {_ip_number('remote_addr')} AS ip_num FROM v),
g AS ({PARSE_IP_RANGES_SQL})
SELECT g.longitude, g.latitude, count(*) AS visits, CAST(sum(n.page_visits) AS BIGINT) AS page_views
FROM n JOIN g ON n.ip_num BETWEEN g.ip_start AND g.ip_end
GROUP BY g.longitude, g.latitude
"""
