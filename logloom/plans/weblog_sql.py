"""SQL statements (DuckDB dialect) stating what the access-log queries return.

They read the raw ``access_log`` table and parse it independently of the
Spark code, so a test comparing the two checks the parser as well.
"""

# Line split on single spaces, trailing empty tokens dropped.
ACCESS_TOKENS = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

ALLOWED_PAGES_SQL = (
    "('/about', '/notes/stream-joins/', '/notes/log-sessions/', '/notes/range-lookup/', "
    "'/notes/state-stores/', '/notes/word-counts/', '/notes/cell-tables/', '/notes/order-boards/')"
)

LOG_TIME_SQL = (
    "CASE WHEN regexp_full_match(substr(f[4], 2), "
    "'[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(substr(f[4], 2), '%d/%b/%Y:%H:%M:%S') END"
)

CLEAN_ACCESS_LOG_SQL = f"""
WITH tok AS (SELECT path, line_no, {ACCESS_TOKENS} AS f FROM access_log),
parsed AS (
  SELECT path, line_no,
         f[1] AS remote_addr,
         f[2] AS remote_user,
         {LOG_TIME_SQL} AS ts,
         f[7] AS request,
         CASE WHEN regexp_full_match(f[9], '[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS status,
         CASE WHEN regexp_full_match(f[10], '[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS bytes_sent,
         f[11] AS referer,
         array_to_string(f[12:], '') AS user_agent
  FROM tok WHERE len(f) >= 12)
SELECT path, line_no,
       coalesce(ts IS NOT NULL AND status IS NOT NULL AND status < 400
                AND request IN {ALLOWED_PAGES_SQL}, false) AS valid,
       remote_addr, remote_user, ts, request, status, bytes_sent, referer, user_agent
FROM parsed
"""

ACCESS_PAGEVIEWS_SQL = f"""
WITH clean AS ({CLEAN_ACCESS_LOG_SQL}),
v AS (SELECT *, date_diff('second', TIMESTAMP '1970-01-01', ts) AS sec FROM clean WHERE valid),
o AS (
  SELECT *, lag(sec) OVER w AS prev_sec, lead(sec) OVER w AS next_sec, row_number() OVER w AS rn
  FROM v
  WINDOW w AS (PARTITION BY remote_addr ORDER BY ts, request NULLS FIRST, remote_user NULLS FIRST,
               referer NULLS FIRST, user_agent NULLS FIRST, bytes_sent NULLS FIRST, status NULLS FIRST)),
s AS (
  SELECT *, sum(CASE WHEN prev_sec IS NULL OR sec - prev_sec >= 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY remote_addr ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sno
  FROM o)
SELECT remote_addr || '#' || CAST(sno AS VARCHAR) AS session_id, remote_addr, remote_user, ts, request,
       CAST(row_number() OVER (PARTITION BY remote_addr, sno ORDER BY rn) AS BIGINT) AS step,
       CAST(CASE WHEN next_sec IS NOT NULL AND next_sec - sec < 1800 THEN next_sec - sec ELSE 60 END AS BIGINT)
         AS stay_seconds,
       referer, user_agent, bytes_sent, status
FROM s
"""

ACCESS_VISITS_SQL = f"""
WITH pv AS ({ACCESS_PAGEVIEWS_SQL})
SELECT session_id, remote_addr,
       arg_min(ts, step) AS in_time, arg_max(ts, step) AS out_time,
       arg_min(request, step) AS in_page, arg_max(request, step) AS out_page,
       arg_min(referer, step) AS referer, count(*) AS page_visits
FROM pv GROUP BY session_id, remote_addr
"""

PAGE_VIEW_TOTAL_SQL = "SELECT count(*) AS pv FROM access_log"

UNIQUE_VISITOR_TOTAL_SQL = "SELECT count(DISTINCT split_part(value, ' ', 1)) AS uv FROM access_log"

DISTINCT_VISITOR_IPS_SQL = "SELECT DISTINCT split_part(value, ' ', 1) AS remote_addr FROM access_log"

TOP_REFERRERS_SQL = f"""
WITH tok AS (SELECT {ACCESS_TOKENS} AS f FROM access_log),
r AS (SELECT f[11] AS referer FROM tok WHERE len(f) >= 11 AND f[11] <> '"-"'),
c AS (SELECT referer, count(*) AS count FROM r GROUP BY referer)
SELECT CAST(row_number() OVER (ORDER BY count DESC, referer) AS INTEGER) AS rank, referer, count
FROM c ORDER BY count DESC, referer LIMIT 5
"""

ACCESS_LOG_QUALITY_SQL = f"""
WITH tok AS (SELECT {ACCESS_TOKENS} AS f FROM access_log),
p AS (
  SELECT len(f) >= 12 AS parsed,
         {LOG_TIME_SQL} AS ts,
         CASE WHEN regexp_full_match(f[9], '[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS status,
         f[7] AS request
  FROM tok)
SELECT count(*) AS lines,
       count(*) FILTER (WHERE NOT parsed) AS short_lines,
       count(*) FILTER (WHERE parsed) AS parsed,
       count(*) FILTER (WHERE parsed AND ts IS NULL) AS bad_time,
       count(*) FILTER (WHERE parsed AND (status IS NULL OR status >= 400)) AS error_status,
       count(*) FILTER (WHERE parsed AND NOT coalesce(request IN {ALLOWED_PAGES_SQL}, false)) AS not_page,
       count(*) FILTER (WHERE parsed AND ts IS NOT NULL AND status IS NOT NULL AND status < 400
                        AND coalesce(request IN {ALLOWED_PAGES_SQL}, false)) AS valid
FROM p
"""

DAILY_PV_UV_SQL = f"""
WITH clean AS ({CLEAN_ACCESS_LOG_SQL})
SELECT CAST(ts AS DATE) AS day, count(*) AS pv, count(DISTINCT remote_addr) AS uv
FROM clean WHERE valid GROUP BY 1
"""

HOURLY_PAGE_VIEWS_SQL = f"""
WITH clean AS ({CLEAN_ACCESS_LOG_SQL})
SELECT date_trunc('hour', ts) AS hour, request, count(*) AS views, count(DISTINCT remote_addr) AS visitors
FROM clean WHERE valid GROUP BY 1, 2
"""

VISITS_BY_ENTRY_PAGE_SQL = f"""
WITH visits AS ({ACCESS_VISITS_SQL})
SELECT in_page, count(*) AS visits, count(*) FILTER (WHERE page_visits = 1) AS bounces,
       CAST(sum(page_visits) AS BIGINT) AS page_views
FROM visits GROUP BY in_page
"""

VISITS_BY_REFERER_SQL = f"""
WITH visits AS ({ACCESS_VISITS_SQL})
SELECT referer, count(*) AS visits, CAST(sum(page_visits) AS BIGINT) AS page_views
FROM visits GROUP BY referer
"""

VISIT_LENGTH_HISTOGRAM_SQL = f"""
WITH visits AS ({ACCESS_VISITS_SQL})
SELECT page_visits, count(*) AS visits FROM visits GROUP BY page_visits
"""

PAGE_DWELL_BY_PAGE_SQL = f"""
WITH pv AS ({ACCESS_PAGEVIEWS_SQL}),
last AS (SELECT *, step = max(step) OVER (PARTITION BY session_id) AS is_exit FROM pv)
SELECT request, count(*) AS views, CAST(sum(stay_seconds) AS BIGINT) AS total_stay_seconds,
       count(*) FILTER (WHERE is_exit) AS exits
FROM last GROUP BY request
"""

VISITS_PER_ADDRESS_SQL = f"""
WITH visits AS ({ACCESS_VISITS_SQL})
SELECT remote_addr, count(*) AS visits, CAST(sum(page_visits) AS BIGINT) AS page_views,
       min(in_time) AS first_in_time, max(out_time) AS last_out_time
FROM visits GROUP BY remote_addr
"""

PV_UV_TOTALS_SQL = f"""
SELECT p.pv, u.uv FROM ({PAGE_VIEW_TOTAL_SQL}) p, ({UNIQUE_VISITOR_TOTAL_SQL}) u
"""

VISIT_DURATION_BY_DAY_SQL = f"""
WITH visits AS ({ACCESS_VISITS_SQL}),
d AS (SELECT CAST(in_time AS DATE) AS day, page_visits,
             date_diff('second', in_time, out_time) AS seconds FROM visits)
SELECT day, count(*) AS visits, count(*) FILTER (WHERE page_visits = 1) AS single_page_visits,
       CAST(sum(seconds) AS BIGINT) AS total_duration_seconds, avg(seconds) AS mean_duration_seconds,
       CAST(max(seconds) AS BIGINT) AS max_duration_seconds
FROM d GROUP BY day
"""

VISITS_BY_REFERER_HOST_SQL = f"""
WITH visits AS ({ACCESS_VISITS_SQL}),
h AS (SELECT lower(regexp_extract(regexp_replace(referer, '^"|"$', '', 'g'),
                                  '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*)', 1)) AS host, page_visits FROM visits)
SELECT CASE WHEN host <> '' THEN host END AS referer_host, count(*) AS visits,
       CAST(sum(page_visits) AS BIGINT) AS page_views
FROM h GROUP BY 1
"""

PAGE_TRANSITIONS_SQL = f"""
WITH v AS (SELECT session_id, step, request FROM ({ACCESS_PAGEVIEWS_SQL})),
t AS (SELECT request AS from_page, lead(request) OVER (PARTITION BY session_id ORDER BY step) AS to_page FROM v
      UNION ALL SELECT NULL, request FROM v WHERE step = 1),
n AS (SELECT from_page, to_page, count(*) AS transitions FROM t GROUP BY ALL)
SELECT from_page, to_page, transitions, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share FROM n
"""

VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT remote_addr, CAST(in_time AS DATE) AS day FROM ({ACCESS_VISITS_SQL})),
c AS (SELECT remote_addr, min(day) AS cohort_day FROM d GROUP BY remote_addr),
n AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS visitors, any_value(cohort_size) AS cohort_size
FROM d JOIN c USING (remote_addr) JOIN n USING (cohort_day) GROUP BY cohort_day, day
"""

# The live feed's valid lines that arrived within an hour of their time, before or after.
STREAM_VISITS_SQL = f"""
WITH feed AS (
  WITH access_log AS (SELECT '' AS path, line_id AS line_no, value FROM access_feed)
  SELECT line_no FROM ({CLEAN_ACCESS_LOG_SQL}) JOIN access_feed ON line_id = line_no
  WHERE valid AND abs(epoch_us(ts) - epoch_us(received_at)) <= 3600000000),
access_log AS (SELECT '' AS path, line_id AS line_no, value FROM access_feed WHERE line_id IN (SELECT line_no FROM feed))
SELECT remote_addr, in_time, out_time, in_page, out_page, referer, page_visits FROM ({ACCESS_VISITS_SQL})
"""

EARLIER_VISITS_SQL = ACCESS_VISITS_SQL.replace(
    "FROM access_log", "FROM (SELECT * FROM access_log WHERE NOT starts_with(path, '/data/access/2024-05-13/web-02.'))"
)

VISIT_CORRECTIONS_SQL = f"""
SELECT remote_addr, in_time,
       CASE WHEN b.page_visits IS NULL THEN 'added' WHEN a.page_visits IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.out_time, a.in_page, a.out_page, a.referer, b.page_visits AS pages_before, a.page_visits AS pages_after
FROM ({EARLIER_VISITS_SQL}) b FULL JOIN ({ACCESS_VISITS_SQL}) a USING (remote_addr, in_time)
WHERE (a.out_time, a.in_page, a.out_page, a.referer, a.page_visits)
      IS DISTINCT FROM (b.out_time, b.in_page, b.out_page, b.referer, b.page_visits)
"""
