"""SQL statements (DuckDB dialect) stating what the product queries return."""

from logloom.plans.rules_sql import PARSE_CLICK_LOG_SQL

PRODUCT_CLICKS_SQL = f"""
SELECT split_part(substr(request_url, strpos(request_url, '/product?id=') + 12), '&', 1) AS product,
       user_name, log_type, req_time
FROM ({PARSE_CLICK_LOG_SQL}) WHERE user_name <> '' AND contains(request_url, '/product?id=')
"""

PURCHASE_FUNNEL_SQL = f"""
WITH c AS (SELECT product, user_name, log_type, CAST(req_time AS BIGINT) AS sec FROM ({PRODUCT_CLICKS_SQL})
           WHERE product <> '' AND regexp_full_match(req_time, '[0-9]{{1,18}}')),
browsed AS (SELECT product, user_name, min(sec) AS sec FROM c WHERE log_type = '1' GROUP BY ALL),
clicked AS (SELECT c.product, c.user_name, min(c.sec) AS sec FROM c JOIN browsed b USING (product, user_name)
            WHERE log_type = '2' AND c.sec >= b.sec GROUP BY ALL),
bought AS (SELECT DISTINCT c.product, c.user_name FROM c JOIN clicked k USING (product, user_name)
           WHERE log_type = '4' AND c.sec >= k.sec)
SELECT product, count(*) AS browsing_users, count(k.sec) AS clicking_users, count(p.product) AS buying_users
FROM browsed b LEFT JOIN clicked k USING (product, user_name) LEFT JOIN bought p USING (product, user_name)
GROUP BY product
"""

RELATED_PRODUCTS_SQL = f"""
WITH i AS (SELECT DISTINCT user_name, product FROM ({PRODUCT_CLICKS_SQL}) WHERE product <> ''),
n AS (SELECT product, count(*) AS users FROM i GROUP BY product),
s AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_users
      FROM i a JOIN i b ON a.user_name = b.user_name AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, a.users AS users_a, b.users AS users_b, shared_users,
       shared_users / (a.users + b.users - shared_users) AS similarity
FROM s JOIN n a ON a.product = product_a JOIN n b ON b.product = product_b
"""

PRODUCT_MESSAGES_SQL = f"""
SELECT DISTINCT ON (msg_id) msg_id, user_name, CAST(req_time AS BIGINT) AS sec, log_type, ref_url,
       split_part(substr(request_url, strpos(request_url, '/product?id=') + 12), '&', 1) AS product
FROM ({PARSE_CLICK_LOG_SQL})
WHERE user_name <> '' AND contains(request_url, '/product?id=') AND regexp_full_match(req_time, '[0-9]{{1,18}}')
"""

PURCHASE_LAST_CLICK_SQL = f"""
WITH m AS (SELECT * FROM ({PRODUCT_MESSAGES_SQL}) WHERE product <> ''),
r AS (SELECT p.msg_id AS purchase_id, p.user_name, p.product, c.msg_id AS click_id, c.ref_url,
             p.sec - c.sec AS seconds_before,
             row_number() OVER (PARTITION BY p.msg_id ORDER BY c.sec DESC NULLS LAST, c.msg_id DESC) AS n
      FROM m p LEFT JOIN m c ON c.log_type = '2' AND c.user_name = p.user_name AND c.product = p.product AND c.sec <= p.sec
      WHERE p.log_type = '4')
SELECT purchase_id, user_name, product, click_id, ref_url, seconds_before FROM r WHERE n = 1
"""
