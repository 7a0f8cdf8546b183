"""SQL statements (DuckDB dialect) stating what the order dashboard queries return."""


def _integer(name: str, sql_type: str) -> str:
    text = f"json_extract_string(v, '$.{name}')"
    return (
        f"coalesce(CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END, 0)"
    )


def _time(name: str) -> str:
    text = f"json_extract_string(v, '$.{name}')"
    english = f"replace({text}, chr(8239), ' ')"
    return (
        f"coalesce(CASE WHEN regexp_full_match({english}, "
        f"'(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{1,2}}, [0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
        f"THEN try_strptime({english}, '%b %-d, %Y %-I:%M:%S %p') END, "
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S') END)"
    )


def _text(name: str) -> str:
    return f"json_extract_string(v, '$.{name}')"


PARSE_PAYMENTS_SQL = f"""
WITH t AS (SELECT "partition", "offset", decode(value) AS v0 FROM topic_records
           WHERE topic = 'payments' AND value IS NOT NULL),
j AS (SELECT "partition", "offset", CASE WHEN json_valid(v0) THEN v0 END AS v FROM t),
o AS (SELECT * FROM j WHERE v IS NOT NULL AND json_type(v) = 'OBJECT')
SELECT "partition", "offset",
       {_text('orderId')} AS order_id, {_time('createOrderTime')} AS create_order_time,
       {_text('paymentId')} AS payment_id, {_time('paymentTime')} AS payment_time,
       {_text('productId')} AS product_id, {_text('productName')} AS product_name,
       {_integer('productPrice', 'BIGINT')} AS product_price,
       {_integer('promotionPrice', 'BIGINT')} AS promotion_price,
       {_text('shopId')} AS shop_id, {_text('shopName')} AS shop_name, {_text('shopMobile')} AS shop_mobile,
       {_integer('payPrice', 'BIGINT')} AS pay_price, {_integer('num', 'INTEGER')} AS num,
       {_text('province')} AS province, {_text('city')} AS city, {_text('county')} AS county,
       {_text('catagorys')} AS categories
FROM o
"""

CATEGORY_TOKENS = (
    "CASE WHEN categories IS NULL THEN []::VARCHAR[] WHEN categories = '' THEN [''] "
    "WHEN rtrim(categories, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(categories, ','), ',') END"
)

ORDER_TOTALS_SQL = f"""
WITH p AS ({PARSE_PAYMENTS_SQL})
SELECT CAST(coalesce(sum(pay_price), 0) AS BIGINT) AS amount, count(*) AS order_count, count(*) AS order_users FROM p
"""

ORDERS_BY_CATEGORY_SQL = f"""
WITH p AS ({PARSE_PAYMENTS_SQL}),
c AS (SELECT pay_price, {CATEGORY_TOKENS} AS cats FROM p),
u AS (SELECT pay_price, CAST(generate_subscripts(cats, 1) AS INTEGER) AS level, unnest(cats) AS category FROM c)
SELECT level, category, CAST(sum(pay_price) AS BIGINT) AS amount, count(*) AS order_count, count(*) AS order_users
FROM u GROUP BY level, category
"""

ORDERS_BY_SHOP_SQL = f"""
WITH p AS ({PARSE_PAYMENTS_SQL})
SELECT shop_id, CAST(sum(pay_price) AS BIGINT) AS amount, count(*) AS order_count, count(*) AS order_users
FROM p GROUP BY shop_id
"""

ORDERS_BY_PRODUCT_SQL = f"""
WITH p AS ({PARSE_PAYMENTS_SQL})
SELECT product_id, CAST(sum(pay_price) AS BIGINT) AS amount, count(*) AS order_count, count(*) AS order_users
FROM p GROUP BY product_id
"""

ORDER_DASHBOARD_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL}), c AS ({ORDERS_BY_CATEGORY_SQL}),
s AS ({ORDERS_BY_SHOP_SQL}), r AS ({ORDERS_BY_PRODUCT_SQL})
SELECT 'total' AS dimension, CAST(NULL AS INTEGER) AS level, CAST(NULL AS VARCHAR) AS member,
       amount, order_count, order_users FROM t
UNION ALL SELECT 'category', level, category, amount, order_count, order_users FROM c
UNION ALL SELECT 'shop', NULL, shop_id, amount, order_count, order_users FROM s
UNION ALL SELECT 'product', NULL, product_id, amount, order_count, order_users FROM r
"""

TOP_SHOPS_SQL = f"""
WITH s AS ({ORDERS_BY_SHOP_SQL})
SELECT CAST(row_number() OVER (ORDER BY amount DESC, shop_id) AS INTEGER) AS rank, shop_id, amount, order_count
FROM s WHERE shop_id IS NOT NULL ORDER BY amount DESC, shop_id LIMIT 10
"""

ORDERS_BY_PROVINCE_SQL = f"""
WITH p AS ({PARSE_PAYMENTS_SQL})
SELECT province, CAST(sum(pay_price) AS BIGINT) AS amount, count(*) AS order_count FROM p GROUP BY province
"""

PAYMENT_REJECTS_SQL = """
WITH t AS (SELECT "partition", "offset", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS json
           FROM topic_records WHERE topic = 'payments'),
j AS (SELECT *, CASE WHEN json_valid(json) THEN json END AS ok FROM t)
SELECT "partition", "offset", json FROM j WHERE json IS NULL OR ok IS NULL OR json_type(ok) <> 'OBJECT'
"""

DASHBOARD_COUNTERS_SQL = f"""
WITH d AS ({ORDER_DASHBOARD_SQL}),
n AS (SELECT CASE dimension WHEN 'total' THEN ''
                            WHEN 'category' THEN ':' || CAST(level AS VARCHAR) || ':' || member
                            WHEN 'shop' THEN ':shop:' || coalesce(member, 'null')
                            ELSE ':pid:' || coalesce(member, 'null') END AS suffix,
             amount, order_count, order_users FROM d)
SELECT 'price' || suffix AS counter, amount AS value FROM n
UNION ALL SELECT 'orderNum' || suffix, order_count FROM n
UNION ALL SELECT 'orderUser' || suffix, order_users FROM n
"""

PAYMENT_LEDGER_SQL = f"""
WITH d AS (
  SELECT p.*, r."timestamp" AS received,
         row_number() OVER (PARTITION BY payment_id ORDER BY r."timestamp" DESC, p."partition" DESC, p."offset" DESC) AS n
  FROM ({PARSE_PAYMENTS_SQL}) p JOIN topic_records r
       ON r.topic = 'payments' AND r."partition" = p."partition" AND r."offset" = p."offset"
  WHERE payment_id IS NOT NULL)
SELECT payment_id,
       max(order_id) FILTER (n = 1) AS order_id, max(payment_time) FILTER (n = 1) AS payment_time,
       max(shop_id) FILTER (n = 1) AS shop_id, max(product_id) FILTER (n = 1) AS product_id,
       max(pay_price) FILTER (n = 1) AS pay_price, max(num) FILTER (n = 1) AS num,
       count(*) AS deliveries, min(received) AS first_received, max(received) AS last_received
FROM d GROUP BY payment_id
"""

CATEGORY_TREE_SQL = f"""
WITH p AS (SELECT pay_price, {CATEGORY_TOKENS} AS names FROM ({PARSE_PAYMENTS_SQL})),
n AS (SELECT pay_price, names, unnest(range(len(names) + 1)) AS level FROM p)
SELECT CAST(level AS INTEGER) AS level,
       CASE WHEN level > 0 THEN array_to_string(names[:level], ',') END AS path,
       CASE WHEN level > 1 THEN array_to_string(names[:level - 1], ',') END AS parent,
       sum(pay_price) AS amount, count(*) AS order_count,
       coalesce(sum(pay_price) FILTER (level = len(names)), 0) AS own_amount,
       count(*) FILTER (level = len(names)) AS own_count
FROM n GROUP BY ALL
"""
