"""Reference DuckDB SQL for the expected output of the shop jobs, computed from the raw sources."""

from funnelspark.plans.exports.sql import (
    ADDRESS_ENTITY,
    EXPORTED_ORDERS,
    LINE_AMOUNT,
    ORDER_LINES,
    PAYMENT_ATTEMPTS,
    SHIPMENT_ENTRIES,
    SHIPMENTS_IN_FIRST_NORMAL_FORM,
)


def latest_rows_sql(feed: str, key: str, condition: str = "true") -> str:
    """Return SQL that filters by `condition`, then keeps each key's latest row by `change_seq`."""
    return f"""
    SELECT * FROM {feed} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY change_seq DESC) = 1
    """


def _date_key_sql(date_col: str) -> str:
    return f"CAST(strftime({date_col}, '%Y%m%d') AS BIGINT)"


CURRENT_ORDERS = latest_rows_sql("shop_orders", "order_id")

CURRENT_MEMBERS = f"""
SELECT * FROM ({latest_rows_sql("shop_customers", "customer_id")}) WHERE change_type <> 'D'
"""

_CALENDAR = """
SELECT day::DATE AS day
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
"""

ORDER_LINE_FACT = f"""
SELECT order_id, line_no, order_detail_id AS order_item_id, customer_id, product_id,
    {_date_key_sql("order_date")} AS order_date_key, quantity, unit_price,
    {LINE_AMOUNT} AS total_amount, status
FROM ({ORDER_LINES})
"""

CUSTOMER_DIMENSION = f"""
SELECT customer_id, full_name AS name, email, created_at::DATE AS registered_date,
    min(order_date)::DATE AS first_order_date,
    coalesce(first_order_date >= DATE '2025-01-01', false) AS is_new_customer
FROM ({CURRENT_MEMBERS}) LEFT JOIN ({CURRENT_ORDERS}) USING (customer_id)
GROUP BY customer_id, full_name, email, created_at
"""

PRODUCT_DIMENSION = f"""
WITH categories AS (
    SELECT DISTINCT ON (code_id) * FROM master_codes WHERE list_name = 'shop_category'
    ORDER BY code_name NULLS FIRST, parent_id NULLS FIRST
)
SELECT product_id, product_name AS name, category_id, own.code_name AS category_name,
    own.parent_id AS parent_category_id, parent.code_name AS parent_category_name
FROM ({latest_rows_sql("shop_products", "product_id")})
LEFT JOIN categories own ON own.code_id = category_id
LEFT JOIN categories parent ON parent.code_id = own.parent_id
"""

WIDE_ORDER_LINES = f"""
SELECT order_id, line_no, day AS order_date, year(day)::INT AS year, quarter(day)::INT AS quarter,
    month(day)::INT AS month, '月火水木金土日'[isodow(day)] AS day_of_week, customer_id,
    c.name AS customer_name, is_new_customer, product_id, p.name AS product_name, category_name,
    quantity, unit_price, total_amount, status
FROM ({ORDER_LINE_FACT})
LEFT JOIN ({CUSTOMER_DIMENSION}) c USING (customer_id)
LEFT JOIN ({PRODUCT_DIMENSION}) p USING (product_id)
LEFT JOIN ({_CALENDAR}) ON {_date_key_sql("day")} = order_date_key
"""

MONTHLY_CATEGORY_SALES = f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, p.category_id, p.category_name,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS quantity,
    sum({LINE_AMOUNT}) AS total_sales
FROM ({ORDER_LINES}) LEFT JOIN ({PRODUCT_DIMENSION}) p USING (product_id)
WHERE order_date IS NOT NULL GROUP BY ALL
"""

SEGMENT_SALES = f"""
SELECT strftime(order_date, '%Y-%m') AS year_month,
    if(total_amount >= 10000, 'premium', if(total_amount >= 1000, 'regular', 'light')) AS segment,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(total_amount) AS total_sales
FROM ({CURRENT_ORDERS}) GROUP BY ALL
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{layer}' AS layer, count(*) AS row_count FROM ({query})"
    for model, layer, query in (
        ("dim_date", "dimension", _CALENDAR),
        ("dim_shop_customers", "dimension", CUSTOMER_DIMENSION),
        ("dim_shop_products", "dimension", PRODUCT_DIMENSION),
        ("fact_order_lines", "fact", ORDER_LINE_FACT),
        ("mart_orders_wide", "mart", WIDE_ORDER_LINES),
        ("mart_monthly_category_sales", "mart", MONTHLY_CATEGORY_SALES),
        ("mart_customer_segment_sales", "mart", SEGMENT_SALES),
    )
)

DAILY_SALES = f"""
SELECT order_date::DATE AS order_date, count(*) AS order_count, sum(total_amount) AS total_sales
FROM ({CURRENT_ORDERS}) GROUP BY ALL
"""

PERIOD_SALES = f"""
WITH dated AS (SELECT * FROM ({CURRENT_ORDERS}) WHERE order_date IS NOT NULL)
SELECT 'month' AS grain, strftime(order_date, '%Y-%m') AS period, count(*) AS order_count,
    sum(total_amount) AS total_sales
FROM dated GROUP BY ALL
UNION ALL
SELECT 'quarter', strftime(order_date, '%Y-Q') || quarter(order_date), count(*), sum(total_amount)
FROM dated GROUP BY ALL
"""

SELECTED_ORDERS = f"""
SELECT * EXCLUDE (change_seq, load_no) FROM ({CURRENT_ORDERS})
WHERE year(order_date) = 2024 AND total_amount >= 1000 AND NOT starts_with(customer_id, 'TEST')
"""

ORDER_MILESTONES = f"""
SELECT order_id, {_date_key_sql("ordered")} AS order_date_key, {_date_key_sql("shipped")} AS ship_date_key,
    {_date_key_sql("delivered")} AS delivery_date_key, {_date_key_sql("arrived")} AS arrival_date_key,
    (shipped - ordered)::INT AS days_to_ship, (delivered - ordered)::INT AS days_to_delivery,
    (arrived - ordered)::INT AS days_to_arrival
FROM (
    SELECT order_id, last(order_date::DATE ORDER BY change_seq) AS ordered,
        min(updated_at::DATE) FILTER (status = 'shipped') AS shipped,
        min(updated_at::DATE) FILTER (status = 'delivered') AS delivered,
        min(updated_at::DATE) FILTER (status = 'arrived') AS arrived
    FROM shop_orders GROUP BY order_id
)
"""

DAILY_MEMBER_COUNTS = f"""
WITH days AS (
    SELECT day::DATE AS day
    FROM generate_series(DATE '2023-12-31', DATE '2024-12-31', INTERVAL 1 DAY) days(day)
), states AS (
    SELECT day, arg_max(change_type, change_seq) <> 'D' AS is_member,
        lag(is_member, 1, false) OVER (PARTITION BY customer_id ORDER BY day) AS was_member
    FROM days JOIN shop_customers ON updated_at::DATE <= day GROUP BY day, customer_id
)
SELECT {_date_key_sql("day")} AS snapshot_date_key, count(*) FILTER (is_member) AS member_count,
    count(*) FILTER (is_member AND NOT was_member) AS joined_count,
    count(*) FILTER (was_member AND NOT is_member) AS left_count
FROM days LEFT JOIN states USING (day) WHERE year(day) = 2024 GROUP BY day
"""

HASHED_ORDER_KEYS = f"""
SELECT sha256(key_text) AS order_key, key_text, order_id, order_date, customer_id, total_amount
FROM (
    SELECT *, concat(order_id, '-', strftime(order_date, '%Y-%m-%d %H:%M:%S')) AS key_text
    FROM ({CURRENT_ORDERS})
)
"""

ORDERS_WITH_NAMES = f"""
SELECT order_id, customer_id, order_date, total_amount, full_name AS customer_name
FROM ({CURRENT_ORDERS}) JOIN ({CURRENT_MEMBERS}) USING (customer_id)
"""

FREQUENT_CUSTOMERS = f"""
SELECT customer_id, full_name, count(*) AS order_count, sum(total_amount) AS total_spent,
    total_spent::DOUBLE / nullif(count(total_amount), 0) AS avg_order_value,
    rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS spend_rank
FROM ({CURRENT_ORDERS}) JOIN ({CURRENT_MEMBERS}) USING (customer_id)
GROUP BY customer_id, full_name HAVING order_count > 5
"""

NEW_AND_EXISTING_SALES = f"""
SELECT year_month, if(year_month = first_month, 'new', 'existing') AS customer_type,
    count(DISTINCT customer_id) AS customer_count, count(*) AS order_count,
    sum(total_amount) AS total_sales,
    total_sales::DOUBLE / nullif(count(total_amount), 0) AS avg_order_value
FROM (
    SELECT *, strftime(order_date, '%Y-%m') AS year_month,
        min(year_month) OVER (PARTITION BY customer_id) AS first_month
    FROM ({CURRENT_ORDERS}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
GROUP BY year_month, customer_type
"""

BEST_SELLING_PRODUCTS = f"""
SELECT rank() OVER (ORDER BY sum({LINE_AMOUNT}) DESC) AS sales_rank, product_id,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS quantity,
    sum({LINE_AMOUNT}) AS total_sales
FROM ({ORDER_LINES}) WHERE product_id IS NOT NULL AND {LINE_AMOUNT} IS NOT NULL
GROUP BY product_id QUALIFY sales_rank <= 100
"""

CATEGORY_SUBTREE_SALES = f"""
WITH RECURSIVE categories AS (
    SELECT * FROM master_codes WHERE list_name = 'shop_category' AND code_id IS NOT NULL
), subtrees(root, member) AS (
    SELECT code_id, code_id FROM categories
    UNION SELECT root, code_id FROM subtrees JOIN categories ON parent_id = member
)
SELECT root AS category_id, count(DISTINCT member) AS subtree_size, count(line_no) AS line_count,
    coalesce(sum({LINE_AMOUNT}) FILTER (member = root), 0) AS own_sales,
    coalesce(sum({LINE_AMOUNT}), 0) AS subtree_sales
FROM subtrees LEFT JOIN ({ORDER_LINES}) l ON l.category_id = member GROUP BY root
"""

_COVERAGE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{fact}' AS fact, '{dimension}' AS dimension, count(*) AS fact_rows,
        count(*) - count({column}) AS null_rows,
        count({column}) FILTER (member IS NULL) AS orphan_rows,
        count(DISTINCT {column}) FILTER (member IS NULL) AS orphan_keys,
        orphan_rows = 0 AS conformed
    FROM {fact} LEFT JOIN {dimension}_members ON member = {column}
    """
    for fact, dimension, column in (
        ("order_lines", "customer", "customer_id"),
        ("order_lines", "product", "product_id"),
        ("order_lines", "date", "order_date"),
        ("payments", "customer", "customer_id"),
        ("payments", "date", "payment_date"),
        ("shipment_entries", "product", "product_id"),
    )
)

DIMENSION_COVERAGE = f"""
WITH order_lines AS ({ORDER_LINES}), shipment_entries AS ({SHIPMENT_ENTRIES}),
payments AS (SELECT * FROM ({PAYMENT_ATTEMPTS}) JOIN ({EXPORTED_ORDERS}) USING (order_id)),
customer_members(member) AS (SELECT customer_id FROM ({CURRENT_MEMBERS})),
product_members(member) AS (SELECT DISTINCT product_id FROM shop_products),
date_members(member) AS ({_CALENDAR})
{_COVERAGE_COUNTS}
"""

MEMBERS_WITH_SEVERAL_DEFAULTS = f"""
SELECT customer_id, count(*)::INT AS address_count,
    (count(*) FILTER (address.is_default))::INT AS default_count
FROM (SELECT customer_id, unnest(addresses) AS address FROM ({CURRENT_MEMBERS}))
GROUP BY customer_id HAVING default_count > 1
"""

ORDER_DIFFERENCES = f"""
SELECT order_id,
    CASE WHEN a.order_id IS NULL THEN 'missing' WHEN e.order_id IS NULL THEN 'unexpected'
        ELSE 'changed' END AS difference,
    if(difference = 'changed', concat_ws(',',
        if(e.customer_id IS DISTINCT FROM a.customer_id, 'customer_id', NULL),
        if(e.order_date IS DISTINCT FROM a.order_date::DATE, 'order_date', NULL),
        if(e.status IS DISTINCT FROM a.status, 'status', NULL),
        if(e.total_amount IS DISTINCT FROM a.total_amount, 'total_amount', NULL)
    ), NULL) AS changed_columns
FROM ({EXPORTED_ORDERS}) e FULL JOIN ({CURRENT_ORDERS}) a USING (order_id)
WHERE changed_columns IS DISTINCT FROM ''
"""


def _daily_volume_sql(query: str, sensitivity: float) -> str:
    return f"""
    WITH dated AS (SELECT order_date::DATE AS order_date, 1 AS one FROM ({query})),
    days AS (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
            AS order_date
        FROM dated
    )
    SELECT order_date, order_count,
        if(count(*) OVER baseline = 30, avg(order_count) OVER baseline, NULL) AS baseline_mean,
        if(count(*) OVER baseline = 30, stddev_samp(order_count) OVER baseline, NULL)
            AS baseline_stddev,
        coalesce({sensitivity} * abs(order_count - baseline_mean) > baseline_stddev, false)
            AS is_anomaly
    FROM (
        SELECT order_date, count(one) AS order_count
        FROM days LEFT JOIN dated USING (order_date) GROUP BY ALL
    )
    WINDOW baseline AS (ORDER BY order_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    """


def _daily_update_gaps_sql(query: str, timestamp_col: str) -> str:
    return f"""
    SELECT moment::DATE AS update_date, max(moment) AS last_update, max(gap) AS max_gap_seconds,
        avg(max_gap_seconds) OVER (
            ORDER BY update_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS baseline_seconds,
        coalesce(max_gap_seconds > 3 * baseline_seconds, false) AS is_anomaly
    FROM (
        SELECT moment,
            (epoch_us(moment) - epoch_us(lag(moment) OVER (ORDER BY moment))) // 1000000 AS gap
        FROM (SELECT DISTINCT {timestamp_col}::TIMESTAMP AS moment FROM ({query}) WHERE moment IS NOT NULL)
    )
    GROUP BY update_date
    """


DAILY_ORDER_VOLUME = _daily_volume_sql(CURRENT_ORDERS, 0.3)

DAILY_UPDATE_GAPS = _daily_update_gaps_sql("FROM shop_orders", "updated_at")

FIRST_RUN_MONITOR_FINDINGS = """
SELECT 'mart_daily_sales' AS model, 'schema' AS monitor, NULL::DATE AS check_date,
    0::BIGINT AS observed, NULL::DOUBLE AS baseline, false AS is_anomaly
""" + "".join(
    f"""
    UNION ALL SELECT '{model}', 'volume', * EXCLUDE (baseline_stddev)
    FROM ({_daily_volume_sql(query, sensitivity)})
    UNION ALL SELECT '{model}', 'freshness', * EXCLUDE (last_update)
    FROM ({_daily_update_gaps_sql(query, timestamp_col)})
    """
    for model, query, sensitivity, timestamp_col in (
        ("stg_orders", CURRENT_ORDERS, 0.3, "updated_at"),
        ("mart_daily_sales", DAILY_SALES, 0.2, "order_date"),
    )
)

DELIVERY_FACT = f"""
WITH entries AS ({SHIPMENTS_IN_FIRST_NORMAL_FORM})
SELECT shipment_id, entry_no, order_id, product_id, p.category_name, address_id, prefecture_id,
    city, carrier_key, carrier, {_date_key_sql("order_date")} AS order_date_key,
    {_date_key_sql("created_date")} AS created_date_key, {_date_key_sql("shipped_date")} AS shipped_date_key,
    (shipped_date - order_date)::INT AS days_to_ship
FROM entries
LEFT JOIN (SELECT order_id, address_id, order_date FROM ({EXPORTED_ORDERS})) USING (order_id)
LEFT JOIN ({ADDRESS_ENTITY}) USING (address_id)
LEFT JOIN ({PRODUCT_DIMENSION}) p USING (product_id)
LEFT JOIN (
    SELECT carrier, row_number() OVER (ORDER BY carrier) AS carrier_key
    FROM entries WHERE carrier IS NOT NULL GROUP BY carrier
) USING (carrier)
WHERE entry_no IS NOT NULL
"""

CUSTOMER_FEATURES_AT_NEW_YEAR = f"""
SELECT customer_id, count(*) FILTER (age > 0) AS order_count,
    min(age) FILTER (age > 0) AS days_since_last_order,
    NOT bool_or(age BETWEEN -179 AND 0) AS stayed_away
FROM (SELECT customer_id, DATE '2025-01-01' - order_date::DATE AS age FROM ({CURRENT_ORDERS}))
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING order_count > 0
"""
