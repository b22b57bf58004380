"""DuckDB reference queries that compute the load jobs' expected output from the raw sources."""

from funnelspark.plans.exports.sql import ORDER_LINES
from funnelspark.plans.sales.sql import STAGED_EVENTS
from funnelspark.plans.shop.sql import CURRENT_MEMBERS, CURRENT_ORDERS

_PRIOR_RUNS_WINDOW = "ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _source_per_run_sql(feed: str, key: str, condition: str = "true") -> str:
    return f"""
    SELECT * FROM (SELECT DISTINCT load_no AS run FROM {feed}) JOIN {feed} ON load_no <= run
    WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY run, {key} ORDER BY change_seq DESC) = 1
    """


def _after_watermark_sql(source_sql: str, column: str) -> str:
    """Build a query for the rows newer than each run's watermark.

    Each run loads its maximum value, so the watermark is the maximum across earlier runs' inputs.
    """
    return f"""
    WITH offered AS ({source_sql}), marks AS (
        SELECT run, max(max({column})) OVER ({_PRIOR_RUNS_WINDOW}) AS mark FROM offered GROUP BY run
    )
    SELECT offered.* FROM offered JOIN marks USING (run) WHERE mark IS NULL OR {column} > mark
    """


def _scd2_history_sql(
    feed: str, key: str, columns: str, opens: str, visible: str = "true"
) -> str:
    return f"""
    SELECT {key}, (row_number() OVER versions)::INT AS version_no, {columns}, created_at,
        updated_at AS valid_from, lead(updated_at) OVER versions AS valid_to,
        sha256({key} || '-' || version_no) AS scd_id
    FROM (
        SELECT * FROM ({_source_per_run_sql(feed, key, "updated_at IS NOT NULL")}) WHERE {visible}
        WINDOW earlier AS (PARTITION BY {key} {_PRIOR_RUNS_WINDOW})
        QUALIFY count(*) OVER earlier = 0 OR {opens}
    )
    WINDOW versions AS (PARTITION BY {key} ORDER BY run)
    """


def _any_changed_sql(*columns: str) -> str:
    return " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER earlier" for name in columns
    )


_ORDERS_PER_RUN = _source_per_run_sql("shop_orders", "order_id")

MERGED_ORDERS = f"""
SELECT order_id, customer_id, order_date, total_amount, updated_at, run AS merged_in_load
FROM ({_after_watermark_sql(_ORDERS_PER_RUN, "updated_at")})
QUALIFY run = max(run) OVER (PARTITION BY order_id)
"""

REFRESHED_ORDERS = f"""
SELECT order_id, c.customer_id, c.order_date, c.total_amount, c.updated_at,
    CASE WHEN merged_in_load IS NULL THEN 'added'
        WHEN (c.customer_id, c.order_date, c.total_amount, c.updated_at)
            IS DISTINCT FROM (m.customer_id, m.order_date, m.total_amount, m.updated_at)
        THEN 'changed' ELSE 'same' END AS repair
FROM ({CURRENT_ORDERS}) c LEFT JOIN ({MERGED_ORDERS}) m USING (order_id)
"""

APPENDED_ORDERS = f"""
SELECT * EXCLUDE (run)
FROM ({_after_watermark_sql("SELECT *, load_no AS run FROM shop_orders", "updated_at")})
"""

REDELIVERED_ORDERS = """
SELECT * FROM shop_orders QUALIFY load_no = max(load_no) OVER (PARTITION BY order_id)
"""

_DAYS_PER_RUN = f"""
SELECT order_date::DATE AS order_date, customer_id, count(*) AS order_count,
    sum(total_amount) AS total_sales, max(updated_at) AS last_updated, run
FROM ({_ORDERS_PER_RUN}) GROUP BY ALL
"""

DAILY_CUSTOMER_ORDERS = f"""
SELECT * RENAME (run AS merged_in_load) FROM ({_after_watermark_sql(_DAYS_PER_RUN, "order_date")})
QUALIFY run = max(run) OVER (PARTITION BY order_date, customer_id)
"""

_REBUILT_DAYS = f"""
SELECT * EXCLUDE (run) FROM ({_DAYS_PER_RUN}) WHERE run = (SELECT max(load_no) FROM shop_orders)
"""

CHANGES_BY_REFRESH = " UNION ALL ".join(
    f"""(
    WITH earlier AS ({before}), rebuilt AS ({after})
    SELECT '{model}' AS model, strftime(order_date, '%Y-%m') AS year_month,
        count(*) FILTER (part = 'before') AS rows_before,
        count(*) FILTER (part = 'after') AS rows_after,
        count(*) FILTER (part = 'added') AS rows_added,
        count(*) FILTER (part = 'removed') AS rows_removed,
        coalesce(sum({amount}) FILTER (part = 'before'), 0) AS amount_before,
        coalesce(sum({amount}) FILTER (part = 'after'), 0) AS amount_after
    FROM (
        SELECT 'before' AS part, * FROM earlier
        UNION ALL SELECT 'after', * FROM rebuilt
        UNION ALL SELECT 'added', * FROM (FROM rebuilt EXCEPT ALL FROM earlier)
        UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM rebuilt)
    )
    GROUP BY year_month
    )"""
    for model, before, after, amount in (
        (
            "orders_incremental_append",
            APPENDED_ORDERS,
            "FROM shop_orders",
            "total_amount",
        ),
        (
            "orders_delete_insert",
            REDELIVERED_ORDERS,
            "FROM shop_orders",
            "total_amount",
        ),
        (
            "daily_customer_orders_incremental",
            f"SELECT * EXCLUDE (merged_in_load) FROM ({DAILY_CUSTOMER_ORDERS})",
            _REBUILT_DAYS,
            "total_sales",
        ),
    )
)

# Each recursive step upserts the run's orders within the lookback window into the previous result.
ORDERS_IN_MONTHLY_BATCHES = f"""
WITH RECURSIVE offered AS (
    SELECT dense_rank() OVER (ORDER BY run) AS step, order_id,
        date_trunc('month', order_date)::TIMESTAMP AS batch_start, change_seq, customer_id,
        order_date, status, total_amount, updated_at
    FROM ({_ORDERS_PER_RUN}) WHERE order_date IS NOT NULL
), loaded AS (
    SELECT * FROM offered WHERE step = 1
    UNION ALL
    SELECT * FROM (
        SELECT * REPLACE (step + 1 AS step) FROM loaded
        UNION ALL
        SELECT * FROM offered WHERE step = (SELECT max(step) + 1 FROM loaded)
            AND batch_start >= (SELECT max(batch_start) - INTERVAL 1 MONTH FROM loaded)
    )
    WHERE step <= (SELECT max(step) FROM offered)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1
)
SELECT * EXCLUDE (step) FROM loaded WHERE step = (SELECT max(step) FROM offered)
"""

EVENTS_PER_DAY = f"""
SELECT event_timestamp::DATE AS batch_date, count(*) AS row_count,
    count(DISTINCT event_id) AS event_count, sum(expected_amount) AS expected_amount,
    sum(contract_amount) AS contract_amount
FROM ({STAGED_EVENTS}) WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

CUSTOMER_REPLICA = f"""
SELECT customer_id, change_seq, full_name, email, city, created_at, updated_at
FROM ({CURRENT_MEMBERS})
"""

CUSTOMER_HISTORY_BY_CHECK = _scd2_history_sql(
    "shop_customers",
    "customer_id",
    "full_name, email, city",
    opens=_any_changed_sql("email", "city"),
    visible="change_type <> 'D'",
)

CUSTOMER_HISTORY_BY_TIMESTAMP = _scd2_history_sql(
    "shop_customers",
    "customer_id",
    "full_name, email, city",
    opens="updated_at > max(updated_at) OVER earlier",
    visible="change_type <> 'D'",
)

PRODUCT_HISTORY = _scd2_history_sql(
    "shop_products",
    "product_id",
    "product_name, price, category_id",
    opens=_any_changed_sql("product_name", "price", "category_id"),
)

CURRENT_PRODUCT_VERSIONS = f"""
SELECT product_id, product_name, price, category_id FROM ({PRODUCT_HISTORY}) WHERE valid_to IS NULL
"""

PRODUCT_VERSIONS_AT_NEW_YEAR = f"""
SELECT * EXCLUDE (created_at, scd_id) FROM ({PRODUCT_HISTORY})
WHERE valid_from <= DATE '2024-01-01' AND coalesce(valid_to > DATE '2024-01-01', true)
"""

LINES_WITH_LIST_PRICE = f"""
SELECT order_id, line_no, l.product_id, order_date, unit_price, version_no, price AS list_price,
    unit_price - price AS price_gap
FROM ({ORDER_LINES}) l LEFT JOIN ({PRODUCT_HISTORY}) h
    ON h.product_id = l.product_id AND valid_from <= order_date
    AND coalesce(valid_to, 'infinity') > order_date
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY version_no DESC) = 1
"""
