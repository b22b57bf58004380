"""DuckDB reference queries that compute each stream's expected output from the raw sources.

The streaming fact table and funnel match their batch equivalents and reuse those queries.
"""

from funnelspark.plans.sales.sql import STAGED_EVENTS
from funnelspark.plans.shop.sql import CURRENT_ORDERS

UPSERTED_ORDERS = f"""
SELECT order_id, change_seq, customer_id, order_date, status, total_amount, updated_at
FROM ({CURRENT_ORDERS})
"""

DAILY_STAGE_COUNTS = f"""
SELECT event_timestamp::DATE::TIMESTAMP AS window_start,
    window_start + INTERVAL 1 DAY AS window_end,
    stage_id, count(*) AS row_count, sum(contract_amount) AS contract_amount
FROM ({STAGED_EVENTS}) WHERE event_timestamp IS NOT NULL GROUP BY window_start, stage_id
"""

COMPLETE_PRODUCT_HISTORY = """
SELECT product_id, change_seq, product_name, price, category_id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY product_id ORDER BY change_seq) AS valid_to
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM shop_products WHERE updated_at IS NOT NULL)
    QUALIFY [product_name, price::VARCHAR, category_id] IS DISTINCT FROM
        lag([product_name, price::VARCHAR, category_id])
        OVER (PARTITION BY product_id ORDER BY change_seq)
)
"""
