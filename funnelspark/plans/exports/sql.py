"""DuckDB reference queries that compute the export jobs' expected output from the raw sources."""

_ORDER_COLUMNS = """
customer_id customer_name customer_email customer_phone address_id postal_code prefecture_code
prefecture_name city street_address shipment_date carrier tracking_number order_date status
total_amount
""".split()
_LINE_COLUMNS = """
order_detail_id product_id product_name product_sku category_id category_name quantity unit_price
subtotal warehouse_id warehouse_name warehouse_prefecture
""".split()
_ATTEMPT_COLUMNS = (
    "payment_method payment_status payment_amount payment_date transaction_id".split()
)
_SHIPMENT_COLUMNS = (
    "order_id shipment_date carrier tracking_number status created_date".split()
)
_ENTRY_COLUMNS = """
order_detail_id shipment_detail_id inventory_id product_id product_name product_sku category_id
category_name warehouse_id warehouse_name warehouse_prefecture inventory_status received_date
last_updated_date shipped_date
""".split()


def _split_entries_sql(name: str) -> str:
    plural = (
        "quantities"
        if name == "quantity"
        else name + ("es" if name.endswith("s") else "s")
    )
    return f"coalesce(string_split({plural}, ','), [])"


def _decoded(name: str, expr: str) -> str:
    if name.endswith("_date"):
        pattern = r"([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d"
        dtype = "DATE"
    elif name == "quantity":
        pattern, dtype = r"-?\d{1,9}", "INT"
    elif name in ("unit_price", "subtotal", "payment_amount", "total_amount"):
        pattern = r"-?\d{1,13}(\.\d\d?)?"
        dtype = "DECIMAL(15,2)"
    else:
        return f"nullif(nullif({expr}, ''), 'NULL') AS {name}"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {dtype}), NULL) AS {name}"


def _well_formed_rows_sql(table: str, *groups: list[str]) -> str:
    length_checks = (
        f"len({_split_entries_sql(a)}) = len({_split_entries_sql(b)})"
        for a, *rest in groups
        for b in rest
    )
    return f"SELECT DISTINCT * FROM {table} WHERE {' AND '.join(length_checks)}"


def _decode_scalars_sql(query: str, key: str, columns: list[str]) -> str:
    return f"SELECT {key}, {', '.join(_decoded(name, name) for name in columns)} FROM ({query})"


def _explode_lists_sql(
    query: str, key: str, position_col: str, columns: list[str]
) -> str:
    select_list = ", ".join(
        _decoded(name, f"{_split_entries_sql(name)}[place]") for name in columns
    )
    indexed_query = f"SELECT *, generate_subscripts({_split_entries_sql(columns[0])}, 1) AS place FROM ({query})"
    return f"SELECT {key}, place::INT AS {position_col}, {select_list} FROM ({indexed_query})"


def _latest(query: str, key: str, *order_cols: str) -> str:
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in order_cols)
    return f"""
    SELECT * FROM ({query}) WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1
    """


_PACKED_ORDERS = _well_formed_rows_sql("packed_orders", _LINE_COLUMNS, _ATTEMPT_COLUMNS)
_PACKED_SHIPMENTS = _well_formed_rows_sql("packed_shipments", _ENTRY_COLUMNS)
_LINES = _explode_lists_sql(_PACKED_ORDERS, "order_id", "line_no", _LINE_COLUMNS)
_SHIPMENTS = _decode_scalars_sql(_PACKED_SHIPMENTS, "shipment_id", _SHIPMENT_COLUMNS)

EXPORTED_ORDERS = _decode_scalars_sql(_PACKED_ORDERS, "order_id", _ORDER_COLUMNS)
ORDER_LINES = f"SELECT * FROM ({_LINES}) JOIN ({EXPORTED_ORDERS}) USING (order_id)"
PAYMENT_ATTEMPTS = _explode_lists_sql(
    _PACKED_ORDERS, "order_id", "attempt_no", _ATTEMPT_COLUMNS
)
SHIPMENT_ENTRIES = _explode_lists_sql(
    _PACKED_SHIPMENTS, "shipment_id", "entry_no", _ENTRY_COLUMNS
)

ORDERS_IN_FIRST_NORMAL_FORM = f"""
SELECT order_id, line_no, attempt_no, customer_id, customer_name, customer_email, customer_phone,
    address_id, postal_code, prefecture_code, prefecture_name, city, street_address,
    l.* EXCLUDE (order_id, line_no, subtotal), p.* EXCLUDE (order_id, attempt_no),
    shipment_date, carrier, tracking_number, order_date, status, total_amount
FROM ({EXPORTED_ORDERS})
LEFT JOIN ({_LINES}) l USING (order_id)
LEFT JOIN ({PAYMENT_ATTEMPTS}) p USING (order_id)
"""

SHIPMENTS_IN_FIRST_NORMAL_FORM = f"""
SELECT shipment_id, entry_no, order_id, order_detail_id, s.* EXCLUDE (shipment_id, order_id),
    e.* EXCLUDE (shipment_id, entry_no, order_detail_id)
FROM ({_SHIPMENTS}) s LEFT JOIN ({SHIPMENT_ENTRIES}) e USING (shipment_id)
"""

CUSTOMER_ENTITY = f"""
SELECT customer_id, customer_name AS name, customer_email AS email, customer_phone AS phone,
    variant_count
FROM ({_latest(EXPORTED_ORDERS, "customer_id", "order_date", "order_id")})
JOIN (
    SELECT customer_id,
        count(DISTINCT [customer_name, customer_email, customer_phone]) AS variant_count
    FROM ({EXPORTED_ORDERS}) GROUP BY ALL
) USING (customer_id)
"""

PRODUCT_ENTITY = f"""
SELECT product_id, category_id, product_name AS name, product_sku AS sku, unit_price AS price
FROM ({_latest(ORDER_LINES, "product_id", "order_date", "order_id", "line_no")})
"""

_PREFECTURES = f"""
SELECT printf('PREF%03d', row_number() OVER (ORDER BY prefecture_code)) AS prefecture_id,
    prefecture_code, prefecture_name
FROM ({_latest(EXPORTED_ORDERS, "prefecture_code", "order_date", "order_id")})
"""

ADDRESS_ENTITY = f"""
SELECT address_id, customer_id, prefecture_id, postal_code, city, street_address
FROM ({_latest(EXPORTED_ORDERS, "address_id", "order_date", "order_id")})
LEFT JOIN ({_PREFECTURES}) USING (prefecture_code)
"""

WAREHOUSE_ENTITY = f"""
SELECT warehouse_id, first(prefecture_id ORDER BY prefecture_code) AS prefecture_id,
    warehouse_name AS name
FROM (
    SELECT warehouse_id, warehouse_name, warehouse_prefecture
    FROM ({_latest(ORDER_LINES, "warehouse_id", "order_date", "order_id", "line_no")})
)
LEFT JOIN (SELECT DISTINCT prefecture_code, prefecture_name AS seen_as FROM ({EXPORTED_ORDERS}))
    ON seen_as = warehouse_prefecture
LEFT JOIN ({_PREFECTURES}) USING (prefecture_code)
GROUP BY ALL
"""

PAYMENT_ENTITY = f"""
SELECT printf('PAY%03d', row_number() OVER (ORDER BY order_id, attempt_no)) AS payment_id,
    * RENAME (payment_amount AS amount)
FROM ({PAYMENT_ATTEMPTS})
"""

FIRST_SHIPMENT_ENTITY = f"""
SELECT printf('SHIP%03d', row_number() OVER (ORDER BY order_id)) AS shipment_id, order_id,
    shipment_date, carrier, tracking_number
FROM ({EXPORTED_ORDERS}) WHERE shipment_date IS NOT NULL
"""

INVENTORY_ENTITY = f"""
SELECT inventory_id, product_id, warehouse_id, inventory_status AS status, received_date,
    last_updated_date
FROM ({_latest(SHIPMENT_ENTRIES, "inventory_id", "last_updated_date", "shipment_id", "entry_no")})
"""

ORDER_TABLE_ROW_COUNTS = f"""
WITH headers AS ({EXPORTED_ORDERS}), lines AS ({_LINES})
SELECT 'quarantine' AS table_name,
    count(DISTINCT order_id) - (SELECT count(*) FROM headers) AS row_count FROM packed_orders
UNION ALL SELECT 'order_header', count(*) FROM headers
UNION ALL SELECT 'order_detail', count(*) FROM lines
UNION ALL SELECT 'payment', count(*) FROM ({PAYMENT_ATTEMPTS})
UNION ALL SELECT 'shipment', count(shipment_date) FROM headers
UNION ALL SELECT 'customer', count(DISTINCT customer_id) FROM headers
UNION ALL SELECT 'shipping_address', count(DISTINCT address_id) FROM headers
UNION ALL SELECT 'prefecture', count(DISTINCT prefecture_code) FROM headers
UNION ALL SELECT 'product', count(DISTINCT product_id) FROM lines
UNION ALL SELECT 'category', count(DISTINCT category_id) FROM lines
UNION ALL SELECT 'warehouse', count(DISTINCT warehouse_id) FROM lines
"""

SHIPMENT_TABLE_ROW_COUNTS = f"""
WITH headers AS ({_SHIPMENTS}), entries AS ({SHIPMENT_ENTRIES})
SELECT 'quarantine' AS table_name,
    count(DISTINCT shipment_id) - (SELECT count(*) FROM headers) AS row_count FROM packed_shipments
UNION ALL SELECT 'shipment', count(*) FROM headers
UNION ALL SELECT 'shipment_detail', count(*) FROM entries
UNION ALL SELECT 'inventory', count(DISTINCT inventory_id) FROM entries
UNION ALL SELECT 'product', count(DISTINCT product_id) FROM entries
UNION ALL SELECT 'category', count(DISTINCT category_id) FROM entries
UNION ALL SELECT 'warehouse', count(DISTINCT warehouse_id) FROM entries
UNION ALL SELECT 'prefecture', count(DISTINCT warehouse_prefecture) FROM entries
"""

_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
        {determinant} AS determinant_value, count(DISTINCT [{dependent}]) AS value_count,
        count(*) AS row_count
    FROM {table} WHERE {determinant} IS NOT NULL GROUP BY {determinant} HAVING value_count > 1
    """
    for table, determinant, dependents in (
        (
            "headers",
            "customer_id",
            ("customer_name", "customer_email", "customer_phone"),
        ),
        ("headers", "address_id", ("prefecture_code",)),
        ("headers", "prefecture_code", ("prefecture_name",)),
        ("lines", "product_id", ("product_name", "product_sku", "category_id")),
        ("lines", "category_id", ("category_name",)),
    )
    for dependent in dependents
)

VIOLATED_DEPENDENCIES = (
    f"WITH headers AS ({EXPORTED_ORDERS}), lines AS ({_LINES}) {_VIOLATIONS}"
)

_LOSSES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS line_count,
        count(*) FILTER (l.{column} IS DISTINCT FROM {reconstructed_expr}) AS lost_count,
        lost_count = 0 AS lossless
    FROM rejoined
    """
    for column, reconstructed_expr in {
        "customer_name": "c.name",
        "customer_email": "c.email",
        "customer_phone": "c.phone",
        "postal_code": "a.postal_code",
        "city": "a.city",
        "street_address": "a.street_address",
        "product_name": "p.name",
        "product_sku": "p.sku",
        "category_id": "p.category_id",
        "subtotal": "l.quantity * l.unit_price::DECIMAL(38,2)",
        "warehouse_id": "NULL",
    }.items()
)

REJOIN_MISMATCHES = f"""
WITH rejoined AS (
    SELECT l, c, a, p FROM ({ORDER_LINES}) l
    LEFT JOIN ({CUSTOMER_ENTITY}) c ON c.customer_id = l.customer_id
    LEFT JOIN ({ADDRESS_ENTITY}) a ON a.address_id = l.address_id
    LEFT JOIN ({PRODUCT_ENTITY}) p ON p.product_id = l.product_id
)
{_LOSSES}
"""

LINE_AMOUNT = "quantity * unit_price::DECIMAL(38,2)"

ORDER_TOTAL_RECONCILIATION = f"""
SELECT *, CASE WHEN computed_total - stored_total IS NULL THEN 'unknown'
    WHEN computed_total = stored_total THEN 'ok' ELSE 'mismatch' END AS verdict
FROM (
    SELECT order_id, count(line_no)::INT AS line_count,
        if(count({LINE_AMOUNT}) = line_count, coalesce(sum({LINE_AMOUNT}), 0), NULL)
            AS computed_total,
        total_amount AS stored_total,
        (count(*) FILTER (subtotal <> {LINE_AMOUNT}))::INT AS wrong_subtotals
    FROM ({EXPORTED_ORDERS}) LEFT JOIN ({_LINES}) USING (order_id)
    GROUP BY order_id, total_amount
)
"""

DUPLICATE_SHIPMENT_UNITS = f"""
SELECT inventory_id, count(*) AS entry_count, count(DISTINCT shipment_id) AS shipment_count,
    min(shipment_id) AS first_shipment_id, max(shipment_id) AS last_shipment_id
FROM ({SHIPMENT_ENTRIES}) GROUP BY ALL HAVING count(inventory_id) > 1
"""

PAYMENT_ATTEMPTS_PER_ORDER = f"""
SELECT order_id, count(attempt_no)::INT AS attempt_count,
    (count(*) FILTER (payment_status = 'failed'))::INT AS failed_count,
    last(payment_status ORDER BY attempt_no) AS latest_status,
    last(payment_method ORDER BY attempt_no) AS latest_method,
    min(attempt_no) FILTER (payment_status = 'paid') AS first_paid_attempt,
    first(payment_date ORDER BY attempt_no) FILTER (payment_status = 'paid') AS first_paid_date,
    first(payment_amount ORDER BY attempt_no) FILTER (payment_status = 'paid') AS first_paid_amount
FROM ({EXPORTED_ORDERS}) LEFT JOIN ({PAYMENT_ATTEMPTS}) USING (order_id)
GROUP BY order_id
"""

PURCHASE_EVENTS = f"""
SELECT order_id, line_no, customer_id, customer_name, product_id, product_name, order_date,
    address_id, prefecture_name, warehouse_id, quantity, unit_price, payment_method, carrier,
    {LINE_AMOUNT} AS amount
FROM ({ORDER_LINES}) LEFT JOIN (
    SELECT order_id, first(payment_method ORDER BY attempt_no) AS payment_method
    FROM ({PAYMENT_ATTEMPTS}) WHERE payment_status = 'paid' GROUP BY order_id
) USING (order_id)
"""

PAYMENT_BALANCES = f"""
SELECT *, coalesce(['underpaid', 'settled', 'overpaid'][sign(net_paid - amount_due) + 2], 'unknown')
    AS standing
FROM (
    SELECT order_id, status, if(status = 'cancelled', 0, total_amount) AS amount_due,
        if(count(payment_amount) = count(attempt_no), coalesce(sum(payment_amount), 0), NULL)
            AS net_paid
    FROM ({EXPORTED_ORDERS})
    LEFT JOIN (FROM ({PAYMENT_ATTEMPTS}) WHERE payment_status IN ('paid', 'refunded'))
        USING (order_id)
    GROUP BY order_id, status, total_amount
)
"""

INCONSISTENT_SHIPMENT_ENTRIES = f"""
SELECT shipment_id, entry_no, inventory_id, inventory_status, received_date, shipped_date,
    concat_ws(',',
        CASE WHEN shipped_date IS NULL
            THEN if(inventory_status = 'shipped', 'shipped_without_date', NULL)
            ELSE if(inventory_status = 'shipped', NULL, 'dated_but_not_shipped') END,
        if(shipped_date < received_date, 'shipped_before_received', NULL)
    ) AS conflicts
FROM ({SHIPMENT_ENTRIES}) WHERE conflicts <> ''
"""

PAYMENTS_WITH_FEES = f"""
SELECT strftime(payment_date, '%Y-%m') AS year_month, payment_method, count(*) AS payment_count,
    sum(coalesce(payment_amount, 0)) AS paid_amount, sum(coalesce(fee, 0)) AS fee_amount,
    paid_amount + fee_amount AS total_with_fee
FROM ({PAYMENT_ATTEMPTS}) LEFT JOIN (
    SELECT code_id, max(fee) AS fee
    FROM master_codes WHERE list_name = 'payment_method' GROUP BY ALL
) ON code_id = payment_method
WHERE payment_status = 'paid'
GROUP BY year_month, payment_method
"""

SPLIT_SHIPMENT_ORDERS = f"""
SELECT order_id, count(DISTINCT shipment_id) AS shipment_count, count(entry_no) AS entry_count,
    count(DISTINCT carrier) AS carrier_count, count(DISTINCT warehouse_id) AS warehouse_count,
    min(shipment_date) AS first_shipment_date, max(shipment_date) AS last_shipment_date
FROM ({_SHIPMENTS}) LEFT JOIN ({SHIPMENT_ENTRIES}) USING (shipment_id)
WHERE order_id IS NOT NULL GROUP BY order_id HAVING shipment_count > 1
"""

COUNTS_PER_PREFECTURE = f"""
SELECT prefecture_name, count(order_id) AS order_count, count(DISTINCT address_id) AS address_count,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT warehouse_id) AS warehouse_count
FROM (
    ({EXPORTED_ORDERS}) UNION ALL BY NAME
    SELECT warehouse_prefecture AS prefecture_name, warehouse_id FROM ({_LINES})
)
WHERE prefecture_name IS NOT NULL GROUP BY ALL
"""

ORDERED_AND_SHIPPED = f"""
SELECT year_month, product_id, coalesce(lines, 0) AS ordered_lines,
    coalesce(amount, 0) AS ordered_amount, coalesce(entries, 0) AS shipped_entries
FROM (
    SELECT strftime(order_date, '%Y-%m') AS year_month, product_id, count(*) AS lines,
        sum({LINE_AMOUNT}) AS amount
    FROM ({ORDER_LINES}) GROUP BY ALL
) FULL JOIN (
    SELECT strftime(shipped_date, '%Y-%m') AS year_month, product_id, count(*) AS entries
    FROM ({SHIPMENT_ENTRIES}) GROUP BY ALL
) USING (year_month, product_id)
WHERE year_month IS NOT NULL AND product_id IS NOT NULL
"""

DAILY_STOCK_ON_HAND = f"""
SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS snapshot_date_key, product_id, warehouse_id,
    count(*) AS quantity_on_hand
FROM (
    SELECT product_id, warehouse_id, unnest(range(
        greatest(received_date, DATE '2024-01-01'), least(left_date, DATE '2025-01-01'),
        INTERVAL 1 DAY
    )) AS day
    FROM ({INVENTORY_ENTITY}) JOIN (
        SELECT inventory_id, min(shipped_date) AS left_date FROM ({SHIPMENT_ENTRIES}) GROUP BY ALL
    ) USING (inventory_id)
    WHERE received_date IS NOT NULL
)
GROUP BY ALL
"""

PACKED_LINE_ITEMS = """
SELECT l_orderkey AS order_key, count(*) AS line_count,
    string_agg(coalesce(l_linenumber::VARCHAR, 'NULL'), ',' ORDER BY place) AS line_numbers,
    string_agg(coalesce(l_partkey::VARCHAR, 'NULL'), ',' ORDER BY place) AS part_keys,
    string_agg(coalesce(l_suppkey::VARCHAR, 'NULL'), ',' ORDER BY place) AS supplier_keys,
    string_agg(coalesce(l_returnflag, 'NULL'), ',' ORDER BY place) AS return_flags,
    string_agg(coalesce(strftime(l_shipdate, '%Y-%m-%d'), 'NULL'), ',' ORDER BY place) AS ship_dates
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY l_orderkey
        ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_suppkey NULLS FIRST,
            l_returnflag NULLS FIRST, l_shipdate NULLS FIRST
    ) AS place
    FROM lineitem
)
GROUP BY ALL
"""
