"""DuckDB SQL reference queries that compute each sales job's expected output from raw sources."""

STAGED_EVENTS = """
SELECT trim(event_id, ' ') AS event_id, trim(sales_person_id, ' ') AS sales_person_id,
    trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
    trim(branch_id, ' ') AS branch_id, event_timestamp, trim(stage_id, ' ') AS stage_id,
    coalesce(expected_amount, 0) AS expected_amount, coalesce(contract_amount, 0) AS contract_amount
FROM opportunity_events
"""

STAGED_CUSTOMERS = """
SELECT * REPLACE (lower(email) AS email) FROM (SELECT trim(COLUMNS(*), ' ') FROM crm_customers)
"""

STAGED_SALES_PERSONS = """
SELECT * REPLACE (lower(email) AS email) FROM (SELECT trim(COLUMNS(*), ' ') FROM sales_persons)
"""

_BRANCHES = "SELECT trim(COLUMNS(*), ' ') FROM branches"

_STAGES = """
SELECT trim(stage_id, ' ') AS stage_id, trim(stage_name, ' ') AS stage_name, stage_order FROM stages
"""

_CODES = """
SELECT list_name, trim(code_id, ' ') AS code_id, code_no, trim(code_name, ' ') AS code_name
FROM master_codes
"""

_PRODUCT_NUMBER = """
CASE WHEN regexp_full_match(e.product_id, '(PROD)?[0-9]{1,18}')
    THEN try_cast(replace(e.product_id, 'PROD', '') AS BIGINT) END
"""


def _row_number_sql(*columns: str) -> str:
    return f"row_number() OVER (ORDER BY {', '.join(f'{name} NULLS FIRST' for name in columns)})"


def _rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    num, denom = (
        f"CAST(({expr}) * 100 AS HUGEINT)" for expr in (numerator, denominator)
    )
    scaled_ratio = (
        f"sign({num}) * ((2 * abs({num}) * {10**scale} + {denom}) // (2 * {denom}))"
    )
    return f"CASE WHEN {denominator} > 0 THEN CAST({scaled_ratio} AS DOUBLE) / {10**scale} END"


def _percent_change_sql(measure: str) -> str:
    return _rounded_ratio_sql(
        f"(cur.{measure} - prev.{measure}) * 100", f"prev.{measure}", 1
    )


SALES_PERSON_DIMENSION = f"""
SELECT {_row_number_sql("sales_person_id", "sales_person_name", "phone_number", "email", "manager_id")}
    AS sales_person_key, *
FROM ({STAGED_SALES_PERSONS})
"""

_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "account_name",
    "phone_number",
    "email",
    "representative_name",
    "channel_key",
    "channel_name",
    "manager_name",
)

CUSTOMER_DIMENSION = f"""
SELECT {_row_number_sql(*_CUSTOMER_COLUMNS)} AS customer_key, {", ".join(_CUSTOMER_COLUMNS)}
FROM (
    SELECT c.*, code_name AS channel_name,
        if(channel_id IS NULL, NULL, dense_rank() OVER (ORDER BY channel_id NULLS FIRST))
            AS channel_key
    FROM ({STAGED_CUSTOMERS}) c
    LEFT JOIN ({_CODES}) ON list_name = 'channel' AND code_id = channel_id
)
"""

BRANCH_DIMENSION = f"""
SELECT {_row_number_sql("branch_id", "branch_name", "region_key", "region_name")} AS branch_key, *
FROM (
    SELECT branch_id, branch_name,
        if(region_id IS NULL, NULL, dense_rank() OVER (ORDER BY region_id NULLS FIRST))
            AS region_key,
        code_name AS region_name
    FROM ({_BRANCHES}) LEFT JOIN ({_CODES}) ON list_name = 'region' AND code_id = region_id
)
"""

PRODUCT_DIMENSION = f"""
SELECT {_row_number_sql("product_id", "c.code_name", "s.code_name")} AS product_key, product_id,
    trim(product_name, ' ') AS product_name, category_id AS category_key,
    c.code_name AS category_name, service_id AS service_key, s.code_name AS service_name
FROM products
LEFT JOIN ({_CODES}) c ON c.list_name = 'category' AND c.code_no = category_id
LEFT JOIN ({_CODES}) s ON s.list_name = 'service' AND s.code_no = service_id
"""

STAGE_DIMENSION = f"""
SELECT {_row_number_sql("stage_order", "stage_id", "stage_name")} AS stage_key, * FROM ({_STAGES})
"""

EVENT_FACT = f"""
SELECT event_id, sales_person_key, customer_key, product_key, branch_key, stage_key,
    CAST(strftime(event_timestamp, '%Y%m%d') AS BIGINT) AS date_key,
    event_timestamp, expected_amount, contract_amount
FROM (SELECT * REPLACE ({_PRODUCT_NUMBER} AS product_id) FROM ({STAGED_EVENTS}) e)
LEFT JOIN ({SALES_PERSON_DIMENSION}) USING (sales_person_id)
LEFT JOIN ({CUSTOMER_DIMENSION}) USING (customer_id)
LEFT JOIN ({PRODUCT_DIMENSION}) USING (product_id)
LEFT JOIN ({BRANCH_DIMENSION}) USING (branch_id)
LEFT JOIN ({STAGE_DIMENSION}) USING (stage_id)
"""

WIDE_EVENTS = f"""
SELECT event_id, event_timestamp, sales_person_name, customer_name, account_name, product_name,
    service_name, stage_name, region_name, branch_name, channel_name, expected_amount,
    contract_amount, year(event_timestamp)::INT AS year, month(event_timestamp)::INT AS month
FROM ({EVENT_FACT})
LEFT JOIN ({SALES_PERSON_DIMENSION}) USING (sales_person_key)
LEFT JOIN ({CUSTOMER_DIMENSION}) USING (customer_key)
LEFT JOIN ({PRODUCT_DIMENSION}) USING (product_key)
LEFT JOIN ({BRANCH_DIMENSION}) USING (branch_key)
LEFT JOIN ({STAGE_DIMENSION}) USING (stage_key)
"""

FUNNEL = f"""
SELECT strftime(event_timestamp, '%Y-%m') AS year_month, stage_name, stage_order,
    count(DISTINCT event_id) AS event_count
FROM ({STAGED_EVENTS}) JOIN ({_STAGES}) USING (stage_id)
WHERE event_timestamp >= '2023-01-01'
GROUP BY ALL
"""

_MONTHLY_MEASURES = """
date_trunc('month', event_timestamp) AS first_day, count(DISTINCT event_id) AS deals,
sum(expected_amount) AS expected, sum(contract_amount) AS amount,
count(DISTINCT event_id) FILTER (contract_amount > 0) AS contracts
"""

YEAR_OVER_YEAR = f"""
WITH months AS (SELECT {_MONTHLY_MEASURES} FROM ({EVENT_FACT}) GROUP BY ALL)
SELECT strftime(cur.first_day, '%Y-%m') AS year_month,
    year(cur.first_day)::INT AS cur_year, year(cur.first_day)::INT - 1 AS prev_year,
    cur.deals AS deals_cur, prev.deals AS deals_prev, {_percent_change_sql("deals")} AS deals_yoy,
    cur.expected AS expected_cur, coalesce(prev.expected, 0) AS expected_prev,
    {_percent_change_sql("expected")} AS expected_yoy,
    cur.contracts AS contracts_cur, prev.contracts AS contracts_prev,
    {_percent_change_sql("contracts")} AS contracts_yoy,
    cur.amount AS amount_cur, coalesce(prev.amount, 0) AS amount_prev,
    {_percent_change_sql("amount")} AS amount_yoy,
    {_rounded_ratio_sql("cur.amount", "cur.contracts", 0)} AS per_contract_cur,
    {_rounded_ratio_sql("prev.amount", "prev.contracts", 0)} AS per_contract_prev
FROM months cur LEFT JOIN months prev ON prev.first_day + INTERVAL 1 YEAR = cur.first_day
WHERE cur.first_day >= '2024-01-01'
"""

YEAR_OVER_YEAR_BY_DIMENSION = f"""
WITH months AS (
    SELECT dimension, member, {_MONTHLY_MEASURES}
    FROM (
        SELECT *, unnest(['region', 'branch', 'channel', 'service']) AS dimension,
            unnest([region_name, branch_name, channel_name, service_name]) AS member
        FROM ({WIDE_EVENTS})
    )
    GROUP BY ALL
)
SELECT cur.dimension, cur.member, strftime(cur.first_day, '%Y-%m') AS year_month,
    cur.deals AS deals_cur, prev.deals AS deals_prev,
    cur.contracts AS contracts_cur, prev.contracts AS contracts_prev,
    cur.amount AS amount_cur, coalesce(prev.amount, 0) AS amount_prev,
    {_percent_change_sql("amount")} AS amount_yoy
FROM months cur LEFT JOIN months prev
    ON prev.first_day + INTERVAL 1 YEAR = cur.first_day AND prev.dimension = cur.dimension
    AND prev.member IS NOT DISTINCT FROM cur.member
WHERE cur.first_day >= '2024-01-01'
"""

_CALENDAR_KEYS = """
SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_key
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
"""

_STAR_TABLES = f"""
dim_date AS ({_CALENDAR_KEYS}), dim_sales_person AS ({SALES_PERSON_DIMENSION}),
dim_customer AS ({CUSTOMER_DIMENSION}), dim_branch AS ({BRANCH_DIMENSION}),
dim_product AS ({PRODUCT_DIMENSION}), dim_stage AS ({STAGE_DIMENSION}),
fact_opportunity_events AS ({EVENT_FACT}),
mart_funnel_long AS ({FUNNEL}), mart_yoy_comparison AS ({YEAR_OVER_YEAR})
"""

MODEL_ROW_COUNTS = f"""
WITH {_STAR_TABLES}
SELECT model,
    CASE split_part(model, '_', 1) WHEN 'stg' THEN 'staging' WHEN 'mart' THEN 'mart'
        ELSE 'intermediate' END AS layer,
    if(layer = 'staging', 'view', 'table') AS materialized, row_count
FROM (
    SELECT 'stg_opportunity_events' AS model, count(*) AS row_count FROM opportunity_events
    UNION ALL SELECT 'stg_customers', count(*) FROM crm_customers
    UNION ALL SELECT 'stg_sales_persons', count(*) FROM sales_persons
    UNION ALL SELECT 'stg_branches', count(*) FROM branches
    UNION ALL SELECT 'stg_stages', count(*) FROM stages
    UNION ALL SELECT 'stg_products', count(*) FROM products
    UNION ALL SELECT 'stg_channels', count(*) FROM master_codes WHERE list_name = 'channel'
    UNION ALL SELECT 'stg_regions', count(*) FROM master_codes WHERE list_name = 'region'
    UNION ALL SELECT 'stg_categories', count(*) FROM master_codes WHERE list_name = 'category'
    UNION ALL SELECT 'stg_services', count(*) FROM master_codes WHERE list_name = 'service'
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_sales_person', count(*) FROM dim_sales_person
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_branch', count(*) FROM dim_branch
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_stage', count(*) FROM dim_stage
    UNION ALL SELECT 'fact_opportunity_events', count(*) FROM fact_opportunity_events
    UNION ALL SELECT 'mart_funnel_long', count(*) FROM mart_funnel_long
    UNION ALL SELECT 'mart_yoy_comparison', count(*) FROM mart_yoy_comparison
)
"""


_DIMENSIONS = ("date", "sales_person", "customer", "branch", "product", "stage")

_TESTED_COLUMNS = [
    *((f"dim_{name}", f"{name}_key", "unique not_null") for name in _DIMENSIONS),
    *(
        ("fact_opportunity_events", f"{name}_key", "not_null relationships")
        for name in _DIMENSIONS
    ),
    ("fact_opportunity_events", "event_id", "unique not_null"),
    ("fact_opportunity_events", "event_timestamp", "not_null"),
    ("mart_yoy_comparison", "year_month", "not_null"),
    ("mart_funnel_long", "year_month", "not_null"),
    ("mart_funnel_long", "stage_name", "not_null"),
    ("mart_funnel_long", "stage_order", "not_null"),
]


def _failing_values_sql(model: str, column: str, test: str) -> str:
    failure_conditions = {
        "unique": f"count({column}) > 1",
        "not_null": f"{column} IS NULL",
        "relationships": f"""
            {column} IS NOT NULL
            AND {column} NOT IN (SELECT {column} FROM dim_{column.removesuffix("_key")})
        """,
    }
    return f"""
    SELECT {column}::VARCHAR AS value, count(*) AS row_count
    FROM {model} GROUP BY {column} HAVING {failure_conditions[test]}
    """


def _union_test_results_sql(select_list: str) -> str:
    union_sql = " UNION ALL ".join(f"""
        SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test, {select_list}
        FROM ({_failing_values_sql(model, column, test)})
        """ for model, column, tests in _TESTED_COLUMNS for test in tests.split())
    return f"WITH {_STAR_TABLES} {union_sql}"


FAILING_VALUES = _union_test_results_sql("value, row_count")

DATA_TEST_FAILURES = _union_test_results_sql("""
    if(test = 'unique', count(*), coalesce(sum(row_count), 0))::BIGINT AS failures,
    count(*) = 0 AS passed
    """)

MONTHLY_RECONCILIATION = f"""
WITH source AS (
    SELECT strftime(event_timestamp, '%Y-%m') AS year_month, count(*) AS source_rows,
        sum(coalesce(contract_amount, 0)) AS source_amount
    FROM opportunity_events GROUP BY ALL
), fact AS (
    SELECT strftime(event_timestamp, '%Y-%m') AS year_month, count(*) AS fact_rows,
        sum(contract_amount) AS fact_amount
    FROM ({EVENT_FACT}) GROUP BY ALL
), funnel AS (
    SELECT year_month, sum(event_count)::BIGINT AS funnel_events FROM ({FUNNEL}) GROUP BY ALL
)
SELECT source.year_month, source_rows, fact_rows, source_amount, fact_amount, funnel_events,
    source_rows = fact_rows AND source_amount = fact_amount AS matches
FROM source
JOIN fact ON fact.year_month IS NOT DISTINCT FROM source.year_month
LEFT JOIN funnel ON funnel.year_month = source.year_month
"""

_TRIMMED_EVENTS = """
SELECT trim(COLUMNS('_id$'), ' '), event_timestamp, expected_amount, contract_amount
FROM opportunity_events
"""

DUPLICATE_BUSINESS_IDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS business_id, count(*) AS row_count,
        count(DISTINCT whole_row) AS variant_count
    FROM ({query}) whole_row GROUP BY {key} HAVING count({key}) > 1
    """
    for table, key, query in (
        ("opportunity_events", "event_id", _TRIMMED_EVENTS),
        (
            "crm_customers",
            "customer_id",
            "SELECT trim(COLUMNS(*), ' ') FROM crm_customers",
        ),
        (
            "sales_persons",
            "sales_person_id",
            "SELECT trim(COLUMNS(*), ' ') FROM sales_persons",
        ),
        ("branches", "branch_id", _BRANCHES),
        ("stages", "stage_id", _STAGES),
    )
)

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, count(cells.column_name) AS row_count,
        row_count - count(text) AS null_count,
        count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
        count(*) FILTER (trim(text, ' ') NOT IN ('', text)) AS padded_count
    FROM (DESCRIBE {table}) LEFT JOIN (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    ) cells USING (column_name)
    GROUP BY column_name
    """ for table in ("opportunity_events", "crm_customers", "sales_persons"))

QUARANTINED_EVENTS = f"""
SELECT * EXCLUDE (expected_amount, contract_amount),
    concat_ws(',',
        if(event_id IS NOT NULL, NULL, 'event_id'),
        if(sales_person_id IN (SELECT trim(sales_person_id, ' ') FROM sales_persons),
            NULL, 'sales_person_id'),
        if(customer_id IN (SELECT trim(customer_id, ' ') FROM crm_customers), NULL, 'customer_id'),
        if({_PRODUCT_NUMBER} IN (SELECT product_id FROM products), NULL, 'product_id'),
        if(branch_id IN (SELECT trim(branch_id, ' ') FROM branches), NULL, 'branch_id'),
        if(year(event_timestamp) BETWEEN 2020 AND 2030, NULL, 'event_timestamp'),
        if(stage_id IN (SELECT trim(stage_id, ' ') FROM stages), NULL, 'stage_id')
    ) AS failed_columns
FROM ({STAGED_EVENTS}) e
WHERE failed_columns <> ''
"""

_DEAL_KEY = "customer_id, product_id, sales_person_id"

_DEAL_EVENTS = f"""
SELECT * FROM ({STAGED_EVENTS})
WHERE customer_id || product_id || sales_person_id IS NOT NULL AND event_timestamp IS NOT NULL
"""

_IS_LOST = f"stage_id IN (SELECT stage_id FROM ({_STAGES}) WHERE stage_order = 99)"

DEAL_MILESTONES = f"""
SELECT *, (proposal_date - start_date)::INT AS days_to_proposal,
    (contract_date - start_date)::INT AS days_to_contract,
    CASE WHEN contract_date IS NOT NULL THEN 'won' WHEN lost_date IS NOT NULL THEN 'lost'
        ELSE 'open' END AS outcome
FROM (
    SELECT {_DEAL_KEY}, min(day) AS start_date,
        min(day) FILTER (stage_id IN (SELECT stage_id FROM ({_STAGES}) WHERE stage_order = 3))
            AS proposal_date,
        min(day) FILTER (contract_amount > 0) AS contract_date,
        min(day) FILTER ({_IS_LOST}) AS lost_date
    FROM (SELECT *, event_timestamp::DATE AS day FROM ({_DEAL_EVENTS}))
    GROUP BY {_DEAL_KEY}
)
"""

COHORT_CONVERSION = f"""
WITH steps AS (SELECT * FROM ({_STAGES}) WHERE stage_order <> 99),
deals AS (
    SELECT strftime(min(event_timestamp), '%Y-%m') AS cohort_month, max(stage_order) AS furthest
    FROM ({_DEAL_EVENTS}) LEFT JOIN steps USING (stage_id) GROUP BY {_DEAL_KEY}
)
SELECT cohort_month, stage_order, count(*) AS cohort_size,
    count(*) FILTER (furthest >= stage_order) AS reached_count,
    reached_count / cohort_size AS conversion_rate
FROM (SELECT *, unnest((SELECT list(DISTINCT stage_order) FROM steps)) AS stage_order FROM deals)
GROUP BY cohort_month, stage_order
"""

STAGE_TRANSITIONS = f"""
SELECT from_stage_id, to_stage_id, count(*) AS transition_count, avg(took) AS avg_seconds,
    max(took) AS max_seconds
FROM (
    SELECT lag(stage_id) OVER deal AS from_stage_id, stage_id AS to_stage_id,
        (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER deal)) // 1000000 AS took
    FROM (SELECT DISTINCT {_DEAL_KEY}, event_timestamp, stage_id FROM ({_DEAL_EVENTS}))
    WHERE stage_id IS NOT NULL
    WINDOW deal AS (PARTITION BY {_DEAL_KEY} ORDER BY event_timestamp, stage_id)
)
WHERE from_stage_id IS NOT NULL
GROUP BY ALL
"""

OPEN_DEALS_PER_MONTH = f"""
SELECT strftime(first_day, '%Y-%m') AS year_month, stage_id, count(*) AS open_deals,
    sum(expected_amount) AS expected_amount
FROM (
    SELECT * FROM (
        SELECT *, contract_amount > 0 OR coalesce({_IS_LOST}, false) AS closes,
            make_date(2024, unnest(range(1, 13)), 1) AS first_day
        FROM ({_DEAL_EVENTS})
    )
    WHERE event_timestamp < first_day + INTERVAL 1 MONTH
    QUALIFY NOT bool_or(closes) OVER (PARTITION BY first_day, {_DEAL_KEY})
        AND row_number() OVER (
            PARTITION BY first_day, {_DEAL_KEY}
            ORDER BY event_timestamp DESC, stage_id DESC NULLS LAST, expected_amount DESC
        ) = 1
)
GROUP BY ALL
"""

TEAM_RESULTS = f"""
WITH RECURSIVE people AS (SELECT * FROM ({STAGED_SALES_PERSONS}) WHERE sales_person_id IS NOT NULL),
chains(head, member, path) AS (
    SELECT sales_person_id, sales_person_id, [sales_person_id] FROM people
    UNION
    SELECT head, sales_person_id, list_append(path, sales_person_id)
    FROM chains JOIN people ON manager_id = member AND NOT list_contains(path, sales_person_id)
),
teams AS (SELECT head, member, min(len(path)) - 1 AS links FROM chains GROUP BY ALL)
SELECT head AS sales_person_id, count(DISTINCT member) AS team_size,
    max(links)::INT AS levels_below,
    coalesce(sum(contract_amount) FILTER (member = head), 0) AS own_amount,
    count(contract_amount) AS team_contracts, coalesce(sum(contract_amount), 0) AS team_amount
FROM teams LEFT JOIN ({STAGED_EVENTS}) e ON e.sales_person_id = member AND contract_amount > 0
GROUP BY head
"""

MASKED_CUSTOMERS = """
SELECT customer_id, customer_name,
    regexp_replace(left(phone_number, -4), '[0-9]', '*', 'g') || right(phone_number, 4)
        AS phone_number,
    '***' || regexp_extract(email, '@[^@]*$') AS email,
    left(representative_name, 1) || '***' AS representative_name, channel_id
FROM (SELECT trim(COLUMNS(*), ' ') FROM crm_customers)
"""

VISIBLE_EVENTS = f"""
WITH people AS ({STAGED_SALES_PERSONS})
SELECT viewer_id, event_id, sales_person_id, customer_id, event_timestamp, contract_amount
FROM (
    SELECT DISTINCT unnest([sales_person_id, manager_id]) AS viewer_id, sales_person_id FROM people
)
JOIN ({_TRIMMED_EVENTS}) USING (sales_person_id)
WHERE viewer_id IN (SELECT sales_person_id FROM people)
"""

EXACT_CUSTOMER_REACH = f"""
SELECT strftime(event_timestamp, '%Y-%m') AS year_month, branch_id, count(*) AS row_count,
    count(DISTINCT customer_id) AS customers
FROM ({STAGED_EVENTS})
WHERE event_timestamp IS NOT NULL AND branch_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY CUBE (year_month, branch_id)
"""

CONTRACT_SIZES = """
SELECT strftime(event_timestamp, '%Y-%m') AS year_month,
    list(contract_amount ORDER BY contract_amount) AS amounts
FROM opportunity_events WHERE contract_amount > 0 AND event_timestamp IS NOT NULL GROUP BY ALL
"""
