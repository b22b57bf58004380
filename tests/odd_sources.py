"""Small synthetic source tables in which nearly every row is an edge case.

Values are drawn from small pools, so nulls, ties, duplicate IDs, cycles and boundary values occur in
every combination. Only the constraints that the sources guarantee are enforced: a sequence number
or export ID repeats only in exact duplicate rows, and product IDs are unique.
"""

import random
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from funnelspark.plans.exports.layouts import ORDER_LAYOUT, SHIPMENT_LAYOUT
from funnelspark.sources.schemas import SOURCE_SCHEMAS

TEXTS = [
    None,
    "",
    "  ",
    "a",
    " a ",
    "A",
    "b\t",
    "　é",
    "ｚ",
    "😀x",
    'q"\\',
    "two\nlines",
]
EMAILS = [None, "", " É@X.example ", "a@b@c.example", "@", "no-at"]
PHONES = [None, "", "123", " 000-12-3456 ", "０00😀1234"]
AMOUNTS = [
    None,
    *map(
        Decimal, ["0", "-5.50", "0.01", "999.99", "1000", "10000", "9999999999999.99"]
    ),
]
TIMES = [
    None,
    *map(
        datetime.fromisoformat,
        [
            "2019-12-31 23:59:59",
            "2022-12-31 23:59:59.999999",
            "2023-01-01 00:00:00",
            "2023-03-12 02:30:00",
            "2023-12-31 23:59:59.5",
            "2024-01-01 00:00:00",
            "2024-01-01 00:00:00.75",
            "2024-01-03 12:00:00",
            "2024-02-29 23:59:59",
            "2024-03-10 02:30:00",
            "2024-06-01 00:00:00",
            "2024-06-30 23:59:59.9",
            "2024-12-31 23:59:59",
            "2025-01-01 00:00:00",
            "2025-03-05 10:00:00",
            "2025-04-02 00:00:00",
            "2031-01-01 00:00:00",
        ],
    ),
]
PRODUCTS = [
    None,
    "",
    "1",
    "PROD001",
    " PROD2 ",
    "PROD3",
    "PROD3\n",
    "prod1",
    "9" * 19,
    "PROD9",
]

PACKED_TEXTS = ["", "NULL", "null", "a", " a", "b", "ｚ", "😀"]
PACKED_DATES = [
    *(
        "2023-12-30",
        "2024-01-01",
        "2024-02-29",
        "2024-03-10",
        "2024-12-31",
        "2025-01-01",
    )
    * 2,
    *("", "NULL", "2023-02-29", "0000-01-01", "0001-01-01", "9999-12-31"),
    *("2024-1-5", "2024-01-05\n"),
]
QUANTITIES = [
    "1",
    "1",
    "2",
    "2",
    "-1",
    "007",
    "999999999",
    "1000000000",
    "+1",
    "２",
    "1\n",
    "",
]
PACKED_AMOUNTS = [
    "10",
    "10",
    "20.0",
    "0",
    "-0.05",
    "9999999999999.99",
    "1.234",
    "1e3",
    ".5",
    " 1",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate edge-case rows for every source, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(
        prefix: str, count: int, include_dirty: bool = True
    ) -> list[str | None]:
        clean_ids = [f"{prefix}{n}" for n in range(count)]
        dirty_ids = (
            [f" {prefix}0 ", f"{prefix}1\t", f"{prefix.lower()}1"]
            if include_dirty
            else []
        )
        return [None, "", *clean_ids, *clean_ids, *dirty_ids]

    def make_rows(
        count: int, *columns: Sequence | Callable[[int], object]
    ) -> list[tuple]:
        rows = [
            tuple(
                column(row_index) if callable(column) else choice(column)
                for column in columns
            )
            for row_index in range(count)
        ]
        rows += rng.sample(rows, count // 8)
        rng.shuffle(rows)
        return rows

    def make_cdc_rows(
        count: int, *columns: Sequence | Callable[[int], object]
    ) -> list[tuple]:
        return make_rows(
            count, lambda row_index: row_index - 5, [1, 2, 5], *columns, TIMES
        )

    def make_addresses(_row_index: int) -> list | None:
        addresses = [
            None,
            *({"is_default": flag} for flag in (True, True, False, None)),
        ]
        return choice([None, rng.choices(addresses, k=rng.randrange(6))] + [addresses])

    def make_export_rows(table_name: str, layout, keys: Sequence[str]) -> list[dict]:
        def sample_value(column: str) -> str:
            if column.endswith("_date"):
                return choice(PACKED_DATES)
            if column in layout.types:
                return choice(QUANTITIES if column == "quantity" else PACKED_AMOUNTS)
            return choice(value_pools.get(column, PACKED_TEXTS)) or "NULL"

        rows = []
        columns = SOURCE_SCHEMAS[table_name].names
        for key in keys:
            row = {
                column: choice([None, *[sample_value(column)] * 9])
                for column in columns
            }
            for group in layout.groups:
                size = choice([0, 1, 1, 2, 4])
                for field, column in group.lists.items():
                    length = size + (rng.random() < 0.008)
                    row[column] = (
                        ",".join(sample_value(field) for _ in range(length))
                        if length
                        else None
                    )
            rows.append({**row, layout.key: key})
        return rows + rng.sample(rows, len(rows) // 8)

    sales_person_ids = make_ids("S", 6)
    customer_ids = make_ids("C", 4)
    branch_ids = make_ids("B", 4)
    stage_ids = make_ids("T", 7)
    shop_customer_ids = [*(f"M{n}" for n in range(9)), "", "TEST1", "test2"]
    shop_product_ids = [f"G{n}" for n in range(8)]
    order_ids = [*(f"O{n}" for n in range(130)), "", "NULL"]
    shop_category_ids = make_ids("K", 6, include_dirty=False)
    payment_methods = make_ids("pay", 3, include_dirty=False)
    value_pools = {
        "customer_id": [*shop_customer_ids, "stranger"],
        "product_id": [*shop_product_ids, "unlisted", None],
        "category_id": shop_category_ids,
        "payment_method": payment_methods,
        "payment_status": ["paid", "paid", "failed", "refunded", "Paid", None],
        "order_id": [*order_ids[:25], None],
        "inventory_id": make_ids("U", 70, include_dirty=False),
    }
    codes = [None, 1, 2, 3, 4]
    nulls = [None]
    channel_ids = make_ids("N", 3)
    order_customer_ids = [*shop_customer_ids, None, "stranger"]
    flags = [None, "", "A", "a,b", "😀"]
    statuses = [None, "a", "shipped", "Shipped", "delivered", "arrived"]
    return {
        "opportunity_events": [
            *make_rows(
                250,
                make_ids("E", 120),
                sales_person_ids,
                customer_ids,
                PRODUCTS,
                branch_ids,
                TIMES,
                stage_ids,
                AMOUNTS,
                [*AMOUNTS, *nulls * 8],
            ),
            *make_rows(
                150,
                make_ids("E", 120),
                ["S1", "S2"],
                ["C1", " C1", "C2", "C3"],
                ["1", "PROD2", "PROD3"],
                branch_ids,
                TIMES,
                stage_ids,
                AMOUNTS,
                [Decimal(70), *nulls * 20],
            ),
        ],
        "crm_customers": make_rows(
            9, customer_ids, TEXTS, TEXTS, PHONES, EMAILS, TEXTS, channel_ids, TEXTS
        ),
        "sales_persons": make_rows(
            12, sales_person_ids, TEXTS, PHONES, EMAILS, sales_person_ids
        ),
        "branches": make_rows(8, branch_ids, TEXTS, make_ids("R", 3)),
        "stages": make_rows(12, stage_ids, TEXTS[:5], [None, 1, 2, 3, 3, 7, 99, 100]),
        "products": make_rows(5, lambda row_index: row_index, TEXTS[1:], codes, codes),
        "master_codes": [
            *make_rows(5, ["channel"], channel_ids, nulls, TEXTS, nulls, nulls),
            *make_rows(5, ["region"], make_ids("R", 3), nulls, TEXTS, nulls, nulls),
            *make_rows(10, ["category", "service"], nulls, codes, TEXTS, nulls, nulls),
            *make_rows(
                12,
                ["shop_category"],
                shop_category_ids,
                nulls,
                TEXTS,
                shop_category_ids,
                nulls,
            ),
            *make_rows(
                6, ["payment_method"], payment_methods, nulls, TEXTS, nulls, AMOUNTS
            ),
        ],
        "shop_orders": make_cdc_rows(
            330, order_ids[5:], order_customer_ids, TIMES, statuses, AMOUNTS
        ),
        "shop_customers": make_cdc_rows(
            70,
            "IUUUXD",
            shop_customer_ids,
            TEXTS,
            EMAILS[:3],
            TEXTS[:1] + ["a"],
            make_addresses,
            TIMES,
        ),
        "shop_products": make_cdc_rows(
            70, shop_product_ids, ["a", None], AMOUNTS[:2], shop_category_ids[:4], TIMES
        ),
        "packed_orders": make_export_rows(
            "packed_orders", ORDER_LAYOUT, order_ids[:80] + order_ids[-2:]
        ),
        "packed_shipments": make_export_rows(
            "packed_shipments",
            SHIPMENT_LAYOUT,
            [*(f"H{n}" for n in range(60)), "", "NULL"],
        ),
        "lineitem": make_rows(60, range(-1, 9), codes, codes, codes, flags, TIMES),
    }
