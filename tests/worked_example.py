"""One quarter of clean, synthetic sales data, small enough to verify by hand."""

from datetime import datetime

STAGES = {
    1: "lead",
    2: "quote",
    3: "proposal",
    4: "negotiation",
    5: "contract",
    99: "lost",
}

# Each deal is (expected amount, {stage order: month of 2024 in which it entered that stage}).
DEALS = [
    (5_000_000, {1: 1, 2: 1, 3: 2, 4: 2, 5: 3}),
    (3_000_000, {1: 1, 2: 2, 3: 2, 99: 3}),
    (8_000_000, {1: 2, 2: 2, 3: 3}),
    (4_500_000, {1: 2, 2: 2}),
    (2_500_000, {1: 3}),
    (6_000_000, {1: 3}),
    (3_500_000, {1: 3}),
    (4_000_000, {2: 3}),
]
CONTRACT_AMOUNT = 4_800_000


def make_sales_tables() -> dict[str, list]:
    """Return sample rows for the sales sources, keyed by table name."""
    events = [
        (
            f"E{deal_id}-{stage_order}",
            "S1",
            f"C{deal_id}",
            "PROD001",
            "B1",
            datetime(2024, month, 15, 10),
            f"T{stage_order}",
            expected_amount,
            CONTRACT_AMOUNT if STAGES[stage_order] == "contract" else None,
        )
        for deal_id, (expected_amount, month_by_stage) in enumerate(DEALS)
        for stage_order, month in month_by_stage.items()
    ]
    return {
        "opportunity_events": events,
        "stages": [
            (f"T{stage_order}", name, stage_order)
            for stage_order, name in STAGES.items()
        ],
        "crm_customers": [
            {"customer_id": f"C{deal_id}"} for deal_id in range(len(DEALS))
        ],
        "sales_persons": [{"sales_person_id": "S1"}],
        "branches": [{"branch_id": "B1"}],
        "products": [{"product_id": 1, "product_name": "product"}],
    }
