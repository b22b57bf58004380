"""Schema definitions for the raw sources."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
MONEY = DecimalType(15, 2)
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _build_string_schema(column_names: str) -> StructType:
    return build_schema(**dict.fromkeys(column_names.split(), TEXT))


SOURCE_SCHEMAS = {
    "opportunity_events": build_schema(
        event_id=TEXT,
        sales_person_id=TEXT,
        customer_id=TEXT,
        product_id=TEXT,
        branch_id=TEXT,
        event_timestamp=TIME,
        stage_id=TEXT,
        expected_amount=MONEY,
        contract_amount=MONEY,
    ),
    "crm_customers": _build_string_schema("""
        customer_id customer_name account_name phone_number email representative_name
        channel_id manager_name
        """),
    "sales_persons": _build_string_schema(
        "sales_person_id sales_person_name phone_number email manager_id"
    ),
    "branches": _build_string_schema("branch_id branch_name region_id"),
    "stages": build_schema(stage_id=TEXT, stage_name=TEXT, stage_order=INT),
    "products": build_schema(
        product_id=BIGINT, product_name=TEXT, category_id=BIGINT, service_id=BIGINT
    ),
    "master_codes": build_schema(
        list_name=TEXT,
        code_id=TEXT,
        code_no=BIGINT,
        code_name=TEXT,
        parent_id=TEXT,
        fee=MONEY,
    ),
    "shop_orders": build_schema(
        change_seq=BIGINT,
        load_no=INT,
        order_id=TEXT,
        customer_id=TEXT,
        order_date=TIME,
        status=TEXT,
        total_amount=MONEY,
        updated_at=TIME,
    ),
    "shop_customers": build_schema(
        change_seq=BIGINT,
        load_no=INT,
        change_type=TEXT,
        customer_id=TEXT,
        full_name=TEXT,
        email=TEXT,
        city=TEXT,
        addresses=ArrayType(
            build_schema(address_id=TEXT, prefecture_code=TEXT, is_default=BOOLEAN)
        ),
        created_at=TIME,
        updated_at=TIME,
    ),
    "shop_products": build_schema(
        change_seq=BIGINT,
        load_no=INT,
        product_id=TEXT,
        product_name=TEXT,
        price=MONEY,
        category_id=TEXT,
        created_at=TIME,
        updated_at=TIME,
    ),
    "packed_orders": _build_string_schema("""
        order_id customer_id customer_name customer_email customer_phone
        address_id postal_code prefecture_code prefecture_name city street_address
        order_detail_ids product_ids product_names product_skus category_ids category_names
        quantities unit_prices subtotals warehouse_ids warehouse_names warehouse_prefectures
        payment_methods payment_statuses payment_amounts payment_dates transaction_ids
        shipment_date carrier tracking_number order_date status total_amount
        """),
    "packed_shipments": _build_string_schema("""
        shipment_id order_id order_detail_ids shipment_date carrier tracking_number status
        created_date shipment_detail_ids inventory_ids product_ids product_names product_skus
        category_ids category_names warehouse_ids warehouse_names warehouse_prefectures
        inventory_statuses received_dates last_updated_dates shipped_dates
        """),
    "lineitem": build_schema(
        l_orderkey=BIGINT,
        l_partkey=BIGINT,
        l_suppkey=BIGINT,
        l_linenumber=INT,
        l_returnflag=TEXT,
        l_shipdate=TIME,
    ),
}
