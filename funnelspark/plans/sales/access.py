"""Restricted views of the sales data: column masking and row-level security."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.masking import mask_email, mask_name, mask_phone
from funnelspark.operators.cleaning import trim_text
from funnelspark.operators.filters import apply_optional_filter
from funnelspark.operators.joins import lookup
from funnelspark.plans.sales.staging import create_view, staged
from funnelspark.sources.raw import Sources

CUSTOMER_MASKS = {
    "phone_number": mask_phone,
    "email": mask_email,
    "representative_name": mask_name,
}


def customers_masked_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the `customers_masked` view over the customer master data, with PII columns masked.

    Intended for users who may identify customers but not see their contact details. Phone numbers
    keep their last four characters, email addresses their domain and the representative's name its
    first character. The source is unchanged, and the view also picks up files added later.
    """
    columns = ["customer_id", "customer_name", *CUSTOMER_MASKS, "channel_id"]
    expressions = {column: f"trim({column})" for column in columns}
    expressions |= {
        column: mask(expressions[column]) for column, mask in CUSTOMER_MASKS.items()
    }
    select_list = ", ".join(
        f"{expr} AS {column}" for column, expr in expressions.items()
    )
    sources = Sources(spark, source_dir)
    query = f"SELECT {select_list} FROM ({sources.as_sql('crm_customers')})"
    return create_view(sources, "customers_masked", query)


def build_access_grants(sales_persons: DataFrame) -> DataFrame:
    """Return grants giving each salesperson access to their own and direct reports' events."""
    people = sales_persons.dropna(subset="sales_person_id")
    self_grants = people.select(
        F.col("sales_person_id").alias("viewer_id"), "sales_person_id"
    )
    manager_grants = people.select(
        F.col("manager_id").alias("viewer_id"), "sales_person_id"
    )
    viewers = self_grants.select("viewer_id").distinct()
    return self_grants.unionByName(
        lookup(manager_grants, viewers, ["viewer_id"], "semi")
    ).distinct()


def events_row_level_access(
    spark: SparkSession, source_dir: str, *, viewer_id: str | None = None
) -> DataFrame:
    """List the events each salesperson can access, optionally filtered to one viewer.

    Viewers see their own and their direct reports' events, but not those of indirect reports.
    Returns one row per viewer and visible event. Anyone missing from the salesperson master data
    has no access, and their events are hidden from all viewers.
    """
    sources = Sources(spark, source_dir)
    grants = build_access_grants(staged(sources, "sales_persons"))
    grants = apply_optional_filter(grants, "viewer_id", viewer_id)
    events = trim_text(sources.read("opportunity_events"))
    return lookup(events, grants, ["sales_person_id"], "inner").select(
        "viewer_id",
        "event_id",
        "sales_person_id",
        "customer_id",
        "event_timestamp",
        "contract_amount",
    )
