"""Sales results rolled up through the management hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.measures import TOTAL_TYPE, coalesce_zero
from funnelspark.operators.hierarchy import roll_up
from funnelspark.operators.joins import lookup
from funnelspark.plans.sales.staging import staged
from funnelspark.session import materialize
from funnelspark.sources.raw import Sources


def sales_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute individual and team contract totals for each sales person.

    One row per person in the master table. A team is the person plus all direct and indirect
    reports, each counted once even if someone has two managers or the hierarchy contains a cycle.
    `levels_below` is the team's depth.
    """
    sources = Sources(spark, source_dir)
    contracts = materialize(
        staged(sources, "opportunity_events")
        .where(F.col("contract_amount") > 0)
        .groupBy("sales_person_id")
        .agg(F.count("*").alias("contracts"), F.sum("contract_amount").alias("amount"))
    )
    teams = roll_up(
        staged(sources, "sales_persons"), "sales_person_id", "manager_id", contracts
    )
    own_amounts = contracts.select("sales_person_id", F.col("amount").alias("own"))
    return lookup(teams, own_amounts, ["sales_person_id"]).select(
        "sales_person_id",
        F.col("members").alias("team_size"),
        F.col("depth").alias("levels_below"),
        coalesce_zero("own").cast(TOTAL_TYPE).alias("own_amount"),
        F.col("contracts").alias("team_contracts"),
        F.col("amount").cast(TOTAL_TYPE).alias("team_amount"),
    )
