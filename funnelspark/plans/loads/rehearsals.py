"""Schema evolution and rollback simulations for validating risky table changes."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.errors import SchemaError
from funnelspark.functions.measures import total
from funnelspark.operators.incremental import apply_changes, merge
from funnelspark.operators.maintenance import back_up, restore
from funnelspark.operators.schema_changes import SchemaPolicy
from funnelspark.plans.models import Model, build_models
from funnelspark.session import materialize
from funnelspark.sources.table import Table, Warehouse

log = logging.getLogger(__name__)


def compare_schema_policies(
    warehouse: Warehouse, target: DataFrame, batch: DataFrame, merge_keys: Sequence[str]
) -> DataFrame:
    """Merge a batch with a changed schema into one stored copy of `target` per schema policy.

    Returns the union of all copies so the policies can be compared. `table_columns` lists each
    copy's resulting columns; columns missing from a copy are null.
    """
    target, batch = materialize(target), materialize(batch)

    def apply_policy(policy: SchemaPolicy) -> DataFrame:
        target_copy = warehouse.table(f"under_{policy}")
        target_copy.replace(target)
        try:
            merge(target_copy, batch, merge_keys, on_schema_change=policy)
        except SchemaError as error:
            log.error("the policy %s refused the batch: %s", policy, error)
        result = target_copy.read()
        columns = ",".join(sorted(result.columns))
        return result.withColumns(
            {"policy": F.lit(policy.value), "table_columns": F.lit(columns)}
        )

    models = [
        Model(p.value, partial(apply_policy, p), materialized="view")
        for p in SchemaPolicy
    ]
    results = build_models(warehouse, models).values()
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    column_names = dict.fromkeys([*target.columns, *batch.columns])
    return combined.select("policy", *column_names, "table_columns")


def simulate_rollback(orders: Table, changes: DataFrame) -> DataFrame:
    """Back up an order table, apply changes and restore it to verify a load can be rolled back.

    Returns the row count, total amount and latest update time for the 'updated', 'restored' and
    'backup' states. The last two match if the rollback succeeds.
    """
    backup = back_up(orders)
    apply_changes(orders, changes, ["order_id"], "change_seq")
    states = {"updated": orders.read(), "backup": backup.read()}
    restore(orders)
    states["restored"] = orders.read()
    summaries = (
        df.agg(
            F.lit(state).alias("state"),
            F.count("*").alias("row_count"),
            total("total_amount").alias("total_amount"),
            F.max("updated_at").alias("last_updated"),
        )
        for state, df in states.items()
    )
    return reduce(DataFrame.unionByName, summaries)
