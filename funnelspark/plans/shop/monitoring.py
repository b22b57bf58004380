"""Scheduled volume, freshness and schema drift monitors for the shop."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import wall_clock
from funnelspark.operators.incremental import append
from funnelspark.operators.monitors import (
    detect_freshness_anomalies,
    detect_volume_anomalies,
)
from funnelspark.plans.models import build_models, utc_now, select_with_upstream
from funnelspark.plans.shop.daily_run import daily_models
from funnelspark.sources.raw import Sources, create_literal_df
from funnelspark.sources.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, build_schema
from funnelspark.sources.table import Table, Warehouse

FINDING_SCHEMA = build_schema(
    check_date=DATE, observed=BIGINT, baseline=DOUBLE, is_anomaly=BOOLEAN
)


@dataclass(frozen=True)
class Monitor:
    """Configuration for a monitor on one model. `kind` is 'volume', 'freshness' or 'schema'.

    Volume monitors pass `sensitivity` to `detect_volume_anomalies`. Freshness monitors flag gaps
    longer than the baseline divided by `sensitivity`. Schema monitors need no further settings.
    """

    model: str
    kind: str
    time_column: str = "order_date"
    sensitivity: float = 1 / 3
    baseline_days: int = 7


SHOP_MONITORS = (
    Monitor("stg_orders", "volume", sensitivity=0.3, baseline_days=30),
    Monitor("stg_orders", "freshness", time_column="updated_at"),
    Monitor("mart_daily_sales", "volume", sensitivity=0.2, baseline_days=30),
    Monitor("mart_daily_sales", "freshness"),
    Monitor("mart_daily_sales", "schema"),
)


def shop_monitoring_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    monitors: Sequence[Monitor | str] = SHOP_MONITORS,
) -> DataFrame:
    """Build the monitored daily order models, run their monitors and return the findings.

    Returns one row per model, monitor and day, with the `observed` value (row count or longest gap
    in seconds) and its `baseline`. A schema monitor returns a single row counting the columns that
    were added, removed or changed type since the previous run. Anomalies do not fail the job. Each
    run's findings are appended to `monitor_results`.

    On the command line, pass each monitor as a JSON object with `model`, `kind` and, optionally,
    `time_column`, `sensitivity` and `baseline_days`.
    """
    monitors = [
        Monitor(**json.loads(spec)) if isinstance(spec, str) else spec
        for spec in monitors
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    models = daily_models(Sources(spark, source_dir))
    model_dfs = build_models(
        warehouse,
        select_with_upstream(models, *(monitor.model for monitor in monitors)),
    )
    return run_monitors(warehouse.table("monitor_results"), model_dfs, monitors)


def run_monitors(
    history_table: Table, models: Mapping[str, DataFrame], monitors: Sequence[Monitor]
) -> DataFrame:
    """Run the monitors, append their findings to `history_table` and return this run's findings.

    Models with a schema monitor have their schemas saved in the table's progress metadata.
    """
    previous_schemas = history_table.progress().get("schemas", {})
    findings = (
        _evaluate_monitor(
            monitor, models[monitor.model], previous_schemas.get(monitor.model)
        ).select(
            F.lit(monitor.model).alias("model"),
            F.lit(monitor.kind).alias("monitor"),
            "*",
        )
        for monitor in monitors
    )
    run_id = uuid.uuid4().hex
    audit_columns = {"run_id": F.lit(run_id), "checked_at": wall_clock(utc_now())}
    schema_monitored_models = (
        monitor.model for monitor in monitors if monitor.kind == "schema"
    )
    current_schemas = {
        name: dict(models[name].dtypes) for name in schema_monitored_models
    }
    append(
        history_table,
        reduce(DataFrame.union, findings).withColumns(audit_columns),
        schemas=previous_schemas | current_schemas,
    )
    return history_table.read().where(F.col("run_id") == run_id).drop(*audit_columns)


def _evaluate_monitor(
    monitor: Monitor, rows: DataFrame, previous_schema: Mapping[str, str] | None
) -> DataFrame:
    if monitor.kind == "schema":
        current_schema = dict(rows.dtypes)
        changed_count = len(
            {
                name
                for name, _ in current_schema.items()
                ^ (previous_schema or current_schema).items()
            }
        )
        finding = (None, changed_count, None, changed_count > 0)
        return create_literal_df(rows.sparkSession, [finding], FINDING_SCHEMA)
    timestamps = rows.select(
        F.col(monitor.time_column).cast("timestamp_ntz").alias("moment")
    )
    if monitor.kind == "volume":
        daily_metrics = detect_volume_anomalies(
            timestamps, "moment", monitor.sensitivity, monitor.baseline_days
        )
        return daily_metrics.drop("baseline_stddev").toDF(*FINDING_SCHEMA.names)
    if monitor.kind == "freshness":
        daily_metrics = detect_freshness_anomalies(
            timestamps, "moment", 1 / monitor.sensitivity, monitor.baseline_days
        )
        return daily_metrics.drop("last_update").toDF(*FINDING_SCHEMA.names)
    raise ValueError(f"there is no monitor of the kind {monitor.kind}")
