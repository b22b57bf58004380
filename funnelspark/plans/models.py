"""Build a DAG of models in dependency order."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.errors import BuildError
from funnelspark.functions.measures import coalesce_zero
from funnelspark.sources.raw import create_literal_df
from funnelspark.sources.schemas import TEXT, build_schema
from funnelspark.sources.table import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A named transformation.

    `build` receives the DataFrames of the upstream models in `reads`. Only tables are persisted.
    """

    name: str
    build: Callable[..., DataFrame]
    reads: Sequence[str] = ()
    layer: str = "mart"
    materialized: str = "table"


@dataclass(frozen=True)
class ModelRun:
    """The result of a model run: `rows` on success, `error` on failure, or neither if skipped."""

    model: Model
    rows: DataFrame | None = None
    error: Exception | None = None
    started_at: datetime | None = None
    finished_at: datetime | None = None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def select_with_upstream(models: Sequence[Model], *names: str) -> list[Model]:
    """Return the named models and their direct and transitive upstream dependencies."""
    selected_names = set(names)
    for model in reversed(models):
        if model.name in selected_names:
            selected_names.update(model.reads)
    return [model for model in models if model.name in selected_names]


def run_models(warehouse: Warehouse, models: Sequence[Model]) -> list[ModelRun]:
    """Build models, which must be in topological order, overwriting their previous versions.

    Independent models run concurrently. A failure skips only the models downstream of it.
    """

    def run_model(model: Model, upstream_futures: Sequence[Future]) -> ModelRun:
        inputs = [future.result().rows for future in upstream_futures]
        if any(df is None for df in inputs):
            log.warning("skipped %s", model.name)
            return ModelRun(model)
        started_at = utc_now()
        try:
            df = model.build(*inputs)
            if model.materialized == "table":
                df = warehouse.store(model.name, df)
        except Exception as error:
            log.error("%s failed: %s", model.name, error)
            return ModelRun(model, None, error, started_at, utc_now())
        log.info("built %s", model.name)
        return ModelRun(model, df, None, started_at, utc_now())

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(models)) as pool:
        for model in models:
            task = inheritable_thread_target(warehouse.spark)(run_model)
            futures[model.name] = pool.submit(
                task, model, [futures[name] for name in model.reads]
            )
    return [future.result() for future in futures.values()]


def require_built(runs: Sequence[ModelRun]) -> dict[str, DataFrame]:
    """Return each model's DataFrame by name, or raise `BuildError` if any model failed."""
    if failed_runs := [run for run in runs if run.error]:
        message = "; ".join(
            f"{run.model.name} failed: {run.error}" for run in failed_runs
        )
        raise BuildError(message) from failed_runs[0].error
    return {run.model.name: run.rows for run in runs}


def build_models(warehouse: Warehouse, models: Sequence[Model]) -> dict[str, DataFrame]:
    """Run all models, then return their DataFrames by name or raise `BuildError` if any failed."""
    return require_built(run_models(warehouse, models))


def count_model_rows(
    models: Sequence[Model], outputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per model with `model`, `layer`, `materialized` and its stored `row_count`."""
    tagged_dfs = (
        outputs[model.name].select(F.lit(model.name).alias("model")) for model in models
    )
    counts = reduce(DataFrame.union, tagged_dfs).groupBy("model").count()
    metadata = create_literal_df(
        counts.sparkSession,
        ((model.name, model.layer, model.materialized) for model in models),
        build_schema(model=TEXT, layer=TEXT, materialized=TEXT),
    )
    row_count = coalesce_zero("count").alias("row_count")
    return metadata.join(counts, "model", "left").select(*metadata.columns, row_count)
