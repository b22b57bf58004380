"""Audit logging for scheduled runs."""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.operators.incremental import append
from funnelspark.plans.models import Model, ModelRun, utc_now
from funnelspark.sources.raw import create_literal_df
from funnelspark.sources.schemas import BIGINT, DOUBLE, TEXT, TIME, build_schema
from funnelspark.sources.table import Table

AUDIT_SCHEMA = build_schema(
    run_id=TEXT,
    model=TEXT,
    action=TEXT,
    record_count=BIGINT,
    seconds=DOUBLE,
    logged_at=TIME,
)


class AuditedRun:
    """Writes one run's records to an audit log table, creating the table if needed."""

    def __init__(self, audit_log: Table):
        self._log = audit_log
        self._run_id = uuid.uuid4().hex
        self._writing = Lock()

    def announcing(self, model: Model) -> Model:
        """Wrap the model to log 'start' before it builds, so even a killed run is recorded."""

        def build(*inputs: DataFrame) -> DataFrame:
            self._append([(model.name, "start", None, None, utc_now())])
            return model.build(*inputs)

        return replace(model, build=build)

    def finish(self, runs: Sequence[ModelRun]) -> DataFrame:
        """Log the final status of each model and of the run, and return the run's audit records.

        Each model is logged as 'end' (with its row count and duration), 'failed' or 'skipped'. The
        final record uses the model name 'run' and is 'completed' or 'failed'.
        """
        status = "failed" if any(run.error for run in runs) else "completed"
        self._append(
            [*map(_to_audit_record, runs), ("run", status, None, None, utc_now())]
        )
        return self._log.read().where(F.col("run_id") == self._run_id).drop("run_id")

    def _append(self, records: Sequence[tuple]) -> None:
        rows = ((self._run_id, *record) for record in records)
        with self._writing:
            append(
                self._log,
                create_literal_df(self._log.spark, rows, AUDIT_SCHEMA).coalesce(1),
            )


def _to_audit_record(run: ModelRun) -> tuple:
    if run.started_at is None:
        return run.model.name, "skipped", None, None, utc_now()
    if run.error:
        return run.model.name, "failed", None, None, run.finished_at
    seconds = (run.finished_at - run.started_at).total_seconds()
    return run.model.name, "end", run.rows.count(), seconds, run.finished_at
