"""Select the latest row per key and read change data capture (CDC) feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from funnelspark.operators.joins import lookup

DELETE = "D"

_FIXED_WIDTH_TYPES = (NumericType, DateType, TimestampNTZType)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def is_delete() -> Column:
    """Return a predicate that matches the deletes in a change feed."""
    return F.col("change_type").eqNullSafe(DELETE)


@dataclass(frozen=True)
class ChangeFeed:
    """A CDC feed of full row images, ordered by `change_seq` and delivered in numbered loads.

    Changes may be duplicated or arrive out of order across loads. A feed with a `change_type`
    column can also contain deletes.
    """

    rows: DataFrame
    key: str

    def where(self, condition: Column) -> ChangeFeed:
        """Filter the feed to changes that match `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def of_keys_with(self, condition: Column) -> ChangeFeed:
        """Keep all changes for keys that have at least one change matching `condition`."""
        keys = self.rows.where(condition).select(self.key).distinct()
        return replace(self, rows=lookup(self.rows, keys, [self.key], "semi"))

    def select(self, *columns: str) -> ChangeFeed:
        """Project the feed to `columns` plus the key, `change_seq` and `change_type` if present."""
        change_type_columns = ["change_type"] if self._has_deletes() else []
        names = dict.fromkeys([self.key, "change_seq", *change_type_columns, *columns])
        return replace(self, rows=self.rows.select(*names))

    def through(self, load_no: int | None) -> ChangeFeed:
        """Return the feed up to and including load `load_no`."""
        return self.where(F.col("load_no") <= load_no)

    def loads(self, after: int | None = None) -> list[Load]:
        """List all loads, oldest first. Loads numbered `after` or lower only get row counts."""
        changes = self.rows.select("load_no", "change_seq")
        if after is not None:
            processed = self.through(after).rows.select("load_no", F.lit(None))
            changes = changes.where(F.col("load_no") > after).union(processed)
        load_stats = (
            changes.groupBy("load_no").agg(F.min("change_seq"), F.count("*")).collect()
        )
        loads, row_counts = [], {}
        for load_no, oldest_change, row_count in sorted(load_stats):
            row_counts = row_counts | {str(load_no): row_count}
            loads.append(Load(self, load_no, oldest_change, row_counts))
        return loads

    def last_load(self) -> Load:
        """Return the latest load, or an empty load if there are none."""
        return [Load(self), *self.loads()][-1]

    def current(self, *columns: str) -> DataFrame:
        """Return the key and `columns` from each key's latest change, excluding deleted keys."""
        changes = self.select(*columns).rows
        value_fields = [field for field in changes.schema if field.name != self.key]
        if all(
            isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
        ):
            # Separate fixed-width columns allow hash aggregation, whereas a struct forces a sort.
            aggs = (
                F.max_by(field.name, "change_seq").alias(field.name)
                for field in value_fields
            )
            latest = changes.groupBy(self.key).agg(*aggs)
        else:
            latest = latest_per_key(changes, [self.key], ["change_seq"])
        if self._has_deletes():
            latest = latest.where(~is_delete())
        return latest.select(self.key, *columns)

    def _has_deletes(self) -> bool:
        return "change_type" in self.rows.columns


@dataclass(frozen=True)
class Load:
    """A feed batch, with the row counts (`sizes`) of all loads so far. Empty if `number` is None."""

    feed: ChangeFeed
    number: int | None = None
    oldest_change: int | None = None
    sizes: Mapping[str, int] | None = None

    def progress(self) -> dict:
        """Return the progress metadata that a table records when it ingests this load."""
        return {"batch": self.number, "load_sizes": self.sizes or {}}

    def rows(self) -> DataFrame:
        """Return the rows in this load."""
        return self.feed.rows.where(F.col("load_no") == self.number)

    def newly_current(self, *columns: str) -> DataFrame:
        """Return the rows that became current in this load, the only ones an incremental run needs.

        Earlier loads are only used to detect stale late-arriving changes, so only their keys and
        sequence numbers are read, and only for changes newer than this load's oldest change.
        """
        may_supersede = (F.col("load_no") < self.number) & (
            F.col("change_seq") > self.oldest_change
        )
        existing = self.feed.rows.where(may_supersede).select(
            self.feed.key, "change_seq"
        )
        incoming = self.rows().withColumn("_is_own", F.lit(True))
        combined = replace(
            self.feed, rows=incoming.unionByName(existing, allowMissingColumns=True)
        )
        return combined.current(*columns, "_is_own").where("_is_own").drop("_is_own")
