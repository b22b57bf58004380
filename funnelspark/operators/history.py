"""SCD Type 2 history: one row per version of a key, valid over [`valid_from`, `valid_to`).

Each run writes only the versions that it opens or closes, regardless of the size of the history.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions.dates import wall_clock
from funnelspark.functions.keys import hash_key
from funnelspark.functions.measures import coalesce_zero
from funnelspark.operators.changes import ChangeFeed, latest_per_key
from funnelspark.operators.incremental import merge
from funnelspark.operators.joins import lookup
from funnelspark.operators.neighbours import with_previous_row
from funnelspark.operators.quality import require_unique
from funnelspark.session import checkpoint
from funnelspark.sources.table import Table

IS_CURRENT = "is_current"


def snapshot(
    history: Table,
    source_df: DataFrame,
    key: str,
    *,
    updated_at: str = "updated_at",
    check_columns: Sequence[str] | None = None,
    keys_are_unique: bool = False,
    keys_among: DataFrame | None = None,
    **progress,
) -> None:
    """Merge a source snapshot into a history table, raising an error on duplicate source keys.

    With `check_columns`, a key gets a new version when any of them differs from its current
    version. Otherwise it gets one when `updated_at` has increased. The previous version is closed
    in the same commit. Keys missing from `source_df` are unchanged, so it may contain only changed
    rows. Rows with a null key or timestamp are ignored. `keys_among` must contain every source key;
    it avoids recomputing an expensive source just to get its keys.
    """
    if history.has_batch(progress.get("batch")):
        return
    staged_df = source_df.dropna(subset=[key, updated_at]).withColumnRenamed(
        updated_at, "valid_from"
    )
    if not keys_are_unique:
        require_unique(staged_df, [key], f"the source of {history.path}")
    value_cols = [name for name in staged_df.columns if name not in (key, "valid_from")]
    null_valid_to = F.lit(None).cast(staged_df.schema["valid_from"].dataType)
    versions_df = staged_df.withColumns(
        {"version_no": F.lit(1), "valid_to": null_valid_to}
    )
    if history.exists():
        current_df = current_versions(history.content().every_row())
        current_df = lookup(
            current_df, (keys_among or staged_df).select(key), [key], "semi"
        )
        versions_df = _apply_new_versions(current_df, versions_df, key, check_columns)
    upserts_df = _to_history_schema(versions_df, key, value_cols)
    merge(history, upserts_df, [key, "version_no"], keys_are_unique=True, **progress)


def replay_snapshots(
    feed: ChangeFeed, value_cols: Sequence[str], check_columns: Sequence[str]
) -> DataFrame:
    """Build in one pass the history that running `snapshot` on each load would produce.

    The feed must not contain deletes. Changes are first deduplicated per key and load, so the
    number of loads bounds the size of each window partition.
    """
    changes_df = feed.select("load_no", *value_cols, "updated_at").rows.dropna(
        subset="updated_at"
    )
    load_window = Window.partitionBy(feed.key).orderBy("load_no")
    check_struct = F.struct(*check_columns)
    versions_df = (
        latest_per_key(changes_df, [feed.key, "load_no"], ["change_seq"])
        .withColumn(
            "_is_late", F.col("change_seq") < F.max("change_seq").over(load_window)
        )
        .where(~F.col("_is_late"))
        .withColumn(
            "_is_same", check_struct.eqNullSafe(F.lag(check_struct).over(load_window))
        )
        .where(~F.col("_is_same"))
        .withColumnRenamed("updated_at", "valid_from")
        .withColumn("version_no", F.row_number().over(load_window))
        .withColumn("valid_to", F.lead("valid_from").over(load_window))
    )
    return _to_history_schema(versions_df, feed.key, value_cols)


def versions_from_changes(
    changes_df: DataFrame,
    key: str,
    sequence_col: str,
    columns: Sequence[str],
    updated_at: str,
) -> DataFrame:
    """Build the full history from a change log, with one version per change to `columns`."""
    deduped_df = changes_df.select(key, sequence_col, *columns, updated_at).distinct()
    version_starts_df = checkpoint(
        with_previous_row(deduped_df, [key], [sequence_col], columns)
        .where(~F.col("previous").eqNullSafe(F.struct(*columns)))
        .drop("previous")
        .withColumnRenamed(updated_at, "valid_from")
    )
    descending_order = [F.bitwise_not(sequence_col)]
    versions_df = with_previous_row(
        version_starts_df, [key], descending_order, ["valid_from"], "next"
    )
    return versions_df.withColumn("valid_to", F.col("next.valid_from")).drop("next")


def current_versions(history_df: DataFrame) -> DataFrame:
    """Return the current (open) versions in a history table."""
    return history_df.where(F.col(IS_CURRENT))


def versions_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at `as_of`, with `valid_from` inclusive and `valid_to` exclusive."""
    return history_df.where(
        _is_valid_at(F.col("valid_from"), F.col("valid_to"), wall_clock(as_of))
    )


def join_version_as_of(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    as_of: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add `version_no` and `columns` from the version valid at each row's `as_of` time.

    Unmatched rows get nulls. If out-of-order timestamps make versions overlap, the latest version
    is used. Each distinct key and timestamp is resolved once, so the final join does not fan out.
    """
    timestamped_df = df.withColumn("_moment", as_of)
    is_valid = _is_valid_at(F.col("valid_from"), F.col("valid_to"), F.col("_moment"))
    matches_df = lookup(
        timestamped_df.select(key, "_moment").distinct(),
        history_df,
        [key],
        "inner",
        where=is_valid,
    )
    matches_df = matches_df.select(key, "_moment", "version_no", *columns)
    latest_df = latest_per_key(matches_df, [key, "_moment"], ["version_no"])
    return lookup(timestamped_df, latest_df, [key, "_moment"]).drop("_moment")


def _apply_new_versions(
    current_df: DataFrame,
    candidates_df: DataFrame,
    key: str,
    check_columns: Sequence[str] | None,
) -> DataFrame:
    """Return new versions for new or changed keys, plus the versions they supersede, now closed."""
    version_struct = F.struct(*(name for name in candidates_df.columns if name != key))
    pairs_df = (
        current_df.select(key, version_struct.alias("_old"))
        .unionByName(
            candidates_df.select(key, version_struct.alias("_new")),
            allowMissingColumns=True,
        )
        .groupBy(key)
        .agg(
            F.max_by("_old", "_old.version_no").alias("_old"),
            F.first("_new", True).alias("_new"),
        )
    )
    old, new = F.col("_old"), F.col("_new")
    if check_columns is None:
        has_changed = new["valid_from"] > old["valid_from"]
    else:
        before, after = (
            F.struct(*(side[name] for name in check_columns)) for side in (old, new)
        )
        has_changed = before != after
    is_new_version = new.isNotNull() & (old.isNull() | has_changed)
    versions = F.array(
        old.withField("valid_to", new["valid_from"]),
        new.withField("version_no", coalesce_zero(old["version_no"]) + 1),
    )
    exploded_df = pairs_df.where(is_new_version).select(
        key, F.explode(versions).alias("_version")
    )
    return exploded_df.where(F.col("_version").isNotNull()).select(key, "_version.*")


def _to_history_schema(
    versions_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    return versions_df.select(
        key,
        "version_no",
        *value_cols,
        "valid_from",
        "valid_to",
        hash_key(key, "version_no").alias("scd_id"),
        F.col("valid_to").isNull().alias(IS_CURRENT),
    )


def _is_valid_at(valid_from: Column, valid_to: Column, as_of: Column) -> Column:
    return (valid_from <= as_of) & (valid_to.isNull() | (valid_to > as_of))
