"""Pack and unpack exports that store repeating groups as parallel comma-separated lists."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.columns import all_of
from funnelspark.functions.decoding import decode_text, encode_value
from funnelspark.operators.joins import materialize_for_broadcast
from funnelspark.operators.neighbours import ROWS_PER_SLICE, split_by_group_size
from funnelspark.session import materialize

SEPARATOR = ","

_WELL_FORMED = "_is_well_formed"


@dataclass(frozen=True)
class ListGroup:
    """Parallel list columns whose entries are aligned by position.

    `lists` maps each entry field to its list column; `position` names the 1-based index column.
    """

    position: str
    lists: Mapping[str, str]


@dataclass(frozen=True)
class ExportLayout:
    """The key, list groups and field decoders of an export.

    Rows with the same `key` are duplicates. Fields not in `types` are decoded as text.
    """

    key: str
    groups: Sequence[ListGroup]
    types: Mapping[str, Callable[[Column], Column]]

    def lists(self) -> dict[str, str]:
        """Map each entry field to its list column, across all groups."""
        return {
            name: list_col
            for group in self.groups
            for name, list_col in group.lists.items()
        }

    def decoder(self, name: str) -> Callable[[Column], Column]:
        """Return the function that parses the raw string of a scalar column or entry field."""
        return self.types.get(name, decode_text)


@dataclass(frozen=True)
class PackedTable:
    """A packed export and its layout.

    A row is ragged if the lists in one group differ in length. Decoding drops ragged rows and
    duplicates. Deduplication runs before unpacking and shuffles only the columns that the caller
    requests.
    """

    rows: DataFrame
    layout: ExportLayout
    drops_copies: bool = True
    decoded: Mapping[str, DataFrame] = field(default_factory=dict)

    def ragged_rows(self) -> DataFrame:
        """Return the distinct ragged rows in their raw form."""
        return self.rows.where(~self._is_well_formed()).drop(_WELL_FORMED).distinct()

    def with_copies(self) -> PackedTable:
        """Return a table that skips the deduplication shuffle, for when duplicates don't matter."""
        return replace(self, drops_copies=False)

    def checked(self, *columns: str) -> PackedTable:
        """Validate and deduplicate the export, and materialize it in shared storage for reuse.

        If `columns` are given, the other data columns are pruned.
        """
        flagged = self._without_copies().withColumn(
            _WELL_FORMED, self._is_well_formed()
        )
        if columns:
            flagged = flagged.select(*self._stored_as(columns), _WELL_FORMED)
        return PackedTable(materialize(flagged), self.layout, drops_copies=False)

    def decoding_once(self, group: ListGroup, *columns: str) -> PackedTable:
        """Return a table with these `entries` materialized in shared storage for later calls."""
        materialized = materialize(self.entries(group, *dict.fromkeys(columns)))
        return replace(self, decoded={**self.decoded, group.position: materialized})

    def records(self, *columns: str) -> DataFrame:
        """Return one row per key with the decoded `columns`. Entry fields become arrays."""
        return self._packed(columns).select(
            self.layout.key, *map(self._per_row, columns)
        )

    def entries(
        self, group: ListGroup, *columns: str, keep_empty: bool = False
    ) -> DataFrame:
        """Explode a group into one row per entry, with the key, position and decoded `columns`.

        Columns outside the group are decoded as in `records`. With `keep_empty`, a row without
        entries is kept as a single row with a null position.
        """
        if group.position in self.decoded and not keep_empty:
            return self.decoded[group.position].select(
                self.layout.key, group.position, *columns
            )
        return self._unpacked([group], columns, keep_empty)

    def first_normal_form(self, without: Sequence[str] = ()) -> DataFrame:
        """Explode each row into the Cartesian product of its groups; empty groups yield nulls."""
        field_by_list_col = {
            list_col: name for name, list_col in self.layout.lists().items()
        }
        names = (field_by_list_col.get(column, column) for column in self.rows.columns)
        columns = [
            name
            for name in names
            if name not in (self.layout.key, _WELL_FORMED, *without)
        ]
        deduplicated = PackedTable(
            self._without_copies(), self.layout, drops_copies=False
        )
        return deduplicated._unpacked(self.layout.groups, columns, keep_empty=True)

    def _without_copies(self) -> DataFrame:
        """Deduplicate full rows, shuffling only those with duplicate keys if the keys broadcast."""
        if not self.drops_copies:
            return self.rows
        key = self.layout.key
        counts = self.rows.groupBy(key).count()
        if (
            dup_keys := materialize_for_broadcast(counts.where("count > 1").select(key))
        ) is None:
            return self.rows.distinct()
        duplicates = self.rows.join(dup_keys, key, "semi")
        return self.rows.join(dup_keys, key, "anti").union(duplicates.distinct())

    def _unpacked(
        self, groups: Sequence[ListGroup], columns: Sequence[str], keep_empty: bool
    ) -> DataFrame:
        # Each group needs one list to derive positions from, even if none of its fields is requested.
        fields = [
            [n for n in g.lists if n in columns] or list(g.lists)[:1] for g in groups
        ]
        list_cols = [
            g.lists[name]
            for g, names in zip(groups, fields, strict=True)
            for name in names
        ]
        other_cols = [
            name for name in columns if not any(name in g.lists for g in groups)
        ]
        df = self._packed([*other_cols, *list_cols])
        df = df.select(self.layout.key, *list_cols, *map(self._per_row, other_cols))
        explode = F.posexplode_outer if keep_empty else F.posexplode
        for group, names in zip(groups, fields, strict=True):
            zipped = F.arrays_zip(
                *(F.split(group.lists[n], SEPARATOR).alias(n) for n in names)
            )
            df = df.select("*", explode(zipped).alias("_index", "_entry")).select(
                *df.columns,
                (F.col("_index") + 1).alias(group.position),
                *(self._decoded(name, F.col(f"_entry.{name}")) for name in names),
            )
        return df.select(
            self.layout.key, *(group.position for group in groups), *columns
        )

    def _packed(self, columns: Sequence[str]) -> DataFrame:
        valid_df = self.rows.where(self._is_well_formed()).select(
            *self._stored_as(columns)
        )
        return valid_df.distinct() if self.drops_copies else valid_df

    def _stored_as(self, columns: Sequence[str]) -> list[str]:
        source_cols = (self.layout.lists().get(name, name) for name in columns)
        return list(dict.fromkeys([self.layout.key, *source_cols]))

    def _per_row(self, name: str) -> Column:
        if list_col := self.layout.lists().get(name):
            return F.transform(
                _split_entries(list_col), self.layout.decoder(name)
            ).alias(name)
        return self._decoded(name, F.col(name))

    def _decoded(self, name: str, text: Column) -> Column:
        return self.layout.decoder(name)(text).alias(name)

    def _is_well_formed(self) -> Column:
        if _WELL_FORMED in self.rows.columns:
            return F.col(_WELL_FORMED)
        size_exprs = (
            ", ".join(map(_entry_count_sql, g.lists.values()))
            for g in self.layout.groups
        )
        return all_of(
            F.expr(f"size(array_distinct(array({sizes}))) = 1") for sizes in size_exprs
        )


def _split_entries(packed: str) -> Column:
    return F.coalesce(F.split(packed, SEPARATOR), F.array())


def _entry_count_sql(packed: str) -> str:
    """Return SQL for the length of a list. Counting separators is cheaper than splitting."""
    separators = (
        f"octet_length(`{packed}`) - octet_length(replace(`{packed}`, '{SEPARATOR}'))"
    )
    return f"coalesce({separators} + 1, 0)"


def pack_lists(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Aggregate to one row per key, with `entry_count` and each of `columns` as a delimited list.

    Entries are sorted ascending by all `columns`, nulls first, and nulls are encoded as 'NULL'.
    Very large groups are aggregated in two stages: slices are sorted and serialized in parallel,
    and only the resulting strings are concatenated in a single task.
    """

    def concat_parts(name: str, encoder: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(f"_parts.{name}", encoder), SEPARATOR).alias(
            name
        )

    def pack_groups(entries: DataFrame, *group_cols: str) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(*columns))).alias("_parts")
        packed_cols = (concat_parts(name, encode_value) for name in columns)
        aggregated = entries.groupBy(*group_cols).agg(
            F.count("*").alias("entry_count"), parts
        )
        return aggregated.select(*group_cols, "entry_count", *packed_cols)

    small, numbered = split_by_group_size(
        df.select(key, *columns), [key], columns, rows_per_slice
    )
    sliced = numbered.withColumn("_slice", F.floor(F.col("_number") / rows_per_slice))
    large_packed = (
        pack_groups(sliced, key, "_slice")
        .groupBy(key)
        .agg(
            F.sum("entry_count").alias("entry_count"),
            F.sort_array(F.collect_list(F.struct("_slice", *columns))).alias("_parts"),
        )
        .select(
            key,
            "entry_count",
            *(concat_parts(name, lambda text: text) for name in columns),
        )
    )
    return pack_groups(small, key).unionByName(large_packed)
