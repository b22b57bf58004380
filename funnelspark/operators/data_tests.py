"""Declarative uniqueness, not-null and relationship tests, all evaluated in a single pass.

Each tested column is scanned once, in separate tasks, so partial aggregation reduces a
low-cardinality column to its distinct values before the shuffle, and a column tested only for nulls
to two counts. Foreign keys and referenced keys are counted in one aggregation, which avoids a join.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from funnelspark.errors import DataQualityError, SchemaError
from funnelspark.functions.columns import array_literal

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ColumnRule:
    """The constraints to test on a column.

    `refers_to` names the referenced table, whose key column must have the same name. A column that
    is unique only `within` another column, such as a line number, is tested as a composite key.
    """

    model: str
    column: str
    unique: bool = False
    not_null: bool = False
    refers_to: str | None = None
    within: str | None = None


def primary_key_rule(model: str, column: str, within: str | None = None) -> ColumnRule:
    """Return the rule for a primary key: unique and not null."""
    return ColumnRule(model, column, unique=True, not_null=True, within=within)


def profile_columns(tables: Tables, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return one row per rule, with the rule's fields and its column metrics.

    The metrics are `row_count`, `null_rows`, `repeated_values`, `orphan_rows` and `orphan_values`.
    """
    is_not_null = F.col("value").isNotNull()
    occurrences = F.col("uses")
    is_orphan = is_not_null & ~F.col("listed")
    by_rule = _count_values(tables, rules).groupBy("rule")
    metrics_df = by_rule.agg(
        F.sum(occurrences).alias("row_count"),
        F.sum(F.when(is_not_null, 0).otherwise(occurrences)).alias("null_rows"),
        F.count_if(is_not_null & (occurrences > 1)).alias("repeated_values"),
        F.sum(F.when(is_orphan, occurrences).otherwise(0)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )
    return _with_rule_fields(metrics_df, rules)


def run_data_tests(tables: Tables, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return one row per declared test with its number of `failures`, including passing tests.

    'unique' counts duplicated values, 'not_null' counts null rows, and 'relationships' counts rows
    whose value is missing from the referenced table. Nulls fail only 'not_null'.
    """
    failure_counts = {
        "unique": F.when(F.col("unique"), F.col("repeated_values")),
        "not_null": F.when(F.col("not_null"), F.col("null_rows")),
        "relationships": F.when(F.col("refers_to").isNotNull(), F.col("orphan_rows")),
    }
    results = _unpivot_tests(
        profile_columns(tables, rules), [], failure_counts, "failures"
    )
    return results.withColumn("passed", F.col("failures") == 0)


def find_failing_values(tables: Tables, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return one row per declared test and failing `value` (as a string), with its `row_count`."""
    is_not_null = F.col("value").isNotNull()
    occurrences = F.col("uses")
    row_counts = {
        "unique": F.when(
            F.col("unique") & is_not_null & (occurrences > 1), occurrences
        ),
        "not_null": F.when(
            F.col("not_null") & ~is_not_null & (occurrences > 0), occurrences
        ),
        "relationships": F.when(is_not_null & ~F.col("listed"), occurrences),
    }
    value_counts_df = _with_rule_fields(_count_values(tables, rules), rules)
    return _unpivot_tests(value_counts_df, ["value"], row_counts, "row_count")


def require_passed(results: DataFrame) -> None:
    """Raise `DataQualityError` listing the failed tests if any `run_data_tests` result failed."""
    failed_tests = sorted(results.where(~F.col("passed")).collect())
    if failed_tests:
        test_names = (
            f"{row.test} of {row.model}.{row.column_name}" for row in failed_tests
        )
        raise DataQualityError(f"failed data tests: {', '.join(test_names)}")


def _count_values(tables: Tables, rules: Sequence[ColumnRule]) -> DataFrame:
    """Count occurrences (`uses`) per `rule` index and `value`, and flag existing keys as `listed`.

    Each key value is aggregated to one row, with a count for the parent table and for each table
    that references it.
    """
    rule_groups = _group_rules_by_key(rules)
    dfs = []
    table_ids = [0] * len(rules)
    for key_id, rule_ids in enumerate(rule_groups):
        first_rule = rules[rule_ids[0]]
        parent_model = first_rule.refers_to or first_rule.model
        models = list(
            dict.fromkeys([parent_model, *(rules[i].model for i in rule_ids)])
        )
        value_exprs = _typed_value(tables[parent_model], first_rule)
        for table_id, model in enumerate(models):
            _require_same_type(tables, first_rule.column, model, parent_model)
            dfs.append(
                tables[model].selectExpr(f"{key_id}", *value_exprs, f"{table_id}")
            )
        for rule_id in rule_ids:
            table_ids[rule_id] = models.index(rules[rule_id].model)

    # Add a placeholder null that belongs to no table, so rules on empty tables get a row of zeros.
    key_ids_df = dfs[0].sparkSession.range(0, len(rule_groups), numPartitions=1)
    dfs.append(key_ids_df.selectExpr("int(id)", "string(null)", "bigint(null)", "-1"))
    counts_sql = ", ".join(f"count_if(place = {i})" for i in range(max(table_ids) + 1))
    return (
        _union_all(dfs)
        .toDF("key", "text", "integer", "place")
        .groupBy("key", "text", "integer")
        .agg(F.expr(f"array({counts_sql})").alias("counts"))
        .withColumn(
            "rule", F.explode(F.get(array_literal(rule_groups, "array<int>"), "key"))
        )
        .select(
            "rule",
            F.expr("coalesce(text || '/' || integer, text, string(integer)) AS value"),
            F.get("counts", F.get(array_literal(table_ids, "int"), "rule")).alias(
                "uses"
            ),
            F.expr("counts[0] > 0 AS listed"),
        )
        .where("uses > 0 OR value IS NULL")
    )


def _group_rules_by_key(rules: Sequence[ColumnRule]) -> list[list[int]]:
    """Group the indices of rules that test or reference the same column of the same table."""
    groups = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        nulls_only = not (rule.unique or rule.refers_to)
        groups[
            rule.refers_to or rule.model, rule.column, rule.within, nulls_only
        ].append(rule_id)
    return list(groups.values())


def _typed_value(df: DataFrame, rule: ColumnRule) -> tuple[str, str]:
    """Return SQL that encodes a value as a (string, integer) pair, both null for a null value."""
    column = f"`{rule.column}`"
    if not (rule.unique or rule.refers_to):
        return "string(null)", f"nvl2({column}, 0L, null)"
    within = f"string(`{rule.within}`)" if rule.within else None
    if not isinstance(df.schema[rule.column].dataType, IntegralType):
        return (
            f"{within} || '/' || {column}" if within else f"string({column})"
        ), "bigint(null)"
    if within:
        return (
            f"nvl2({column}, {within}, null)",
            f"nvl2({within}, bigint({column}), null)",
        )
    return "string(null)", f"bigint({column})"


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, so Spark analyses each input only a few times."""
    mid = len(dfs) // 2
    return _union_all(dfs[:mid]).union(_union_all(dfs[mid:])) if mid else dfs[0]


def _with_rule_fields(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Replace each row's rule index with the fields of that rule."""
    fields = {}
    for name, sample_value in vars(rules[0]).items():
        dtype = "boolean" if isinstance(sample_value, bool) else "string"
        fields[name] = F.get(
            array_literal([getattr(rule, name) for rule in rules], dtype), "rule"
        )
    return df.withColumns(fields).drop("rule")


def _unpivot_tests(
    df: DataFrame,
    extra_cols: Sequence[str],
    counts: Mapping[str, Column],
    count_col: str,
) -> DataFrame:
    """Unpivot each row into one row per test, dropping tests whose count is null."""
    id_cols = ["model", F.col("column").alias("column_name"), *extra_cols]
    tests_df = df.unpivot(
        id_cols,
        [count.alias(test) for test, count in counts.items()],
        "test",
        count_col,
    )
    return tests_df.dropna(subset=count_col).select(
        "model", "column_name", "test", *extra_cols, count_col
    )


def _require_same_type(
    tables: Tables, column: str, model: str, parent_model: str
) -> None:
    child_type, parent_type = (
        dict(tables[name].dtypes)[column] for name in (model, parent_model)
    )
    if child_type != parent_type:
        raise SchemaError(
            f"{column} is {child_type} in {model} but {parent_type} in {parent_model}"
        )
