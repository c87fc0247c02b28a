"""Data-quality checks. Each check returns its violating rows or a failure
count, so an empty result (or zero) is a pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, nulls) for each column, from one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, nulls)") \
        .select(F.lit(table).alias("table_name"), "column_name", F.col("nulls").cast("long"))


def key_duplicates(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by two or more rows; a key with a NULL part never collides."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    return (df.where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def key_conflicts(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Key values a write of ``batch`` into ``target`` would hold twice: the
    primary or unique key checked across stored and incoming rows together."""
    cols = target.columns
    return key_duplicates(target.select(*cols).unionByName(batch.select(*cols)), key)


def key_duplicate_summary(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """(table_name, key_columns, duplicated, excess_rows) for one key."""
    return (key_duplicates(df, key)
            .agg(F.count(F.lit(1)).alias("duplicated"),
                 F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("excess_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                    F.col("duplicated").cast("long"), F.col("excess_rows").cast("long")))


def orphan_count(child: DataFrame, child_table: str, column: str, parent: DataFrame,
                 parent_column: str) -> DataFrame:
    """(child, column_name, orphans): non-NULL references with no parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
        F.lit(child_table).alias("child"), F.lit(column).alias("column_name"),
        F.col("orphans").cast("long"))


def repeated_deliveries(df: DataFrame, table: str, key: list[str], key_text: Column) -> DataFrame:
    """Delivery keys landed more than once, with whether all copies are identical.

    Keys are counted first on the key columns alone (a narrow scan); only rows
    of repeated keys are then compared in full.
    """
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    row = F.struct(*[F.col(c) for c in df.columns])
    compared = (df.join(repeated, key, "left_semi").groupBy(*key)
                .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"),
                     F.max(row).alias("hi")))
    return compared.select(F.lit(table).alias("table_name"), key_text.alias("delivery_key"),
                           F.col("copies").cast("long"),
                           F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))


# ------------------------------------------------------------------ declared tests


def test_not_null(df: DataFrame, relation: str, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit("not_null").alias("test"),
        F.lit(column).alias("columns"), F.col("failures").cast("long"))


def test_unique(df: DataFrame, relation: str, column: str) -> DataFrame:
    dup = key_duplicates(df, [column])
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit("unique").alias("test"),
        F.lit(column).alias("columns"), F.col("failures").cast("long"))


def test_unique_combination(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """Groups of two or more rows; NULLs group together."""
    dup = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit("unique_combination").alias("test"),
        F.lit(",".join(columns)).alias("columns"), F.col("failures").cast("long"))


def test_expression(df: DataFrame, relation: str, column: str, predicate: Column) -> DataFrame:
    """Rows where the predicate is false; a NULL result passes."""
    return df.agg(F.count_if(~F.coalesce(predicate, F.lit(True))).alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit("expression").alias("test"),
        F.lit(column).alias("columns"), F.col("failures").cast("long"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def relation_tests(df: DataFrame, relation: str, not_null: list[str] = (),
                   unique: str | None = None, combination: list[str] | None = None,
                   expression: tuple[str, Column] | None = None) -> DataFrame:
    """All declared tests of one relation from a single pass.

    With a ``unique`` column or a ``combination``, rows are grouped on it once:
    the group sizes give the uniqueness failures and per-group NULL counts give
    the ``not_null`` failures, so the relation is shuffled once, not once per
    test. Without one, all tests are a single ungrouped aggregation.
    """
    tests: list[tuple[str, str, Column]] = []
    if unique or combination:
        keys = [unique] if unique else list(combination)
        others = [c for c in not_null if c not in keys]
        grouped = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(others)])
        if unique:
            tests.append(("unique", unique,
                          F.count_if(F.col(unique).isNotNull() & (F.col("_n") > 1))))
        else:
            tests.append(("unique_combination", ",".join(combination), F.count_if(F.col("_n") > 1)))
        for c in not_null:
            if c in keys:
                tests.append(("not_null", c, F.sum(F.when(F.col(c).isNull(), F.col("_n")))))
            else:
                tests.append(("not_null", c, F.sum(F.col(f"_null_{others.index(c)}"))))
        source = grouped
    else:
        tests += [("not_null", c, F.count_if(F.col(c).isNull())) for c in not_null]
        if expression:
            column, predicate = expression
            tests.append(("expression", column, F.count_if(~F.coalesce(predicate, F.lit(True)))))
        source = df
    agg = source.agg(*[F.coalesce(expr, F.lit(0)).cast("long").alias(f"_t{i}")
                       for i, (_, _, expr) in enumerate(tests)])
    pairs = ", ".join(f"'{kind}', '{cols}', `_t{i}`" for i, (kind, cols, _) in enumerate(tests))
    return agg.selectExpr(f"stack({len(tests)}, {pairs}) as (test, columns, failures)").select(
        F.lit(relation).alias("relation"), "test", "columns", "failures")
