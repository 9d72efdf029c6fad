"""Data-quality and profiling operators over whole tables (never samples).

Each profile is one aggregate pass producing a single wide row, which is
then unpivoted into one row per column; the wide row is bounded by the number
of columns, not the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import py_round, safe_corr
from panelcast.operators.ranking import global_rank, group_quantiles
from panelcast.session import DIMENSION_ROW_LIMIT, bounded_broadcast, cut_lineage

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_volumes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows and columns per table; an unreadable table gives (-1, 0) instead of failing."""
    parts = []
    for name, path in paths.items():
        try:
            df = spark.read.parquet(path)
            parts.append(
                df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                    F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
                )
            )
        except Exception:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit(-1).cast("bigint").alias("n_rows"),
                    F.lit(0).alias("n_columns"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_report(df: DataFrame, table_name: str) -> DataFrame:
    """Percent null (NaN counted) per column with any null, worst first."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    long = wide.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n")) for i, c in enumerate(cols)])
        ).alias("_c"),
    )
    return (
        long.filter(F.col("_c.n") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("_c.column_name").alias("column_name"),
            py_round(100.0 * F.col("_c.n") / F.col("_rows"), 2).alias("pct_null"),
        )
        .orderBy(F.desc("pct_null"), F.asc("column_name"))
    )


def null_rate_by_period(sales: DataFrame, period: str = "annee", date_col: str = "date_mutation") -> DataFrame:
    """Per period: rows, rows without a date and their percent, plus the mean of the percents."""
    per = sales.groupBy(period).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(date_col).isNull()).alias("n_null_dates")
    )
    pct = 100.0 * F.col("n_null_dates") / F.col("n_rows")
    # One row per period value: a bounded table, so a global window is cheap.
    return per.select(
        period, "n_rows", "n_null_dates",
        py_round(pct, 1).alias("pct_null"),
        F.avg(pct).over(Window.partitionBy()).alias("mean_pct"),
    )


def key_quality(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Rows, surplus rows per key (nulls as ordinary values) and percent of null cells."""
    cols = df.columns
    null_cells = sum((F.when(_is_missing(df, c), 1).otherwise(0) for c in cols), F.lit(0))
    per_key = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(null_cells).alias("_nulls")
    )
    totals = per_key.agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("_keys"), F.sum("_nulls").alias("_nulls")
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("_keys")).cast("bigint").alias("surplus_rows"),
        F.when(F.col("n_rows") > 0, 100.0 * F.col("_nulls") / (F.col("n_rows") * F.lit(len(cols)))).alias(
            "pct_null_cells"
        ),
    )


def _rule(table: str, rule: str, column: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        F.col("_v").cast("bigint").alias("n_violations"),
    )


def constraint_violations(tables: dict[str, DataFrame], parent: str = "municipalities", key: str = "code_insee",
                          primary: Sequence[str] = ("municipalities", "municipal_stats"),
                          not_null: Sequence[tuple[str, str]] = (("municipalities", "nom_commune"),
                                                                 ("school_enrolment", "rentree")),
                          code_length: int = 5) -> DataFrame:
    """Primary-key, foreign-key, not-null and code-length violations, one row per rule."""
    parts = []
    for t in primary:
        per_key = tables[t].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        v = per_key.agg(
            F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)).alias("_v")
        ).select(F.coalesce("_v", F.lit(0)).alias("_v"))
        parts.append(_rule(t, "pk", key, v))
    parent_keys = bounded_broadcast(tables[parent].select(key).distinct(), DIMENSION_ROW_LIMIT)
    for t, df in tables.items():
        if t == parent:
            continue
        orphans = df.filter(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")
        parts.append(_rule(t, "fk", key, orphans.agg(F.count(F.lit(1)).alias("_v"))))
    for t, c in not_null:
        parts.append(_rule(t, "not_null", c, tables[t].agg(F.count_if(F.col(c).isNull()).alias("_v"))))
    for t, df in tables.items():
        parts.append(
            _rule(t, "length", key, df.agg(F.count_if(F.length(key) != code_length).alias("_v")))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The numbers of ``columns`` in long form: column_name and value; NaN counts as null."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*cells)).alias("v")).select("v.column_name", F.nanvl("v.value", F.lit(None)).alias("value"))


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles, max and CV per numeric column.

    Quartiles come from ranks over all tasks, so no task holds a whole column.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    values = cut_lineage(_values(df, cols))
    plain = values.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = group_quantiles(values, ["column_name"], "value", [0.25, 0.5, 0.75])
    # A row for each column, also for those of an empty table.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    long = names.join(F.broadcast(plain), "column_name", "left").join(F.broadcast(quartiles), "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "std", "min", *[F.col("quantiles")[i].alias(q) for i, q in enumerate(("q25", "q50", "q75"))], "max")
    cv = F.when((F.col("mean") != 0) & F.col("std").isNotNull(), py_round(100.0 * F.col("std") / F.abs(F.col("mean")), 1))
    return long.withColumn("std", F.when(F.col("n") >= 2, F.col("std"))).withColumn("cv", cv)


def approx_describe_columns(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min, max and approximate quartiles and 99th percentile per column.

    ``percentile_approx`` keeps a bounded sketch per column, so memory does
    not grow with the table; with ``accuracy`` 10000 the rank error is at
    most n/10000.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75, 0.99], accuracy).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
            F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"),
            F.col(f"q{i}")[2].alias("q75"), F.col(f"q{i}")[3].alias("q99"), F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def value_counts(df: DataFrame, columns: Sequence[str], k: int | None = None) -> DataFrame:
    """Frequency of each value (null included) per column, ranked by count then value.

    Counting is a partial aggregation; ranking inside each column uses the
    range-partitioned global rank, so a high-cardinality column is never
    gathered into one task.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
        ).alias("_v")
    ).select("_v.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(
        counts, [F.desc("n"), F.col("value").asc_nulls_last()], name="rank", partition_by=["column_name"]
    ).withColumn("rank", F.col("rank").cast("int"))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select("column_name", "value", "n", "rank")


def iqr_outliers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Values strictly outside the 1.5 x IQR fences, per numeric column, on complete rows."""
    complete = df.dropna()
    cols = list(columns) if columns is not None else numeric_columns(df)
    long = cut_lineage(_values(complete, cols))
    quartiles = group_quantiles(long, ["column_name"], "value", [0.25, 0.75])
    q1, q3 = F.col("quantiles")[0], F.col("quantiles")[1]
    fence_rows = quartiles.select(
        "column_name", (q1 - 1.5 * (q3 - q1)).alias("lower_fence"), (q3 + 1.5 * (q3 - q1)).alias("upper_fence"))
    flagged = long.join(F.broadcast(fence_rows), "column_name").filter(
        (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    )
    return flagged.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_outliers"),
        F.min("value").alias("min_outlier"),
        F.max("value").alias("max_outlier"),
        F.first("lower_fence").alias("lower_fence"),
        F.first("upper_fence").alias("upper_fence"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson matrix (long format) over rows where all ``columns`` are non-null.

    One aggregate pass computes the centred cross-product matrix; the p x p
    correlations are formed from it, null for a constant column or under two rows.
    """
    from panelcast.operators.linear import collect_moments

    cols = list(columns)
    moments = collect_moments(df, cols).get(None)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = None
            if moments is not None and moments.n >= 2:
                sii, sjj = moments.scatter[i, i], moments.scatter[j, j]
                if sii > 0 and sjj > 0:
                    r = 1.0 if i == j else float(moments.scatter[i, j] / math.sqrt(sii * sjj))
            cells.append((a, b, r))
    return df.sparkSession.createDataFrame(cells, "col_a string, col_b string, r double")


def target_correlations(df: DataFrame, features: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """Correlation of each feature with each target (pairwise-complete rows), ranked by |r|."""
    aggs = [
        safe_corr(F.col(f).cast("double"), F.col(t).cast("double")).alias(f"r_{ti}_{fi}")
        for ti, t in enumerate(targets)
        for fi, f in enumerate(features)
    ]
    wide = df.agg(*aggs)
    cells = [
        F.struct(F.lit(t).alias("target"), F.lit(f).alias("feature"), F.col(f"r_{ti}_{fi}").alias("r"))
        for ti, t in enumerate(targets)
        for fi, f in enumerate(features)
    ]
    long = wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    # One partition per target holding one row per feature: bounded by the feature count.
    w = Window.partitionBy("target").orderBy(F.abs("r").desc_nulls_last(), F.asc("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def collinear_pairs(matrix: DataFrame, features: Sequence[str], threshold: float = 0.6) -> DataFrame:
    """Unordered feature pairs with |r| above ``threshold``, strongest first."""
    pairs = [(a, b) for a, b in combinations(features, 2)]
    spark = matrix.sparkSession
    wanted = spark.createDataFrame(pairs, "feature_a string, feature_b string")
    joined = matrix.join(
        F.broadcast(wanted), (F.col("col_a") == F.col("feature_a")) & (F.col("col_b") == F.col("feature_b"))
    )
    return (
        joined.filter(F.abs("r") > threshold)
        .select("feature_a", "feature_b", F.col("r").alias("_r"))
        .orderBy(F.abs("_r").desc(), "feature_a", "feature_b")
        .select("feature_a", "feature_b", py_round(F.col("_r"), 3).alias("r"))
    )
