"""Feature engineering on the panel: interactions, target encoding, lags, serving rows.

Windows are partitioned by entity, so each task holds whole entity histories
(bounded by the number of periods); all lag columns share one window spec and
therefore one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import clip_lower
from panelcast.plans.enrolment import (
    BASE_FEATURES,
    ENTITY,
    INTERACTION_FEATURES,
    LAGS,
    PANEL_STATISTICS,
    PERIOD,
    ROLLING_WINDOW,
    TARGETS,
)
from panelcast.session import DIMENSION_ROW_LIMIT, bounded_broadcast


def interaction_columns(df: DataFrame) -> dict[str, Column]:
    """The four interaction features whose inputs exist in ``df``."""
    have = set(df.columns)

    def d(c: str) -> Column:
        return F.col(c).cast("double")

    out: dict[str, Column] = {}
    if {"population", "pop_0_14_pct"} <= have:
        out["nb_enfants_0_14"] = d("population") * d("pop_0_14_pct") / 100.0
    if {"nb_permis_logements", "population"} <= have:
        out["taux_croissance_logements"] = d("nb_permis_logements") / clip_lower(d("population"), 1.0)
    if {"densite", "natalite"} <= have:
        out["densite_natalite"] = d("densite") * d("natalite")
    if {"log_collectif", "log_individuel"} <= have:
        out["pct_collectif"] = d("log_collectif") / clip_lower(d("log_collectif") + d("log_individuel"), 1.0)
    return out


def add_interactions(df: DataFrame) -> DataFrame:
    """Add child count, housing growth rate, density x birth rate and collective share."""
    return df.withColumns(interaction_columns(df))


def training_rows(panel: DataFrame, rentree: int | None = None) -> DataFrame:
    """Panel rows with the four base features and all three targets present."""
    rows = panel.dropna(subset=BASE_FEATURES + TARGETS)
    if rentree is not None:
        rows = rows.filter(F.col(PERIOD) == rentree)
    return rows


def target_encode(
    df: DataFrame,
    target: str,
    key: str = ENTITY,
    smoothing: float = 10.0,
    fit_mask: Column | None = None,
) -> DataFrame:
    """Smoothed target mean per key: (n*m + s*g)/(n + s), fitted on ``fit_mask`` rows.

    Returns (key, n, encoded) for every key with a fitted row; ``n`` counts its
    non-null values, and without any ``encoded`` is null.  The global mean g is a scalar subquery, not a collected value.
    """
    fit = df if fit_mask is None else df.filter(fit_mask)
    g = fit.select(F.avg(F.col(target).cast("double"))).scalar()
    per_key = fit.groupBy(key).agg(
        F.count(F.col(target)).alias("n"), F.avg(F.col(target).cast("double")).alias("_m")
    )
    return per_key.select(
        key, "n", ((F.col("n") * F.col("_m") + smoothing * g) / (F.col("n") + smoothing)).alias("encoded")
    )


def target_encode_train_only(
    df: DataFrame, target: str, fit_mask: Column, key: str = ENTITY, smoothing: float = 10.0
) -> DataFrame:
    """Encoding fitted on ``fit_mask`` rows and attached to every row; unseen keys get g."""
    fit = df.filter(fit_mask & F.col(target).isNotNull())
    g = fit.select(F.avg(F.col(target).cast("double"))).scalar()
    enc = target_encode(df, target, key, smoothing, fit_mask)
    return df.join(enc.select(key, F.col("encoded").alias("_enc")), key, "left").withColumn(
        "encoded", F.coalesce(F.col("_enc"), g)
    ).drop("_enc")


def lag_columns(
    targets: Sequence[str] = TARGETS,
    key: str = ENTITY,
    period: str = PERIOD,
    lags: Sequence[int] = LAGS,
    window: int = ROLLING_WINDOW,
    present: Sequence[str] | None = None,
) -> dict[str, Column]:
    """Lag, trailing mean and last difference per target; offsets count rows, not years."""
    w = Window.partitionBy(key).orderBy(period)
    out: dict[str, Column] = {}
    for t in targets:
        if present is not None and t not in present:
            continue
        x = F.col(t).cast("double")
        for k in lags:
            out[f"{t}_lag{k}"] = F.lag(x, k).over(w)
        out[f"{t}_rolling_mean{window}"] = F.avg(x).over(w.rowsBetween(-window, -1))
        out[f"{t}_delta1"] = F.lag(x, 1).over(w) - F.lag(x, 2).over(w)
    return out


def lag_feature_names(targets: Sequence[str] = TARGETS, lags=LAGS, window: int = ROLLING_WINDOW) -> list[str]:
    """Lag feature names in model order: per target its lags, trailing mean, then last change."""
    names = []
    for t in targets:
        names += [f"{t}_lag{k}" for k in lags] + [f"{t}_rolling_mean{window}", f"{t}_delta1"]
    return names


def add_lags(df: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Add the lag features of every target present in ``df``."""
    return df.withColumns(lag_columns(targets, present=df.columns))


def feature_matrix(
    rows: DataFrame, use_engineering: bool = True, use_lags: bool = False
) -> tuple[DataFrame, list[str]]:
    """Model-ready rows (key, period, features as doubles, targets) and the ordered feature list."""
    features = list(BASE_FEATURES)
    df = rows
    if use_engineering:
        df = add_interactions(df)
        features += INTERACTION_FEATURES
    if use_lags:
        df = add_lags(df)
        lag_names = lag_feature_names()
        features += lag_names
        df = df.dropna(subset=lag_names)
    out = df.select(
        ENTITY,
        PERIOD,
        *[F.col(f).cast("double").alias(f) for f in features],
        *[F.col(t).cast("double").alias(t) for t in TARGETS],
    )
    return out, features


def latest_features(panel: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Each entity's newest panel row with its name and interaction features."""
    w = Window.partitionBy(ENTITY).orderBy(F.desc(PERIOD))
    newest = panel.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    names = bounded_broadcast(municipalities.select(ENTITY, "nom_commune"), DIMENSION_ROW_LIMIT)
    joined = newest.join(names, ENTITY, "left")
    return add_interactions(joined).select(
        ENTITY, PERIOD, "nom_commune", "population", "pop_0_14_pct", "natalite", "densite",
        "log_collectif", "log_individuel", "plh_logements", "nb_mutations", "nb_permis_logements",
        *INTERACTION_FEATURES,
    )


def cold_start_features(
    municipalities: DataFrame,
    stats: DataFrame,
    sales: DataFrame,
    permits: DataFrame,
    panel: DataFrame,
    as_of_year: int | Column,
) -> DataFrame:
    """Serving features for entities absent from the panel, from reference tables and events.

    Sales count from ``as_of_year - 3`` onward (no upper bound); permits count
    whatever their date.  Events are aggregated per code before the joins.
    """
    from panelcast.operators.panel import permit_totals

    missing = municipalities.join(panel.select(ENTITY).distinct(), ENTITY, "left_anti")
    stat_cols = stats.select(ENTITY, *[F.col(src).alias(dst) for dst, src in PANEL_STATISTICS])
    year = as_of_year if isinstance(as_of_year, Column) else F.lit(int(as_of_year))
    recent_sales = (
        sales.filter(F.col("annee") >= year - 3)
        .groupBy(ENTITY)
        .agg(F.count(F.lit(1)).alias("nb_mutations"))
    )
    joined = (
        missing.select(ENTITY, "nom_commune", "population")
        .join(stat_cols, ENTITY, "left")
        .join(recent_sales, ENTITY, "left")
        .join(permit_totals(permits), ENTITY, "left")
        .withColumn("nb_mutations", F.coalesce("nb_mutations", F.lit(0)).cast("bigint"))
        .withColumn("nb_permis_logements", F.coalesce("nb_permis_logements", F.lit(0)).cast("bigint"))
    )
    return add_interactions(joined).select(
        ENTITY, "nom_commune", F.col("population").cast("bigint"),
        F.col("pop_0_14_pct").cast("double"), F.col("natalite").cast("double"), F.col("densite").cast("double"),
        F.col("log_collectif").cast("bigint"), F.col("log_individuel").cast("bigint"),
        F.col("plh_logements").cast("bigint"), "nb_mutations", "nb_permis_logements",
        *INTERACTION_FEATURES,
    )


def _non_null_values(history: Column, field: str) -> Column:
    """The non-null values of one struct field of an array, in array order."""
    return F.transform(F.filter(history, lambda r: r.getField(field).isNotNull()), lambda r: r.getField(field))


def serving_lags(panel: DataFrame, targets: Sequence[str] = TARGETS, history: int = 4) -> DataFrame:
    """Next-period lag features from each entity's newest ``history`` rows; missing values are 0.0.

    Per entity at most ``history`` rows are collected (a bounded array);
    nulls are dropped per target after the newest rows are taken.
    """
    w = Window.partitionBy(ENTITY).orderBy(F.desc(PERIOD))
    newest = panel.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= history)
    hist = newest.groupBy(ENTITY).agg(
        F.sort_array(F.collect_list(F.struct(PERIOD, *[F.col(t).cast("double").alias(t) for t in targets]))).alias("_h")
    )
    cols = []
    for t in targets:
        vals = _non_null_values(F.col("_h"), t)
        n = F.size(vals)

        def nth_newest(k: int, vals=vals, n=n) -> Column:
            return F.when(n >= k, F.element_at(vals, -k)).otherwise(F.lit(0.0))

        for k in (1, 2, 3):
            cols.append(nth_newest(k).alias(f"{t}_lag{k}"))
        last3 = F.slice(vals, F.greatest(n - 2, F.lit(1)), 3)
        mean3 = F.aggregate(last3, F.lit(0.0), lambda acc, x: acc + x) / F.size(last3)
        cols.append(F.when(n >= 1, mean3).otherwise(F.lit(0.0)).alias(f"{t}_rolling_mean3"))
        cols.append(
            F.when(n >= 2, F.element_at(vals, -1) - F.element_at(vals, -2)).otherwise(F.lit(0.0)).alias(f"{t}_delta1")
        )
    return hist.select(ENTITY, *cols)
