"""Report, profiling and feature jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import profile, reports, splits
from panelcast.plans.enrolment import (
    ENGINEERED_FEATURES,
    ENTITY,
    INTERACTION_FEATURES,
    PERIOD,
    RAW_FEATURES,
    TARGETS,
)
from panelcast.plans.workspace import EnrolmentWorkspace
from panelcast.sources.tables import RAW_TABLES

# Declared keys of the raw tables, for duplicate-key reports.
TABLE_KEYS = {
    "municipalities": ["code_insee"],
    "municipal_stats": ["code_insee"],
    "name_aliases": ["alias", "lookup"],
    "population_census": ["code_geographique", "tranche_age", "nationalite", "sexe"],
    "etl_runs": ["table_name", "loaded_at"],
    "school_enrolment": ["rentree_scolaire", "numero_ecole"],
    "property_sales": ["idmutation"],
    "building_permits": ["numero_permis"],
    "parcel_dwellings": ["parcelle"],
    "buildings": ["id_bati3d"],
    "housing_projects": ["projet_id"],
}

# Categorical columns of the school file profiled on the dashboard.
SCHOOL_CATEGORIES = ["code_departement", "secteur", "rep", "rep_plus"]

# Numeric columns of the typed sales table.
SALES_NUMERIC = ["annee", "surface_terrain", "surface_batie", "valeur_fonciere", "prix_bati_m2", "nb_maison", "nb_appart"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Territory-wide pupil and class totals per school year, with pupils per class."""
    return reports.yearly_totals(EnrolmentWorkspace(spark, root).enrolment)


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, municipalities, school years and rows per municipality of the panel."""
    return reports.panel_coverage(EnrolmentWorkspace(spark, root).panel)


def etl_status(spark: SparkSession, root: str) -> DataFrame:
    """The twenty newest load-log rows and how many of them are ok."""
    return reports.etl_status(EnrolmentWorkspace(spark, root).raw("etl_runs"))


def school_mix(spark: SparkSession, root: str) -> DataFrame:
    """Loaded school rows per school type with priority-education flag totals."""
    return reports.school_mix(EnrolmentWorkspace(spark, root).schools)


def top_latest_year(spark: SparkSession, root: str) -> DataFrame:
    """The twenty municipalities with most pupils in the latest school year."""
    return reports.top_latest_period(EnrolmentWorkspace(spark, root).enrolment)


def top_permit_names(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen raw permit names with the most dwellings created."""
    return reports.top_permit_names(EnrolmentWorkspace(spark, root).permits)


def top_sale_names(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen raw sale names with the most resolved sale lines and their mean price per m2."""
    return reports.top_sale_names(EnrolmentWorkspace(spark, root).sales)


def min_history_filter(spark: SparkSession, root: str, min_periods: int = 5) -> DataFrame:
    """Municipalities with at least ``min_periods`` school years in the panel."""
    return reports.min_history(EnrolmentWorkspace(spark, root).panel, min_periods)


def top_series(spark: SparkSession, root: str, target: str = "nb_eleves_maternelle") -> DataFrame:
    """The four municipalities with the highest mean ``target`` among those with enough history."""
    return reports.top_series(EnrolmentWorkspace(spark, root).panel, target)


def list_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """All municipalities with population and density, sorted by name."""
    return reports.list_entities(EnrolmentWorkspace(spark, root).municipalities)


def demographic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities joined to their census statistics, largest population first."""
    ws = EnrolmentWorkspace(spark, root)
    return reports.demographic_profile(ws.municipalities, ws.stats)


def entity_lookup(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """One municipality's reference and statistics row (default: the smallest code)."""
    ws = EnrolmentWorkspace(spark, root)
    if code is None:
        code = ws.municipalities.agg(F.min(ENTITY)).first()[0]
    return reports.entity_lookup(ws.municipalities, ws.stats, code)


def entity_history(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """One municipality's enrolment history (default: the smallest code with schools)."""
    ws = EnrolmentWorkspace(spark, root)
    if code is None:
        code = ws.enrolment.agg(F.min(ENTITY)).first()[0]
    return reports.entity_history(ws.enrolment, code)


def resolve_names(spark: SparkSession, root: str) -> DataFrame:
    """How every raw municipality name of schools, sales and permits resolves to a code."""
    ws = EnrolmentWorkspace(spark, root)
    return reports.resolve_names(
        ws.raw("school_enrolment"), ws.raw("property_sales"), ws.raw("building_permits"), ws.aliases
    )


def table_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every raw table."""
    src = EnrolmentWorkspace(spark, root).sources
    return profile.table_volumes(spark, {t: src.path(t) for t in RAW_TABLES})


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Null percentages of every column of every raw table, worst first."""
    ws = EnrolmentWorkspace(spark, root)
    parts = [profile.missing_report(ws.raw(t), t) for t in RAW_TABLES]
    return _union(parts).orderBy(F.desc("pct_null"), F.asc("column_name"), F.asc("table_name"))


def null_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per sale year: lines, lines without a date and their share."""
    return profile.null_rate_by_period(EnrolmentWorkspace(spark, root).sales)


def key_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows, surplus rows per declared key and null-cell share of every raw table."""
    ws = EnrolmentWorkspace(spark, root)
    return _union([profile.key_quality(ws.raw(t), t, keys) for t, keys in TABLE_KEYS.items()])


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key, reference, not-null and code-length violations of the loaded tables."""
    ws = EnrolmentWorkspace(spark, root)
    tables = {
        "municipalities": ws.municipalities,
        "municipal_stats": ws.stats,
        "school_enrolment": ws.schools,
        "population_census": ws.population,
        "property_sales": ws.sales,
        "building_permits": ws.permits,
    }
    return profile.constraint_violations(tables)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every numeric panel column."""
    return profile.describe_columns(EnrolmentWorkspace(spark, root).panel)


def approx_describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantile summary of the numeric columns of the loaded sales."""
    return profile.approx_describe_columns(EnrolmentWorkspace(spark, root).sales, SALES_NUMERIC)


def value_counts(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Frequency of each value of the school file's categorical columns."""
    return profile.value_counts(EnrolmentWorkspace(spark, root).raw("school_enrolment"), SCHOOL_CATEGORIES, k)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the interquartile fences per numeric panel column."""
    return profile.iqr_outliers(EnrolmentWorkspace(spark, root).panel)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of the nine raw features and three targets over complete rows."""
    return profile.correlation_matrix(EnrolmentWorkspace(spark, root).panel, RAW_FEATURES + TARGETS)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by the strength of their correlation with each target."""
    panel = feat.add_interactions(EnrolmentWorkspace(spark, root).panel)
    return profile.target_correlations(panel, RAW_FEATURES + INTERACTION_FEATURES, TARGETS)


def collinear_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Raw feature pairs whose correlation magnitude exceeds 0.6."""
    return profile.collinear_pairs(correlation_matrix(spark, root), RAW_FEATURES)


def training_rows(spark: SparkSession, root: str, rentree: int | None = None) -> DataFrame:
    """Panel rows with every base feature and target present (optionally one year)."""
    return feat.training_rows(EnrolmentWorkspace(spark, root).panel, rentree)


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """The four interaction features of every panel row."""
    panel = EnrolmentWorkspace(spark, root).panel
    return feat.add_interactions(panel).select(ENTITY, PERIOD, *INTERACTION_FEATURES)


def target_encode(spark: SparkSession, root: str, target: str = "nb_eleves_maternelle",
                  smoothing: float = 10.0) -> DataFrame:
    """Smoothed mean of ``target`` per municipality."""
    return feat.target_encode(EnrolmentWorkspace(spark, root).panel, target, ENTITY, smoothing)


def target_encode_train_only(spark: SparkSession, root: str, target: str = "nb_eleves_maternelle",
                             smoothing: float = 10.0, fit_until: int | None = None) -> DataFrame:
    """Encoding fitted on school years up to ``fit_until`` (default: all but the last two)."""
    panel = EnrolmentWorkspace(spark, root).panel
    cutoff = F.lit(fit_until) if fit_until is not None else panel.select(F.max(PERIOD) - 2).scalar()
    enc = feat.target_encode_train_only(panel, target, F.col(PERIOD) <= cutoff, ENTITY, smoothing)
    return enc.select(ENTITY, PERIOD, "encoded")


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Lags, trailing means and last changes of the targets for every panel row."""
    panel = EnrolmentWorkspace(spark, root).panel
    return feat.add_lags(panel).select(ENTITY, PERIOD, *feat.lag_feature_names())


def feature_matrix(spark: SparkSession, root: str, use_engineering: bool = True,
                   use_lags: bool = False) -> DataFrame:
    """Model-ready rows with the ordered feature columns and the targets."""
    rows = feat.training_rows(EnrolmentWorkspace(spark, root).panel)
    return feat.feature_matrix(rows, use_engineering, use_lags)[0]


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's newest panel row with name and interaction features."""
    ws = EnrolmentWorkspace(spark, root)
    return feat.latest_features(ws.panel, ws.municipalities)


def cold_start_features(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """Features of municipalities absent from the panel (default year: the panel's next)."""
    ws = EnrolmentWorkspace(spark, root)
    year = as_of_year if as_of_year is not None else ws.panel.select(F.max(PERIOD) + 1).scalar()
    return feat.cold_start_features(ws.municipalities, ws.stats, ws.sales, ws.permits, ws.panel, year)


def serving_lags(spark: SparkSession, root: str) -> DataFrame:
    """Next-year lag features per municipality from its newest four panel rows."""
    return feat.serving_lags(EnrolmentWorkspace(spark, root).panel)


def _model_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = feat.training_rows(EnrolmentWorkspace(spark, root).panel)
    return feat.feature_matrix(rows)[0]


def group_holdout(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded holdout of whole municipalities."""
    return splits.group_holdout(_model_rows(spark, root), ENTITY, test_size, seed)


def row_holdout(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 holdout of model rows."""
    return splits.row_holdout(_model_rows(spark, root), (ENTITY, PERIOD), test_size, seed)


def group_kfold(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Balanced municipality folds (largest first into the lightest fold) of the rows that models are fitted on."""
    return splits.group_kfold(_model_rows(spark, root).dropna(subset=ENGINEERED_FEATURES), ENTITY, k)


def row_kfold(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled row folds of near-equal size."""
    return splits.row_kfold(_model_rows(spark, root), (ENTITY, PERIOD), k, seed)


def fold_membership(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Municipality-by-fold matrix of the shuffled row folds."""
    return splits.fold_membership(row_kfold(spark, root, k, seed), ENTITY, k)


def holdout_overlap(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Municipalities on both sides of the row holdout and of the group holdout (the latter is zero)."""
    rows = _model_rows(spark, root)
    by_rows = rows.join(splits.row_holdout(rows, (ENTITY, PERIOD), test_size, seed), [ENTITY, PERIOD])
    by_groups = rows.join(splits.group_holdout(rows, ENTITY, test_size, seed), ENTITY)
    parts = []
    for scheme, flagged in (("row", by_rows), ("grouped", by_groups)):
        train, test = flagged.filter(~F.col("is_test")), flagged.filter(F.col("is_test"))
        parts.append(
            splits.split_overlap(train, test, ENTITY).agg(F.count(F.lit(1)).alias("n_shared")).select(
                F.lit(scheme).alias("scheme"), "n_shared",
                test.select(F.count_distinct(ENTITY)).scalar().alias("n_test_entities"),
            )
        )
    return _union(parts)
