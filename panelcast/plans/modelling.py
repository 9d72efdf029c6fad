"""Model jobs over a folder of raw tables: fits, validation, diagnostics, selection, scoring."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import diagnostics, splits, training, validation
from panelcast.operators import features as feat
from panelcast.operators import scoring as scoring_ops
from panelcast.operators.linear import fit_linear as fit_linear_model
from panelcast.operators.models import FAMILIES, fit_tree_models, run_parallel, tree_fit
from panelcast.operators.trees import held_out_scores, score_models
from panelcast.plans.enrolment import BASE_FEATURES, ENGINEERED_FEATURES, ENTITY, PERIOD, TARGETS
from panelcast.plans.workspace import EnrolmentWorkspace
from panelcast.session import cut_lineage
from panelcast.sources.store import content_key, lasting_store

DEFAULT_TARGET = "nb_eleves_maternelle"
ORDER = (ENTITY, PERIOD)


def model_rows(ws: EnrolmentWorkspace, use_engineering: bool = True, use_lags: bool = False) -> tuple[DataFrame, list[str]]:
    """Feature-matrix rows with every feature and target present, materialised once."""
    rows, feats = feat.feature_matrix(feat.training_rows(ws.panel), use_engineering, use_lags)
    return cut_lineage(rows.dropna(subset=feats + TARGETS)), feats


def _with_group_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    return rows.join(splits.group_kfold(rows, ENTITY, k).select(ENTITY, "fold"), ENTITY)


def fit_linear(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Least-squares coefficients (intercept first) on the eight default features."""
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    model = fit_linear_model(rows, feats, target, 0.0)
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def fit_ridge(spark: SparkSession, root: str, target: str = DEFAULT_TARGET, alpha: float = 1.0) -> DataFrame:
    """Standardised ridge coefficients reported on the original feature scale."""
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    model = fit_linear_model(rows, feats, target, alpha)
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def _fit_trees(spark: SparkSession, root: str, family: str) -> DataFrame:
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    models = fit_tree_models(rows, [tree_fit(family, None, feats, t) for t in TARGETS])
    out = []
    for t, m in zip(TARGETS, models):
        fit = validation.regression_metrics(m.transform(rows), t).first()
        importances = m.trees.importances(len(feats)).tolist()
        out.append((t, family, {k: str(v) for k, v in m.params.items()}, int(fit["n"]), float(fit["r2"]),
                    float(fit["rmse"]), dict(zip(feats, importances))))
    return spark.createDataFrame(
        out, "target string, model_name string, params map<string,string>, n_train bigint, train_r2 double, "
             "train_rmse double, feature_importance map<string,double>"
    )


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (100 trees, depth 8, seed 42) per target: fit quality and feature importances."""
    return _fit_trees(spark, root, "random_forest")


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees (100 stages, depth 4, rate 0.1, seed 42) per target: fit quality and importances."""
    return _fit_trees(spark, root, "gradient_boosting")


def cross_validate(spark: SparkSession, root: str, target: str = DEFAULT_TARGET, k: int = 5) -> DataFrame:
    """Grouped k-fold scores of least squares: per fold and summarised."""
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    scores = validation.cv_scores(_with_group_folds(rows, k), feats, target, "linear_regression")
    summary = validation.summarize_cv(scores)
    out = [(s["fold"], s["train_r2"], s["test_r2"], s["n_test"], summary["mean_train_r2"], summary["mean_test_r2"],
            summary["std_test_r2"], summary["overfit_gap"]) for s in scores]
    return spark.createDataFrame(
        out, "fold int, train_r2 double, test_r2 double, n_test bigint, mean_train_r2 double, mean_test_r2 double, "
             "std_test_r2 double, overfit_gap double"
    )


def _oof_linear(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    return validation.out_of_fold_linear(_with_group_folds(rows, k), feats, TARGETS)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold RMSE, MAE, R^2 and MAPE of least squares per target (grouped 5 folds)."""
    oof = _oof_linear(spark, root)
    return validation.regression_metrics(oof, "y", group="target").select("target", "n", "rmse", "mae", "r2", "mape")


def error_distribution(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Thirty-bin histogram of out-of-fold least-squares errors per target."""
    oof = _oof_linear(spark, root).withColumn("error", F.col("prediction") - F.col("y"))
    return validation.error_histogram(oof, "error", bins, "target")


def _diagnostic_rows(spark: SparkSession, root: str):
    return model_rows(EnrolmentWorkspace(spark, root))


def rainbow_test(spark: SparkSession, root: str) -> DataFrame:
    """Rainbow linearity test of least squares per target."""
    rows, feats = _diagnostic_rows(spark, root)
    out = []
    for t in TARGETS:
        r = diagnostics.rainbow_test(rows, feats, t, ORDER)
        out.append((t, r["statistic"], r["df1"], r["df2"], r["p_value"], r["p_value"] > 0.05))
    return spark.createDataFrame(out, "target string, statistic double, df1 int, df2 int, p_value double, passed boolean")


def breusch_pagan_test(spark: SparkSession, root: str) -> DataFrame:
    """Studentised Breusch-Pagan test of least-squares residuals per target."""
    rows, feats = _diagnostic_rows(spark, root)
    out = []
    for t in TARGETS:
        r = diagnostics.breusch_pagan_test(rows, feats, t)
        out.append((t, r["statistic"], r["df"], r["p_value"], r["p_value"] > 0.05))
    return spark.createDataFrame(out, "target string, statistic double, df int, p_value double, passed boolean")


def shapiro_wilk_test(spark: SparkSession, root: str) -> DataFrame:
    """Shapiro-Wilk normality test of least-squares residuals per target."""
    rows, feats = _diagnostic_rows(spark, root)
    out = []
    for t in TARGETS:
        r = diagnostics.shapiro_wilk(diagnostics.least_squares_residuals(rows, feats, t), "residual")
        out.append((t, r["n"], r["statistic"], r["p_value"], r["p_value"] > 0.05, r["extrapolated"]))
    return spark.createDataFrame(
        out, "target string, n bigint, statistic double, p_value double, passed boolean, extrapolated boolean"
    )


def _leaderboard(spark: SparkSession, rows: DataFrame, feats: list[str]) -> DataFrame:
    if rows.count() < 20:
        raise ValueError("the leaderboard needs at least 20 rows")
    board = training.leaderboard(rows, feats, TARGETS, splits.row_holdout(rows, ORDER, 0.2, 42), ORDER)
    lasting_store(spark).replace(f"leaderboards/{content_key(rows)}", board)
    return board


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Four untuned families x three targets on one seeded 20% row holdout, ranked by R^2."""
    return _leaderboard(spark, *model_rows(EnrolmentWorkspace(spark, root)))


def best_per_target(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard winner per target, from the stored leaderboard of the same rows if there is one."""
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    store, name = lasting_store(spark), f"leaderboards/{content_key(rows)}"
    board = store.read(name) if store.current_version(name) else _leaderboard(spark, rows, feats)
    return training.best_per_target(board)


def validation_curve(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Train and test R^2 of boosted trees after 10 to 300 stages of one fit (group holdout)."""
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    flagged = rows.join(splits.group_holdout(rows, ENTITY, 0.2, 42), ENTITY)
    stages = [10, 25, 50, 100, 150, 200, 300]
    fit = tree_fit("gradient_boosting", {"n_estimators": max(stages)}, feats, target, ("is_test", True))
    trees = fit_tree_models(flagged, [fit])[0].trees
    scores = score_models(flagged, [fit] * len(stages), [replace(trees, roots=trees.roots[:s]) for s in stages])
    out = [(s, split, score[f"{split}_r2"]) for split in ("train", "test") for s, score in zip(stages, scores)]
    return spark.createDataFrame(out, "n_estimators int, split string, r2 double")


def compare_cv_schemes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Shuffled row folds against grouped folds for boosted trees (200 stages) per target."""
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    shuffled = splits.row_kfold(rows, ORDER, k, 42).withColumnRenamed("fold", "shuffled")
    grouped = splits.group_kfold(rows, ENTITY, k).select(ENTITY, F.col("fold").alias("grouped"))
    folded = cut_lineage(rows.join(shuffled, list(ORDER)).join(grouped, ENTITY))
    params = {"n_estimators": 200, "max_depth": 4, "learning_rate": 0.1}
    cases = [(t, s) for t in TARGETS for s in ("shuffled", "grouped")]
    fits = [tree_fit("gradient_boosting", params, feats, t, (s, f)) for t, s in cases for f in range(k)]
    scores = held_out_scores(folded, fits)
    out = []
    for i, case in enumerate(cases):
        r = validation.summarize_cv(scores[i * k:(i + 1) * k])
        out.append((*case, r["mean_train_r2"], r["mean_test_r2"], r["std_test_r2"], r["overfit_gap"]))
    return spark.createDataFrame(
        out, "target string, scheme string, mean_train_r2 double, mean_test_r2 double, std_test_r2 double, "
             "overfit_gap double"
    )


def expanding_backtest(spark: SparkSession, root: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Expanding-window backtest of boosted trees over rows sorted by school year."""
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    folds = validation.expanding_backtest(rows, feats, target, "gradient_boosting")
    return spark.createDataFrame(
        [(f["fold"], f["train_start"], f["train_end"], f["test_start"], f["test_end"], f["r2"], f["mae"], f["n_test"])
         for f in folds],
        "fold int, train_start int, train_end int, test_start int, test_end int, r2 double, mae double, n_test bigint",
    )


def _encoded_per_fold(folded: DataFrame, k: int, smoothing: float = 10.0) -> DataFrame:
    """Add ``te_<target>_<fold>``: the municipality's smoothed target mean over all other folds."""
    fitted = {f"te_{t}_{f}": F.when(F.col("fold") != f, F.col(t).cast("double")) for t in TARGETS for f in range(k)}
    overall = folded.agg(*[F.avg(v).alias(name) for name, v in fitted.items()]).first()
    per_entity = folded.groupBy(ENTITY).agg(*[
        ((F.coalesce(F.sum(v), F.lit(0.0)) + smoothing * overall[name]) / (F.count(v) + smoothing)).alias(name)
        for name, v in fitted.items()])
    return folded.join(per_entity, ENTITY)


def feature_set_ablation(spark: SparkSession, root: str, k: int = 5, min_rows: int = 20) -> DataFrame:
    """Five-fold R^2 of boosted trees per target and feature set, with and without lags."""
    ws = EnrolmentWorkspace(spark, root)
    base_rows = cut_lineage(feat.add_interactions(feat.training_rows(ws.panel)))
    lagged = feat.add_lags(base_rows)
    lag_names = feat.lag_feature_names()
    sets = {"base": list(BASE_FEATURES), "engineered": list(ENGINEERED_FEATURES), "encoded": list(ENGINEERED_FEATURES)}
    shared = base_rows.dropna(subset=ENGINEERED_FEATURES + TARGETS)
    plans = [(name, shared, cols) for name, cols in sets.items()]
    plans += [(f"{name}+lags", lagged.dropna(subset=cols + lag_names + TARGETS), cols + lag_names) for name, cols in sets.items()]
    params = {"n_estimators": 100, "max_depth": 4, "learning_rate": 0.1}

    def evaluate(name, data, cols):
        folded = cut_lineage(_encoded_per_fold(data.join(splits.row_kfold(data, ORDER, k, 42), list(ORDER)), k))
        n = folded.count()
        if n < min_rows:
            return []
        fits = [tree_fit("gradient_boosting", params, cols + ([f"te_{t}_{f}"] if name.startswith("encoded") else []), t, ("fold", f))
                for t in TARGETS for f in range(k)]
        scores = held_out_scores(folded, fits)
        summaries = [validation.summarize_cv(scores[i * k:(i + 1) * k]) for i in range(len(TARGETS))]
        return [(t, name, n, r["mean_test_r2"], r["std_test_r2"]) for t, r in zip(TARGETS, summaries)]

    results = [row for found in run_parallel([(lambda p=p: evaluate(*p)) for p in plans]) for row in found]
    return spark.createDataFrame(results, "target string, feature_set string, n_rows bigint, r2_mean double, r2_std double")


def entity_errors(spark: SparkSession, root: str, target: str = DEFAULT_TARGET, k: int = 5) -> DataFrame:
    """Out-of-fold boosted-tree errors per municipality, worst MAPE first."""
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    oof = validation.out_of_fold(_with_group_folds(rows, k), feats, target, "gradient_boosting",
                                 {"n_estimators": 100, "max_depth": 4, "learning_rate": 0.1})
    err = F.col("prediction") - F.col(target)
    per = oof.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(100.0 * F.abs(err) / F.greatest(F.col(target), F.lit(1.0))).alias("mape"),
    )
    return per.withColumn("hard", F.col("mape") > 15).orderBy(F.desc("mape"), F.asc(ENTITY))


def random_search(spark: SparkSession, root: str, target: str = DEFAULT_TARGET, n_iter: int = 20,
                  k: int = 5) -> DataFrame:
    """Seeded random search per family over grouped folds."""
    rows, feats = model_rows(EnrolmentWorkspace(spark, root))
    folded = cut_lineage(_with_group_folds(rows, k))
    out = []
    for family in FAMILIES:
        params, score, history = training.random_search(folded, feats, target, family, n_iter, 42)
        out.append((target, family, {k2: str(v) for k2, v in params.items()}, score, len(history)))
    return spark.createDataFrame(
        out, "target string, model_name string, best_params map<string,string>, mean_test_r2 double, n_sampled int"
    )


def _training_input(ws: EnrolmentWorkspace, setting: str) -> tuple[DataFrame, list[str], dict]:
    """Rows, features and training options of a named setting."""
    if setting == "plain":
        rows, feats = model_rows(ws, use_engineering=False)
        return rows, feats, {"grouped": False, "flags": {"use_engineering": False}}
    rows, feats = model_rows(ws, use_lags=setting == "lags")
    if setting == "latest_year":
        newest = feat.training_rows(ws.panel).select(F.max(PERIOD)).first()[0]
        rows = rows.filter(F.col(PERIOD) == newest)
    return rows, feats, {"flags": {"use_lags": setting == "lags"}}


def _models_name(rows: DataFrame, setting: str, n_iter: int) -> str:
    return f"models/{setting}/{content_key(rows)}-{n_iter}"


def _train(ws: EnrolmentWorkspace, setting: str, n_iter: int) -> tuple[DataFrame, str]:
    """Train into a new folder of the lasting store and add the run to the history; selection table and folder."""
    rows, feats, options = _training_input(ws, setting)
    store, name = lasting_store(ws.spark), _models_name(rows, setting, n_iter)
    version = store.new_version()
    folder = f"{store.root}/{name}/v={version}"
    selection = training.train_and_select(rows, feats, TARGETS, folder, n_iter=n_iter, **options)
    store.append("model_runs", training.read_runs(ws.spark, folder))
    store.commit(name, version)
    return selection, folder


def model_store(spark: SparkSession, root: str, n_iter: int = 20, setting: str = "standard") -> str:
    """Folder of the newest models trained on the rows that ``root`` gives now; trains them if there are none."""
    ws = EnrolmentWorkspace(spark, root)
    store, name = lasting_store(spark), _models_name(_training_input(ws, setting)[0], setting, n_iter)
    version = store.current_version(name)
    return f"{store.root}/{name}/v={version}" if version else _train(ws, setting, n_iter)[1]


def train_and_select(spark: SparkSession, root: str, n_iter: int = 20) -> DataFrame:
    """Tune, gate, score and save one model per target; the selection table."""
    return _train(EnrolmentWorkspace(spark, root), "standard", n_iter)[0].drop("selection_score")


def compare_training_options(spark: SparkSession, root: str, n_iter: int = 20) -> DataFrame:
    """Winners under other training options: plain folds and base features, the newest school year alone, lag features."""
    ws, found = EnrolmentWorkspace(spark, root), None
    for setting, flags in (("plain", (False, False, False)), ("latest_year", (True, True, False)), ("lags", (True, True, True))):
        named = dict(zip(("use_engineering", "use_spatial_cv", "use_lags"), map(F.lit, flags)))
        selected = _train(ws, setting, n_iter)[0].withColumns({"setting": F.lit(setting), **named})
        found = selected if found is None else found.unionByName(selected)
    return found.select("setting", "target", "model_name", "selection_score", "test_rmse", "test_mae", "test_r2", "test_mape",
                        "n_samples", "use_engineering", "use_spatial_cv", "use_lags", "features")


def model_catalog(spark: SparkSession, root: str, n_iter: int = 20) -> DataFrame:
    """The saved models with metadata."""
    catalog, _ = training.load_catalog(spark, model_store(spark, root, n_iter), TARGETS, BASE_FEATURES)
    return catalog


def experiment_runs(spark: SparkSession, root: str, n_iter: int = 20) -> DataFrame:
    """Run history: parameters and metrics of every (target, candidate) of every training so far."""
    model_store(spark, root, n_iter)
    return lasting_store(spark).read_appended("model_runs")


def _entity_scores(spark: SparkSession, root: str, setting: str = "standard") -> DataFrame:
    ws = EnrolmentWorkspace(spark, root)
    _, models = training.load_catalog(spark, model_store(spark, root, setting=setting), TARGETS, BASE_FEATURES)
    latest = feat.latest_features(ws.panel, ws.municipalities)
    year = ws.panel.select(F.max(PERIOD) + 1).scalar()
    cold = feat.cold_start_features(ws.municipalities, ws.stats, ws.sales, ws.permits, ws.panel, year)
    serving = scoring_ops.serving_table(latest, cold, ws.panel, models)
    return scoring_ops.score_entities(ws.municipalities, serving, models)


def next_year_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's predicted pupils and classes for the school year after its newest, from lag models.

    The forecast is also stored as ``previsions_rentree``.
    """
    scores = _entity_scores(spark, root, "lags")
    panel = EnrolmentWorkspace(spark, root).panel
    total = F.col("nb_eleves_maternelle") + F.col("nb_eleves_elementaire")
    newest = panel.groupBy(ENTITY).agg(F.max(PERIOD).alias("last_rentree"), F.max_by(total, PERIOD).alias("last_total"))
    forecast = newest.join(scores, ENTITY).select(
        ENTITY, "nom_commune", "last_rentree", "last_total", "pred_maternelle", "pred_elementaire", "pred_classes",
        "pred_total", (F.col("pred_total") - F.col("last_total")).alias("change"))
    return lasting_store(spark).store("previsions_rentree", forecast)[0]


def score_entities(spark: SparkSession, root: str) -> DataFrame:
    """Predicted preschool, elementary and class counts for every municipality."""
    return _entity_scores(spark, root)


def validate_projects(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded project with the rules it breaks.

    Valid projects go to the stored table ``projets_valides``, the others with
    their reasons to ``projets_rejetes``.
    """
    checked = cut_lineage(scoring_ops.validate_projects(EnrolmentWorkspace(spark, root).projects))
    store = lasting_store(spark)
    store.replace("projets_valides", checked.filter("is_valid").drop("is_valid", "reasons"))
    store.replace("projets_rejetes", checked.filter("NOT is_valid").drop("is_valid"))
    return checked.select("projet_id", "is_valid", "reasons")


def housing_impact(spark: SparkSession, root: str) -> DataFrame:
    """Estimated children, pupils and classes added by each valid project."""
    checked = scoring_ops.validate_projects(EnrolmentWorkspace(spark, root).projects)
    return scoring_ops.housing_impact(checked.filter(F.col("is_valid"))).select(
        "projet_id", "enfants_estimes", "maternelle_estimee", "elementaire_estimee", "classes_supplementaires"
    )


def score_projects(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Scored valid projects: impact plus the municipality's predicted enrolment.

    They are stored as ``projets_scores``, and rejected projects with their
    reasons as ``projets_rejetes``.
    """
    scores = cut_lineage(_entity_scores(spark, root))
    scored, rejected = scoring_ops.score_projects(EnrolmentWorkspace(spark, root).projects, scores, strict)
    store = lasting_store(spark)
    store.replace("projets_rejetes", rejected)
    return store.store("projets_scores", scored)[0]
