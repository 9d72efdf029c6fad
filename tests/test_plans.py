"""Job-level checks on the small tables."""

from __future__ import annotations

from panelcast.plans import reporting


def test_grouped_holdout_shares_no_municipality(spark, small_dir):
    got = {r.scheme: r for r in reporting.holdout_overlap(spark, small_dir).collect()}
    assert got["grouped"].n_shared == 0
    assert got["row"].n_shared > 0
    assert got["grouped"].n_test_entities >= 1


def test_forecasts_recover_a_planted_line(spark):
    import pytest

    from panelcast.operators.forecast import changepoint_forecast, linear_trend_forecast

    # Made-up series: one municipality growing by exactly 7 pupils a year, one with a single year.
    rows = [("35001", 2014 + i, 100.0 + 7 * i) for i in range(8)] + [("35002", 2020, 50.0)]
    panel = spark.createDataFrame(rows, "code_insee string, rentree int, t double")
    lines = {(r.code_insee, r.rentree): r for r in linear_trend_forecast(panel, "t", 5).collect()}
    assert ("35002", 2020) not in lines
    assert lines[("35001", 2026)].kind == "forecast"
    assert lines[("35001", 2026)].value == pytest.approx(100.0 + 7 * 12)
    assert lines[("35001", 2014)].slope == pytest.approx(7.0)
    trend = {(r.code_insee, r.rentree): r for r in changepoint_forecast(panel, "t", 5).collect()}
    future = trend[("35001", 2026)]
    assert future.kind == "forecast" and future.yhat == pytest.approx(184.0, rel=1e-3)
    assert future.yhat_lower <= future.yhat <= future.yhat_upper


def test_permutation_shap_is_exact_for_a_linear_model(spark):
    import numpy as np
    import pytest

    from panelcast.operators.explain import permutation_shap
    from panelcast.operators.linear import LinearModel
    from panelcast.operators.models import FittedModel

    rng = np.random.default_rng(3)
    rows = [(f"c{i}", 2020, *map(float, rng.normal(size=3))) for i in range(12)]
    df = spark.createDataFrame(rows, "code_insee string, rentree int, a double, b double, c double")
    beta = np.array([2.0, -1.0, 0.5])
    model = FittedModel("linear_regression", {}, ["a", "b", "c"], "y", linear=LinearModel(["a", "b", "c"], 3.0, beta))
    out = permutation_shap(df, model, ["code_insee", "rentree"], background=12).collect()
    mean = np.array([[r[2], r[3], r[4]] for r in rows]).mean(axis=0)
    x = {r[0]: np.array(r[2:]) for r in rows}
    for r in out:
        j = ["a", "b", "c"].index(r.feature)
        assert r.shap_value == pytest.approx(beta[j] * (x[r.code_insee][j] - mean[j]), abs=1e-9)


def test_panel_is_the_same_under_any_partitioning(spark, small_dir):
    import os

    from panelcast.operators.panel import build_panel
    from panelcast.sources import loaders

    def raw(name, parts):
        return spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(parts)

    def panel(parts):
        munis = loaders.load_municipalities(raw("municipalities", parts))
        aliases = raw("name_aliases", parts)
        return build_panel(
            loaders.load_schools(raw("school_enrolment", parts), munis, aliases), munis,
            loaders.load_municipal_stats(raw("municipal_stats", parts)), loaders.load_sales(raw("property_sales", parts), aliases),
            loaders.load_permits(raw("building_permits", parts), aliases), raw("parcel_dwellings", parts), raw("buildings", parts),
        )

    one = sorted(map(tuple, panel(1).collect()), key=str)
    many = sorted(map(tuple, panel(13).collect()), key=str)
    assert len(one) == len(many) > 0
    for a, b in zip(one, many):
        assert a[:2] == b[:2] and all(x == y or abs(x - y) < 1e-9 for x, y in zip(a[2:], b[2:]) if x is not None)


def test_tree_contributions_add_up_to_the_fitted_models_prediction(spark):
    import numpy as np
    import pytest

    from panelcast.operators.explain import global_importance, local_explanation, tree_shap
    from panelcast.operators.models import fit_model

    # Made-up rows for the test: the target follows features a and b, and c is constant.
    rng = np.random.default_rng(3)
    a, b = rng.uniform(0, 1, 80), rng.uniform(0, 1, 80)
    df = spark.createDataFrame([(i, float(p), float(q), 1.0, float(10 * p + 3 * (q > 0.5))) for i, (p, q) in enumerate(zip(a, b))],
                               "id int, a double, b double, c double, y double")
    model = fit_model(df, ["a", "b", "c"], "y", "gradient_boosting", {"n_estimators": 5, "max_depth": 3})
    found = tree_shap(df, model, ["id"]).cache()
    own = {r.id: r.p for r in model.transform(df, "p").collect()}
    sums = {}
    for r in found.collect():
        sums[r.id] = sums.get(r.id, r.base_value) + r.shap_value
        assert r.prediction == own[r.id]
        assert r.feature != "c" or r.shap_value == 0
    assert sums == pytest.approx(own)
    assert [r.feature for r in global_importance(found).collect()] == ["a", "b", "c"]
    one = local_explanation(tree_shap(df.filter("id = 7"), model, ["id"]), {"id": 7}).collect()
    assert len(one) == 3 and abs(one[0].shap_value) >= abs(one[1].shap_value) >= abs(one[2].shap_value)
