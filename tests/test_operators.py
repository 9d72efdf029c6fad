"""Operator tests on small frames built here, including odd rows (nulls, repeats, ties)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions import columns as C
from panelcast.functions.distributions import chi2_sf, f_sf, norm_ppf, norm_sf
from panelcast.operators import features as feat
from panelcast.operators import reports, splits
from panelcast.operators.forecast import changepoint_forecast
from panelcast.operators.linear import fit_linear
from panelcast.operators.trees import r2_sums
from panelcast.operators.ranking import global_rank
from panelcast.operators.scoring import housing_impact, validate_projects
from panelcast.operators.splits import _class_schedule
from panelcast.operators.validation import regression_metrics


def test_num_parses_only_clean_numbers(spark):
    vals = ["12", " 3.7\t", "-4", "+5.0", "1,5", "NaN", "n/a", "1d", "", None, "12.", ".5", "80m2"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    got = [r[0] for r in df.select(C.num("x")).collect()]
    assert got == [12.0, 3.7, -4.0, 5.0, None, None, None, None, None, None, None, None, None]


def test_num_to_int_truncates_toward_zero(spark):
    df = spark.createDataFrame([("3.7",), ("-3.7",), ("x",), (None,)], "x string")
    assert [r[0] for r in df.select(C.num_to_int("x", 0)).collect()] == [3, -3, 0, 0]


def test_pad_code_pads_and_never_truncates(spark):
    df = spark.createDataFrame([("5512",), (" 35238 ",), ("123456",), (None,), ("\t7\t",)], "x string")
    assert [r[0] for r in df.select(C.pad_code("x")).collect()] == ["05512", "35238", "123456", None, "00007"]


def test_school_type_keywords(spark):
    names = ["Ecole maternelle X", "ECOLE ELEMENTAIRE Y", "École élémentaire Z", None, "GROUPE SCOLAIRE"]
    df = spark.createDataFrame([(n,) for n in names], "x string")
    assert [r[0] for r in df.select(C.school_type("x")).collect()] == [
        "MATERNELLE", "ELEMENTAIRE", "PRIMAIRE", "PRIMAIRE", "PRIMAIRE"]


def test_py_round_matches_python(spark):
    rnd = random.Random(1)
    vals = [rnd.uniform(-1000, 1000) for _ in range(300)] + [0.175, 2.675, 0.125, 0.525, 1234567.125]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(C.py_round("x", 2)).collect()]
    assert got == [round(v, 2) for v in vals]


def test_day_first_dates(spark):
    df = spark.createDataFrame([("1/2/2020",), ("31/02/2019",), ("2019-02-03",), ("",), (None,)], "x string")
    got = [r[0] for r in df.select(C.day_first_date("x")).collect()]
    assert str(got[0]) == "2020-02-01" and got[1:] == [None, None, None, None]


def test_interactions_golden(spark):
    df = spark.createDataFrame(
        [(1000, 20.0, 50, 500.0, 10.0, 100, 400), (2000, 25.0, 100, 600.0, 12.0, 200, 800), (0, None, 5, 1.0, 1.0, 0, 0)],
        "population long, pop_0_14_pct double, nb_permis_logements long, densite double, natalite double, "
        "log_collectif long, log_individuel long",
    )
    rows = feat.add_interactions(df).collect()
    r = rows[0]
    assert (r.nb_enfants_0_14, r.taux_croissance_logements, r.densite_natalite, r.pct_collectif) == (200.0, 0.05, 5000.0, 0.2)
    odd = rows[2]
    assert odd.nb_enfants_0_14 is None and odd.taux_croissance_logements == 5.0 and odd.pct_collectif == 0.0


def test_target_encode_golden(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("B", 3.0), ("B", 4.0), ("C", 5.0), ("D", None)],
                               "code_insee string, t double")
    got = {r.code_insee: r.encoded for r in feat.target_encode(df, "t").collect()}
    assert got == pytest.approx({"A": 2.75, "B": 37 / 12, "C": 35 / 11, "D": None})
    df2 = spark.createDataFrame([("35238", 10.0), ("35238", 20.0), ("35001", 30.0)], "code_insee string, t double")
    got2 = {r.code_insee: r.encoded for r in feat.target_encode(df2, "t").collect()}
    assert got2["35238"] == pytest.approx(230 / 12)


def test_target_encode_train_only_gives_unseen_codes_the_mean(spark):
    df = spark.createDataFrame([("A", 2020, 1.0), ("A", 2021, 3.0), ("B", 2021, 100.0)],
                               "code_insee string, rentree int, t double")
    out = {(r.code_insee, r.rentree): r.encoded
           for r in feat.target_encode_train_only(df, "t", F.col("rentree") <= 2020).collect()}
    assert out[("B", 2021)] == pytest.approx(1.0)
    assert out[("A", 2021)] == pytest.approx(1.0)


def test_lag_features_golden_and_no_leak(spark):
    rows = [("X", 2020 + i, float(v), float(v), float(v)) for i, v in enumerate([10, 20, 30, 40])]
    rows += [("Y", 2020, 5.0, 5.0, 5.0)]
    schema = "code_insee string, rentree int, nb_eleves_maternelle double, nb_eleves_elementaire double, nb_classes double"
    df = spark.createDataFrame(rows, schema)
    got = {(r.code_insee, r.rentree): r for r in feat.add_lags(df).collect()}
    assert [got[("X", y)].nb_eleves_maternelle_lag1 for y in range(2020, 2024)] == [None, 10.0, 20.0, 30.0]
    assert got[("X", 2023)].nb_eleves_maternelle_rolling_mean3 == 20.0
    assert got[("X", 2023)].nb_eleves_maternelle_delta1 == 10.0
    changed = spark.createDataFrame(rows[:3] + [("X", 2023, 999.0, 999.0, 999.0)], schema)
    again = {(r.code_insee, r.rentree): r for r in feat.add_lags(changed).collect()}
    assert again[("X", 2023)].nb_eleves_maternelle_lag1 == 30.0


def test_serving_lags_golden(spark):
    rows = [("X", 2020 + i, 100.0 + 10 * i, 200.0 + 10 * i, 10.0 + i) for i in range(4)]
    rows += [("X", 2019, 1.0, 1.0, 1.0), ("Y", 2022, None, 5.0, None)]
    df = spark.createDataFrame(
        rows, "code_insee string, rentree int, nb_eleves_maternelle double, nb_eleves_elementaire double, nb_classes double")
    got = {r.code_insee: r for r in feat.serving_lags(df).collect()}
    x = got["X"]
    assert (x.nb_eleves_maternelle_lag1, x.nb_eleves_maternelle_lag2, x.nb_eleves_maternelle_lag3) == (130.0, 120.0, 110.0)
    assert x.nb_eleves_maternelle_rolling_mean3 == 120.0 and x.nb_eleves_maternelle_delta1 == 10.0
    y = got["Y"]
    assert y.nb_eleves_maternelle_lag1 == 0.0 and y.nb_eleves_elementaire_lag1 == 5.0
    assert y.nb_eleves_elementaire_rolling_mean3 == 5.0 and y.nb_eleves_elementaire_delta1 == 0.0


def test_global_rank_matches_sorting(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randint(0, 20), rnd.choice(["a", "b", None])) for i in range(500)]
    df = spark.createDataFrame(data, "id int, v int, g string")
    ranked = {r.id: r.rk for r in global_rank(df, ["v", "id"], "rk", num_partitions=7).collect()}
    expected = {row[0]: i + 1 for i, row in enumerate(sorted(data, key=lambda r: (r[1], r[0])))}
    assert ranked == expected
    within = {r.id: r.rk for r in global_rank(df, ["v", "id"], "rk", partition_by=["g"], num_partitions=5).collect()}
    for g in ("a", "b", None):
        members = sorted([r for r in data if r[2] == g], key=lambda r: (r[1], r[0]))
        assert [within[r[0]] for r in members] == list(range(1, len(members) + 1))


def _greedy(sizes: dict, k: int) -> dict:
    order = sorted(sizes, key=lambda c: (-sizes[c], c))
    loads = [0] * k
    out = {}
    for c in order:
        f = min(range(k), key=lambda j: (loads[j], j))
        out[c] = f
        loads[f] += sizes[c]
    return out


def test_class_schedule_matches_greedy():
    rnd = random.Random(5)
    for _ in range(200):
        k = rnd.randint(1, 6)
        sizes = {f"c{i:03d}": rnd.randint(1, 12) for i in range(rnd.randint(1, 60))}
        expected = _greedy(sizes, k)
        loads = [0] * k
        got = {}
        for s in sorted(set(sizes.values()), reverse=True):
            members = sorted(c for c in sizes if sizes[c] == s)
            prefix, cycle, new_loads = _class_schedule(loads, s, len(members))
            for t, c in enumerate(members):
                got[c] = prefix[t] if t < len(prefix) else cycle[(t - len(prefix)) % k]
            loads = new_loads
        assert got == expected


def test_group_kfold_matches_greedy(spark):
    rnd = random.Random(8)
    rows = [(f"m{i:02d}", y) for i in range(23) for y in range(rnd.randint(1, 9))]
    df = spark.createDataFrame(rows, "code_insee string, rentree int")
    got = {r.code_insee: r.fold for r in splits.group_kfold(df, "code_insee", 5).collect()}
    sizes = {}
    for c, _ in rows:
        sizes[c] = sizes.get(c, 0) + 1
    assert got == _greedy(sizes, 5)


def test_group_holdout_sizes(spark):
    df = spark.createDataFrame([(c, i) for c in "ABCD" for i in range(2)], "code_insee string, val int")
    out = splits.group_holdout(df, "code_insee", 0.5, 42).collect()
    assert sum(r.is_test for r in out) == 2 and len(out) == 4


def test_row_splits_sizes(spark):
    df = spark.createDataFrame([(f"c{i % 7}", i) for i in range(103)], "code_insee string, rentree int")
    hold = splits.row_holdout(df, ("code_insee", "rentree"), 0.2, 42).collect()
    assert sum(r.is_test for r in hold) == math.ceil(103 * 0.2)
    folds = splits.row_kfold(df, ("code_insee", "rentree"), 5, 42).collect()
    counts = sorted([sum(1 for r in folds if r.fold == f) for f in range(5)], reverse=True)
    assert counts == [21, 21, 21, 20, 20]
    again = splits.row_kfold(df.repartition(5), ("code_insee", "rentree"), 5, 42).collect()
    assert {(r.code_insee, r.rentree): r.fold for r in folds} == {(r.code_insee, r.rentree): r.fold for r in again}


def test_r2_of_zero_model_per_group(spark):
    y = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    df = spark.createDataFrame([(v, 0.0, g) for v, g in zip(y, [1, 1, 2, 2, 3, 3])], "y double, prediction double, g int")
    got = {r.g: r.r2 for r in r2_sums(df, "y", group="g").collect()}
    assert got == pytest.approx({1: -9.0, 2: -49.0, 3: -121.0})


def test_regression_metrics_golden(spark):
    m = regression_metrics(spark.createDataFrame([(100.0, 110.0), (200.0, 180.0)], "y double, prediction double"), "y").first()
    assert m.mape == pytest.approx(10.0)
    m0 = regression_metrics(spark.createDataFrame([(0.0, 1.0), (0.0, 2.0)], "y double, prediction double"), "y").first()
    assert m0.mape == 0.0
    perfect = regression_metrics(spark.createDataFrame([(v, v) for v in (1.0, 2.0, 3.0)], "y double, prediction double"), "y").first()
    assert (perfect.rmse, perfect.mae, perfect.r2) == (0.0, 0.0, 1.0)


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3)) * [1.0, 100.0, 0.01]
    y = 3 + x @ [2.0, -0.5, 40.0] + rng.normal(size=200)
    df = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, y double")
    model = fit_linear(df, ["a", "b", "c"], "y")
    design = np.column_stack([np.ones(200), x])
    expected = np.linalg.lstsq(design, y, rcond=None)[0]
    assert [model.intercept, *model.coef] == pytest.approx(list(expected), rel=1e-8)
    alpha = 1.0
    z = (x - x.mean(0)) / x.std(0)
    b = np.linalg.solve(z.T @ z + alpha * np.eye(3), z.T @ (y - y.mean()))
    ridge = fit_linear(df, ["a", "b", "c"], "y", alpha)
    assert list(ridge.coef) == pytest.approx(list(b / x.std(0)), rel=1e-8)


def test_distribution_tails():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(15.50731305586545, 8) == pytest.approx(0.05, abs=1e-9)
    assert f_sf(2.0859634472658648 ** 2, 1, 20) == pytest.approx(0.05, abs=1e-8)
    assert norm_ppf(0.975) == pytest.approx(1.959963984540054, abs=1e-8)
    assert norm_sf(1.959963984540054) == pytest.approx(0.025, abs=1e-12)


def test_housing_impact_golden(spark):
    # Invented projects: (id, code, surface, rooms, dwellings).
    rows = [(1, "35238", 80.0, 4, 10), (2, "35238", 200.0, 4, 1), (3, "35238", 0.0, 0, 1), (4, "35238", 80.0, 8, 1),
            (5, "35238", 40.0, 4, 1), (6, "35238", 80.0, 4, 1)]
    df = spark.createDataFrame(rows, "projet_id long, code_insee string, surface_m2 double, nb_pieces int, nb_logements int")
    got = {r.projet_id: r for r in housing_impact(df).collect()}
    assert (got[1].enfants_estimes, got[1].maternelle_estimee, got[1].elementaire_estimee, got[1].classes_supplementaires) == (3.5, 1.57, 1.93, 0.14)
    assert [got[i].enfants_estimes for i in (2, 3, 4)] == [0.7, 0.35, round(1 * 0.35 * 1.0 * 1.5, 2)]
    assert got[5].enfants_estimes == 0.17
    assert (got[6].enfants_estimes, got[6].maternelle_estimee, got[6].elementaire_estimee, got[6].classes_supplementaires) == (0.35, 0.16, 0.19, 0.01)


def test_validate_projects_reasons(spark):
    rows = [(1, "35238", 80.0, 4, 1), (2, None, -1.0, 0, None), (3, "99999", 50.0, 2, 1)]
    df = spark.createDataFrame(rows, "projet_id long, code_insee string, surface_m2 double, nb_pieces int, nb_logements int")
    got = {r.projet_id: (r.is_valid, r.reasons) for r in validate_projects(df).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["code_insee", "surface_m2", "nb_pieces", "nb_logements"])
    assert got[3] == (True, [])


def test_shapiro_wilk_published_example(spark):
    from panelcast.operators.diagnostics import shapiro_wilk

    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = spark.createDataFrame([(float(w),) for w in weights], "x double")
    out = shapiro_wilk(df, "x")
    assert out["statistic"] == pytest.approx(0.7888, abs=2e-3)
    assert 0.003 < out["p_value"] < 0.008
    normalish = spark.createDataFrame([(float(v),) for v in np.random.default_rng(1).normal(size=400)], "x double")
    assert shapiro_wilk(normalish, "x")["p_value"] > 0.05


def test_expanding_backtest_fold_boundaries(spark):
    from panelcast.operators.validation import expanding_backtest

    # Made-up panel: 6 years x 9 municipalities with a linear target.
    rows = [(f"c{c}", 2015 + y, float(c + y), float(2 * (c + y) + 1)) for c in range(9) for y in range(6)]
    df = spark.createDataFrame(rows, "code_insee string, rentree int, x double, t double")
    folds = expanding_backtest(df, ["x"], "t", family="linear_regression")
    n, k = 54, 4
    t = n // (k + 1)
    assert [f["n_test"] for f in folds] == [t] * k
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    for f in folds:
        lo = n - (k - f["fold"]) * t
        hi = n - (k - f["fold"] - 1) * t - 1
        assert (f["test_start"], f["test_end"]) == (ordered[lo][1], ordered[hi][1])
        assert (f["train_start"], f["train_end"]) == (ordered[0][1], ordered[lo - 1][1])
        assert f["r2"] == pytest.approx(1.0)


def test_tree_contributions_match_brute_force_shapley():
    import itertools

    from panelcast.operators.explain import expected_value, tree_contributions

    # Hand-built tree on three features: node arrays with children, split feature, threshold, leaf value, cover.
    tree = {
        "left": np.array([1, 3, 5, -1, -1, -1, -1]),
        "right": np.array([2, 4, 6, -1, -1, -1, -1]),
        "feature": np.array([0, 1, 2, -1, -1, -1, -1]),
        "threshold": np.array([0.5, 1.5, -0.5, 0, 0, 0, 0]),
        "value": np.array([0.0, 0.0, 0.0, 10.0, 20.0, -5.0, 7.0]),
        "cover": np.array([100.0, 60.0, 40.0, 45.0, 15.0, 10.0, 30.0]),
    }

    def value(x, known):
        def walk(node):
            if tree["left"][node] < 0:
                return tree["value"][node]
            d = tree["feature"][node]
            left, right = tree["left"][node], tree["right"][node]
            if d in known:
                return walk(left if x[d] <= tree["threshold"][node] else right)
            c = tree["cover"]
            return (c[left] * walk(left) + c[right] * walk(right)) / c[node]
        return walk(0)

    p = 3
    for x in (np.array([0.0, 2.0, 1.0]), np.array([1.0, 1.0, -1.0]), np.array([0.5, 1.5, -0.5])):
        phi = np.zeros(p)
        tree_contributions(x, tree, phi)
        exact = np.zeros(p)
        for j in range(p):
            others = [k for k in range(p) if k != j]
            for size in range(p):
                for subset in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(p - size - 1) / math.factorial(p)
                    exact[j] += w * (value(x, set(subset) | {j}) - value(x, set(subset)))
        assert phi == pytest.approx(exact, abs=1e-12)
        assert expected_value(tree) + phi.sum() == pytest.approx(value(x, {0, 1, 2}), abs=1e-12)


def test_history_of_an_unknown_code_is_an_error(spark):
    df = spark.createDataFrame([("A", 2021, 1.0, 2.0, 3.0, 4.0), ("A", 2020, 5.0, 6.0, 7.0, 8.0)],
                               "code_insee string, rentree int, nb_classes double, nb_eleves_total double, "
                               "nb_eleves_maternelle double, nb_eleves_elementaire double")
    assert [r.rentree for r in reports.entity_history(df, "A").collect()] == [2020, 2021]
    with pytest.raises(Exception, match="no enrolment history"):
        reports.entity_history(df, "B").collect()


def test_changepoint_forecast_skips_series_without_values(spark):
    df = spark.createDataFrame([("1", 2020 + i, float(i)) for i in range(6)] + [("2", 2020 + i, None) for i in range(6)],
                               "code_insee string, rentree int, t double")
    assert {r.code_insee for r in changepoint_forecast(df, "t").collect()} == {"1"}
