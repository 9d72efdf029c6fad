"""Planning reports and tree ensembles against values worked out by hand."""

from __future__ import annotations

import pickle
import tempfile

import numpy as np
import pytest

from panelcast.operators import planning, trees
from panelcast.operators.models import FittedModel, fit_model, fit_tree_models, tree_fit


def test_cohort_ratio_and_projection(spark):
    # Made-up school: CP 20 then 30 pupils, CE1 10 then 18.
    rows = [("35001", 2020, 20.0, 10.0, None, None, None), ("35001", 2021, 30.0, 18.0, None, None, None)]
    schools = spark.createDataFrame(rows, "code_insee string, rentree int, " + ", ".join(f"nb_eleves_{g} double" for g in planning.GRADES))
    got = {r.grade: r for r in planning.cohort_projection(schools).collect()}
    assert (got["CE1"].n_pairs, got["CE1"].ratio, got["CE1"].rentree) == (1, pytest.approx(0.9), 2022)
    assert got["CE1"].projected == pytest.approx(27.0)
    assert (got["CM2"].n_pairs, got["CM2"].ratio, got["CM2"].projected) == (0, None, None)


def test_repeated_school_rows_are_bounded(spark):
    # Made-up schools: A twice with different counts, B once, C without a count.
    rows = [("A", 10.0), ("A", 14.0), ("B", 5.0), ("C", None)]
    schools = spark.createDataFrame([(2020, "35001", *r) for r in rows], "rentree int, code_insee string, numero_ecole string, nb_eleves_total double")
    assert tuple(planning.school_double_counts(schools).first()) == (2020, "35001", 4, 3, 1, 1, 29.0, 15.0, 19.0)


def test_median_price_and_change(spark):
    rows = [("35001", 2020, 1, 10.0), ("35001", 2020, 1, 20.0), ("35001", 2020, 2, None), ("35001", 2021, 3, 30.0), ("35001", None, 4, 7.0)]
    sales = spark.createDataFrame(rows, "code_insee string, annee int, idmutation long, prix_bati_m2 double")
    got = {r.annee: r for r in planning.sale_price_trends(sales).collect()}
    assert (got[2020].n_ventes, got[2020].n_lignes, got[2020].prix_median, got[2020].evolution_pct) == (2, 3, 15.0, None)
    assert got[2021].evolution_pct == pytest.approx(100.0)
    assert (got[None].prix_median, got[None].evolution_pct) == (7.0, None)


def test_parcels_are_compared_with_buildings(spark):
    parcels = spark.createDataFrame([("35001A", 2), ("35001A", 1), ("35001B", None)], "parcelle string, nb_logement int")
    buildings = spark.createDataFrame([("35001A", 4), ("35001C", 1), (None, 9)], "parcelle string, nb_logement int")
    towns = spark.createDataFrame([("35001", "Ville")], "code_insee string, nom_commune string")
    got = {r.code_insee: tuple(r)[1:] for r in planning.housing_stock_check(parcels, buildings, towns).collect()}
    assert got == {"35001": ("Ville", 1, 1, 1, 1, 3, 5, 2), None: (None, 0, 0, 0, 0, None, 9, 1)}


def test_permits_of_the_year_before_explain_the_change(spark):
    import datetime

    # Made-up panel: pupils grow by twice the dwellings permitted a year earlier.
    dwellings, total, rows = [3, 1, 4, 1, 5], 100.0, [("35001", 2015, 100.0, 0.0)]
    for i, d in enumerate(dwellings):
        total += 2 * d
        rows.append(("35001", 2016 + i, total, 0.0))
    enrolment = spark.createDataFrame(rows, "code_insee string, rentree int, nb_eleves_maternelle double, nb_eleves_elementaire double")
    permits = spark.createDataFrame([("35001", datetime.date(2015 + i, 5, 1), d) for i, d in enumerate(dwellings)],
                                    "code_insee string, date_autorisation date, logements_crees int")
    got = {r.lead: r for r in planning.permit_lead_effect(enrolment, permits).collect()}
    assert len(got) == 6 and all(r.n == 5 for r in got.values())
    assert got[1].slope == pytest.approx(2.0) and got[1].r == pytest.approx(1.0)
    assert got[0].slope != pytest.approx(2.0)


def test_one_split_equals_brute_force():
    rng = np.random.default_rng(5)
    x, y = rng.integers(0, 6, (60, 3)).astype(float), rng.normal(size=60)
    model = trees.grow_ensemble(x, np.ones(60), y, "gradient_boosting", {"n_estimators": 1, "max_depth": 1, "learning_rate": 1.0, "min_samples_leaf": 4})
    errors = [((y[m] - y[m].mean()) ** 2).sum() + ((y[~m] - y[~m].mean()) ** 2).sum()
              for j in range(3) for cut in range(5) for m in [x[:, j] <= cut] if 4 <= m.sum() <= 56]
    assert ((y - model.predict(x)) ** 2).sum() == pytest.approx(min(errors))


def test_trees_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(80, 2))
    df = spark.createDataFrame([(float(a), float(b), float(3 * a + b)) for a, b in x], "a double, b double, y double")
    params = {"n_estimators": 8, "max_depth": 3, "learning_rate": 0.3, "subsample": 0.6}
    fit = trees.TreeFit("gradient_boosting", params, ("a", "b"), "y")
    one, many = (trees.fit_trees(df.repartition(n), [fit])[0] for n in (1, 13))
    assert all(np.array_equal(v, vars(many)[k]) for k, v in vars(one).items())


def test_cells_train_like_the_rows_they_add_up(spark):
    rng = np.random.default_rng(8)
    x, fold = rng.integers(0, 4, (500, 2)).astype(float), rng.integers(0, 3, 500)
    y = x[:, 0] * 3 + x[:, 1] + rng.integers(0, 5, 500)
    df = spark.createDataFrame([(*map(float, a), int(f), float(t)) for a, f, t in zip(x, fold, y)], "a double, b double, fold int, y double")
    params = {"n_estimators": 12, "max_depth": 3, "learning_rate": 0.3, "min_samples_leaf": 9}
    fit = trees.TreeFit("gradient_boosting", params, ("a", "b"), "y", ("fold", 1))
    plain = trees.grow_ensemble(x[fold != 1], np.ones((fold != 1).sum()), y[fold != 1], "gradient_boosting", params)
    assert trees.fit_trees(df, [fit])[0].predict(x) == pytest.approx(plain.predict(x))
    held, found = y[fold == 1], plain.predict(x[fold == 1])
    assert trees.tuning_scores(df, [fit])[0] == pytest.approx(1 - ((held - found) ** 2).sum() / ((held - held.mean()) ** 2).sum())


@pytest.mark.parametrize("bound", [4000, 300, 40, 9])
def test_no_row_is_lost_where_cells_are_bounded(spark, bound):
    rng = np.random.default_rng(9)
    rows = [(float(a), float(b), float(c), int(f), float(round(10 * a))) for (a, b, c), f in zip(rng.normal(size=(3000, 3)), rng.integers(0, 2, 3000))]
    df = spark.createDataFrame(rows, "a double, b double, c double, fold int, y double")
    cells = trees.training_cells(df, ["a", "b", "c"], ["y"], ["fold"], bound)
    assert len(cells) <= bound
    assert (cells["y:n"].sum(), cells["y:sum"].sum()) == (3000, sum(r[4] for r in rows))
    assert cells.groupby("fold")["y:n"].sum().to_dict() == {f: sum(r[3] == f for r in rows) for f in (0, 1)}
    assert (cells["a"] * cells["y:n"]).sum() == pytest.approx(sum(r[0] for r in rows))


def _deep_forest_case(spark):
    # Made-up rows that are all different, so that a forest without a depth limit gets a leaf for nearly each.
    rng = np.random.default_rng(12)
    rows = [(float(a), float(b), i % 3, float(a * b)) for i, (a, b) in enumerate(rng.normal(size=(1500, 2)))]
    df = spark.createDataFrame([*rows, (None, 1.0, 0, 2.0)], "a double, b double, fold int, y double")
    params = {"n_estimators": 30, "max_depth": None, "max_features": 1.0, "min_samples_leaf": 1, "seed": 42}
    return df, params


@pytest.fixture
def collected_bytes(spark, monkeypatch):
    """Sizes of all results that the driver gets."""
    sizes, frame = [], type(spark.range(1))
    for name in ("collect", "toPandas"):
        def told(self, *args, plain=getattr(frame, name), **kwargs):
            found = plain(self, *args, **kwargs)
            sizes.append(len(pickle.dumps(found)))
            return found
        monkeypatch.setattr(frame, name, told)
    return sizes


def test_validated_forests_stay_out_of_the_driver(spark, collected_bytes, monkeypatch):
    df, params = _deep_forest_case(spark)
    fits = [trees.TreeFit("random_forest", params, ("a", "b"), "y", ("fold", f)) for f in range(3)]
    expected = trees.score_models(df, fits, trees.fit_trees(df, fits))
    assert max(collected_bytes) > 1_000_000
    collected_bytes.clear()
    monkeypatch.setattr(trees, "JOINED_ROWS", 400)
    for got, wanted in zip(trees.held_out_scores(df, fits), expected, strict=True):
        assert got == pytest.approx(wanted)
    assert 0 < max(collected_bytes) < 200_000


def test_fitted_forests_are_saved_and_applied_outside_the_driver(spark, collected_bytes):
    df, params = _deep_forest_case(spark)
    in_driver = fit_tree_models(df, [tree_fit("random_forest", params, ["a", "b"], "y")])[0]
    expected = {(r.a, r.b): r.p for r in in_driver.transform(df, "p").select("a", "b", "p").toLocalIterator()}
    collected_bytes.clear()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fit_model(df, ["a", "b"], "y", "random_forest", params).save(path)
    scored = FittedModel.load(path).transform(df, "p")
    assert scored.columns == [*df.columns, "p"]
    got = {(r.a, r.b): r.p for r in scored.toLocalIterator()}
    assert got == {k: p if p is None else pytest.approx(p) for k, p in expected.items()}
    assert got[None, 1.0] is None
    assert 0 < max(collected_bytes) < 200_000
