"""Model selection, catalog round trip and scoring on a small made-up panel with a planted signal."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import training
from panelcast.operators.linear import LinearModel
from panelcast.operators.models import FittedModel
from panelcast.operators.scoring import score_entities, score_projects
from panelcast.plans.enrolment import BASE_FEATURES, ENGINEERED_FEATURES

TARGET = "nb_eleves_maternelle"


def _panel(spark, n_codes=15, years=6, seed=0):
    # Made-up municipalities and years; the target is linear in the features plus small noise.
    rng = np.random.default_rng(seed)
    rows = []
    for c in range(n_codes):
        base = rng.uniform(1, 10, size=len(ENGINEERED_FEATURES))
        for y in range(years):
            x = base + rng.normal(0, 0.3, size=len(base))
            target = 5 + x @ np.linspace(1, 2, len(x)) + rng.normal(0, 0.1)
            rows.append((f"{35000 + c}", 2015 + y, *map(float, x), float(target), float(target) * 2, float(target) / 10))
    schema = ", ".join(["code_insee string", "rentree int"] + [f"{f} double" for f in ENGINEERED_FEATURES]
                       + ["nb_eleves_maternelle double", "nb_eleves_elementaire double", "nb_classes double"])
    return spark.createDataFrame(rows, schema)


def test_train_and_select_saves_reloadable_models(spark):
    rows = _panel(spark).cache()
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sel = training.train_and_select(rows, ENGINEERED_FEATURES, [TARGET], store, n_iter=1).collect()
    assert len(sel) == 1 and sel[0].n_samples == 90 and sel[0].features == ENGINEERED_FEATURES
    assert sel[0].model_name in ("linear_regression", "ridge", "random_forest", "gradient_boosting")
    catalog, models = training.load_catalog(spark, store, [TARGET, "nb_classes"], BASE_FEATURES)
    rows_out = catalog.collect()
    assert [r.target for r in rows_out] == [TARGET]
    assert rows_out[0].model_name == sel[0].model_name and rows_out[0].n_samples == 90
    assert rows_out[0].metrics["cv_r2_mean"] == pytest.approx(sel[0].cv_r2_mean)
    runs = training.read_runs(spark, store).collect()
    assert sorted(r.model_name for r in runs) == sorted(["linear_regression", "ridge", "random_forest", "gradient_boosting"])
    reloaded = models[TARGET].transform(rows, "p").select("code_insee", "rentree", "p").collect()
    again = FittedModel.load(f"{store}/models/{TARGET}").transform(rows, "p").select("code_insee", "rentree", "p").collect()
    assert reloaded == again


def test_too_few_rows_is_refused(spark):
    rows = _panel(spark, n_codes=2, years=4)
    with pytest.raises(ValueError):
        training.train_and_select(rows, ENGINEERED_FEATURES, [TARGET], tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_score_entities_rounds_clips_and_fills(spark):
    munis = spark.createDataFrame([("35001", "A"), ("35002", "B"), ("35003", "C")], "code_insee string, nom_commune string")
    serving = spark.createDataFrame([("35001", 10.0), ("35002", None)], "code_insee string, population double")
    models = {
        "nb_eleves_maternelle": FittedModel("ridge", {}, ["population"], "m", linear=LinearModel(["population"], -5.0, np.array([1.04]))),
        "nb_eleves_elementaire": FittedModel("ridge", {}, ["population", "absent"], "e",
                                             linear=LinearModel(["population", "absent"], 2.0, np.array([-1.0, 3.0]))),
        "nb_classes": FittedModel("ridge", {}, ["population"], "c", linear=LinearModel(["population"], 0.25, np.array([0.0]))),
    }
    got = {r.code_insee: r for r in score_entities(munis, serving, models).collect()}
    assert (got["35001"].pred_maternelle, got["35001"].pred_elementaire, got["35001"].pred_total) == (5.4, 0.0, 0.0)
    assert got["35002"].pred_maternelle == 0.0 and got["35002"].pred_elementaire == 2.0
    assert got["35003"].pred_classes == 0.2
    projects = spark.createDataFrame([(1, "35001", 80.0, 4, 1), (2, "99999", 80.0, 4, 1), (3, "35001", -1.0, 4, 1)],
                                     "projet_id long, code_insee string, surface_m2 double, nb_pieces int, nb_logements int")
    scored, rejected = score_projects(projects, score_entities(munis, serving, models))
    s = {r.projet_id: r for r in scored.collect()}
    assert s[1].known and s[1].effectif_maternelle_commune == 5.4 and s[1].enfants_estimes == 0.35
    assert not s[2].known and s[2].nom_commune is None
    assert [r.projet_id for r in rejected.collect()] == [3]
    strict, _ = score_projects(projects, score_entities(munis, serving, models), strict=True)
    with pytest.raises(Exception):
        strict.filter(F.col("projet_id") == 2).collect()


def test_models_runs_and_project_outputs_are_stored(spark, small_dir, monkeypatch):
    from panelcast.plans import modelling
    from panelcast.sources.store import lasting_store

    # One quick family is enough here: the test is about what is stored and read again.
    monkeypatch.setattr(training, "FAMILIES", ["ridge"])
    selected = modelling.train_and_select(spark, small_dir).collect()
    with monkeypatch.context() as without_training:
        without_training.setattr(training, "train_and_select", None)
        catalog = modelling.model_catalog(spark, small_dir).collect()
        assert {r.target: r.n_samples for r in catalog} == {r.target: r.n_samples for r in selected}
        before = modelling.experiment_runs(spark, small_dir).count()
        scored = modelling.score_projects(spark, small_dir).collect()
    store = lasting_store(spark)
    checked = modelling.validate_projects(spark, small_dir).collect()
    valid = sorted(r.projet_id for r in checked if r.is_valid)
    assert sorted(r.projet_id for r in scored) == valid
    assert sorted(r.projet_id for r in store.read("projets_scores").collect()) == valid
    assert sorted(r.projet_id for r in store.read("projets_valides").collect()) == valid
    rejected = {r.projet_id: r.reasons for r in store.read("projets_rejetes").collect()}
    assert rejected == {r.projet_id: r.reasons for r in checked if not r.is_valid}
    modelling.train_and_select(spark, small_dir)
    assert modelling.experiment_runs(spark, small_dir).count() == before + len(selected)
