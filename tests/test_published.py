"""Published CSV files: text comes through unchanged, and the panel built from them is the same."""

from __future__ import annotations

import tempfile

import pytest

from panelcast.plans import etl, loading
from panelcast.sources.published import PublishedTables


def test_awkward_text_comes_through(spark):
    # Made-up text with everything that CSV gives a meaning.
    texts = [None, "", " ", "a;b", "a|b", 'say "x"', '"', '""', "two\nlines", "back\\slash", "\ttab ", "05512", "é'l", ";", "#x", '";"', "c\\\"d"]
    rows = spark.createDataFrame([(str(i), t, t) for i, t in enumerate(texts)], "numero_permis string, commune string, type_habitation string")
    files = PublishedTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    files.publish("building_permits", rows)
    back = files.raw("building_permits")
    assert "logements_crees" in back.columns
    found = {int(r.numero_permis): (r.commune, r.type_habitation) for r in back.collect()}
    assert found == {i: (t, t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_panel_from_files_equals_panel_from_tables(spark, folder, request):
    root = request.getfixturevalue(folder)
    found, wanted = etl.csv_to_panel(spark, root), loading.build_panel(spark, root)
    assert found.dtypes == wanted.dtypes
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty() and not found.isEmpty()
