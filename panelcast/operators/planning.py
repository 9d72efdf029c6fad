"""Planning reports: what housing and class progression mean for school capacity, and how far the sources agree.

Every function takes loaded tables (see :mod:`panelcast.sources.loaders`) and
aggregates them per municipality before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import safe_corr
from panelcast.operators.ranking import group_quantiles
from panelcast.plans.enrolment import (
    CHILDREN_PER_DWELLING,
    PRESCHOOL_SHARE,
    PUPILS_PER_CLASS,
    REFERENCE_ROOMS,
    REFERENCE_SURFACE_M2,
    ROOMS_FACTOR_CAP,
    SURFACE_FACTOR_CAP,
)

GRADES = ["cp", "ce1", "ce2", "cm1", "cm2"]

PUPILS = "nb_eleves_maternelle + nb_eleves_elementaire"


def school_needs(valid_projects: DataFrame, municipalities: DataFrame, panel: DataFrame) -> DataFrame:
    """Pupils and classes that planned housing adds per municipality, beside its newest enrolment."""
    size = F.least(F.col("surface_m2") / REFERENCE_SURFACE_M2, F.lit(SURFACE_FACTOR_CAP))
    rooms = F.least(F.col("nb_pieces") / REFERENCE_ROOMS, F.lit(ROOMS_FACTOR_CAP))
    planned = valid_projects.groupBy("code_insee").agg(
        F.count(F.lit(1)).alias("n_projects"), F.sum(F.col("nb_logements").cast("bigint")).alias("nb_logements"),
        F.sum(F.col("nb_logements") * CHILDREN_PER_DWELLING * size * rooms).alias("enfants"))
    newest = panel.groupBy("code_insee").agg(F.max("rentree").alias("rentree"), F.max_by(F.struct(
        F.expr(PUPILS).alias("nb_eleves"), "nb_classes"), "rentree").alias("_now")).select("code_insee", "rentree", "_now.*")
    known = municipalities.groupBy("code_insee").agg(F.min("nom_commune").alias("nom_commune"))
    joined = known.join(planned, "code_insee", "full").join(newest, "code_insee", "left")
    joined = joined.fillna(0, ["n_projects", "nb_logements", "enfants"])
    return joined.select(
        "code_insee", "nom_commune", "n_projects", "nb_logements", "enfants",
        (PRESCHOOL_SHARE * F.col("enfants")).alias("maternelle"),
        ((1 - PRESCHOOL_SHARE) * F.col("enfants")).alias("elementaire"),
        (F.col("enfants") / PUPILS_PER_CLASS).alias("classes_supplementaires"),
        "rentree", "nb_eleves", "nb_classes",
        F.try_divide("nb_eleves", "nb_classes").alias("par_classe_avant"),
        F.try_divide(F.col("nb_eleves") + F.col("enfants"), F.col("nb_classes")).alias("par_classe_apres"))


def permit_lead_effect(enrolment: DataFrame, permits: DataFrame, max_lead: int = 5) -> DataFrame:
    """Change in pupils per newly permitted dwelling, for permits of 0 to ``max_lead`` years before."""
    totals = enrolment.select("code_insee", "rentree", F.expr(PUPILS).alias("total")).filter("total IS NOT NULL")
    before = totals.select("code_insee", (F.col("rentree") + 1).alias("rentree"), F.col("total").alias("before"))
    changes = totals.join(before, ["code_insee", "rentree"]).select(
        "code_insee", "rentree", (F.col("total") - F.col("before")).alias("change"))
    dwellings = permits.filter("code_insee IS NOT NULL AND date_autorisation IS NOT NULL").groupBy(
        "code_insee", F.year("date_autorisation").alias("year")).agg(F.sum("logements_crees").cast("double").alias("dwellings"))
    leads = changes.withColumn("lead", F.explode(F.sequence(F.lit(0), F.lit(max_lead)))).withColumn(
        "year", F.col("rentree") - F.col("lead"))
    observed = leads.join(dwellings, ["code_insee", "year"], "left").fillna(0.0, ["dwellings"])
    measured = observed.groupBy("lead").agg(
        F.count(F.lit(1)).alias("n"), safe_corr("dwellings", "change").alias("r"),
        F.regr_sxx("change", "dwellings").alias("_xx"), F.regr_sxy("change", "dwellings").alias("_xy"))
    every = enrolment.sparkSession.range(max_lead + 1).select(F.col("id").cast("int").alias("lead"))
    return every.join(measured, "lead", "left").select(
        "lead", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "r",
        F.when((F.col("n") >= 2) & (F.col("_xx") > 0), F.col("_xy") / F.col("_xx")).alias("slope"))


def cohort_projection(schools: DataFrame) -> DataFrame:
    """Next year's pupils per grade, from the share of pupils that moved up from the grade below."""
    totals = schools.groupBy("code_insee", "rentree").agg(*[F.sum(f"nb_eleves_{g}").alias(g) for g in GRADES])
    steps = F.array(*[F.struct(F.lit(up.upper()).alias("grade"), F.col(up).alias("now"), F.col(low).alias("below"))
                      for low, up in zip(GRADES, GRADES[1:])])
    by_grade = totals.select("code_insee", "rentree", F.explode(steps).alias("_s")).select("code_insee", "rentree", "_s.*")
    last = by_grade.select("code_insee", "grade", (F.col("rentree") + 1).alias("rentree"), F.col("below").alias("before"))
    pairs = by_grade.join(last, ["code_insee", "grade", "rentree"]).filter("now IS NOT NULL AND before IS NOT NULL")
    moved = pairs.groupBy("code_insee", "grade").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.try_divide(F.sum("now"), F.sum("before")).alias("ratio"))
    newest = by_grade.groupBy("code_insee", "grade").agg(
        (F.max("rentree") + 1).alias("rentree"), F.max_by("below", "rentree").alias("pupils_before"))
    return newest.join(moved, ["code_insee", "grade"], "left").select(
        "code_insee", "grade", "rentree", F.coalesce("n_pairs", F.lit(0).cast("bigint")).alias("n_pairs"), "ratio",
        "pupils_before", (F.col("pupils_before") * F.col("ratio")).alias("projected"))


def school_double_counts(schools: DataFrame) -> DataFrame:
    """How much repeated and re-issued school rows add to a municipality's yearly pupils, with bounds."""
    pupils = F.col("nb_eleves_total")
    per_school = schools.groupBy("rentree", "code_insee", "numero_ecole").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(pupils).alias("sum"), F.min(pupils).alias("least"), F.max(pupils).alias("most"))
    return per_school.groupBy("rentree", "code_insee").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_schools"), F.count_if(F.col("rows") > 1).alias("n_repeated"),
        F.count_if(F.col("least") < F.col("most")).alias("n_revised"), F.sum("sum").alias("eleves_charges"),
        F.sum("least").alias("eleves_min"), F.sum("most").alias("eleves_max"))


def housing_stock_check(parcels: DataFrame, buildings: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Dwellings of the parcel file against those of the building register, parcel by parcel."""
    def per_parcel(df, side):
        return df.groupBy("parcelle").agg(F.count(F.lit(1)).alias(f"{side}_rows"),
                                          F.sum(F.col("nb_logement").cast("bigint")).alias(f"{side}_dwellings"))

    both = per_parcel(parcels, "p").withColumnRenamed("parcelle", "_parcel").join(
        per_parcel(buildings, "b"), F.col("_parcel").eqNullSafe(F.col("parcelle")), "full")
    both = both.withColumn("parcelle", F.coalesce("_parcel", "parcelle"))
    real, in_p, in_b = F.col("parcelle").isNotNull(), F.col("p_rows").isNotNull(), F.col("b_rows").isNotNull()
    counted = both.groupBy(F.substring("parcelle", 1, 5).alias("code_insee")).agg(
        F.count_if(real & in_p & in_b).alias("n_both"), F.count_if(real & in_p & ~in_b).alias("n_parcels_only"),
        F.count_if(real & ~in_p & in_b).alias("n_buildings_only"),
        F.count_if(real & (F.col("p_dwellings") != F.col("b_dwellings"))).alias("n_differ"),
        F.sum("p_dwellings").alias("logements_parcelles"), F.sum("b_dwellings").alias("logements_batiments"),
        F.coalesce(F.sum("b_rows"), F.lit(0).cast("bigint")).alias("n_batiments"))
    names = municipalities.groupBy("code_insee").agg(F.min("nom_commune").alias("nom_commune"))
    return counted.join(names, "code_insee", "left").select("code_insee", "nom_commune", *counted.columns[1:])


def sale_price_trends(sales: DataFrame) -> DataFrame:
    """Median price per square metre and sales per municipality and year, with the change from the year before."""
    groups = ["code_insee", "annee"]
    lines = sales.groupBy(*groups, "idmutation").agg(F.count(F.lit(1)).alias("lines"))
    counts = lines.groupBy(*groups).agg(F.count("idmutation").alias("n_ventes"), F.sum("lines").alias("n_lignes"))
    prices = group_quantiles(sales, groups, "prix_bati_m2", [0.5]).select(
        F.col("code_insee").alias("_code"), F.col("annee").alias("_year"), F.col("quantiles")[0].alias("prix_median"))
    yearly = counts.join(prices, (F.col("code_insee") == F.col("_code")) & F.col("annee").eqNullSafe(F.col("_year")), "left")
    before = prices.select(F.col("_code").alias("code_insee"), (F.col("_year") + 1).alias("annee"), F.col("prix_median").alias("_before"))
    return yearly.join(before, groups, "left").select(
        *groups, "n_ventes", "n_lignes", "prix_median",
        (100 * (F.try_divide("prix_median", "_before") - 1)).alias("evolution_pct"))
