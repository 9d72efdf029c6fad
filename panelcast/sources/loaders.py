"""Loaders: raw text tables in, typed and resolved tables out.

Each loader is a pure DataFrame transformation.  Name resolution joins the
large fact tables (schools, sales, permits) to the alias dictionary, which is
broadcast only after its size has been checked, so the facts are streamed
through a hash join without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import (
    day_first_date,
    iso_or_day_first_date,
    normalize_lower,
    normalize_upper,
    num,
    num_to_int,
    pad_code,
    school_type,
    strip_ws,
)
from panelcast.session import DIMENSION_ROW_LIMIT, bounded_broadcast

# Statistic columns of the census snapshot with their types, in file order.
STAT_COLUMNS = [
    ("pop_1968", "bigint"), ("pop_1975", "bigint"), ("pop_1982", "bigint"),
    ("pop_1990", "bigint"), ("pop_1999", "bigint"), ("pop_2009", "bigint"),
    ("pop_2014", "bigint"), ("pop_2020", "bigint"), ("pop_2021", "bigint"),
    ("pop_estim_2023", "bigint"), ("pop_proj_2030", "bigint"), ("pop_proj_2040", "bigint"),
    ("cat_0_14_2020", "double"), ("cat_15_29_2020", "double"), ("cat_30_44_2020", "double"),
    ("cat_45_59_2020", "double"), ("cat_60_74_2020", "double"), ("cat_75_plus_2020", "double"),
    ("densite_2021", "double"), ("mortalite_2022", "double"), ("natalite_2022", "double"),
    ("cat_15_plus_2020", "bigint"), ("emploi_2018", "bigint"), ("emploi_2021", "bigint"),
    ("ecole_mat_ele", "bigint"), ("college", "bigint"), ("lycee", "bigint"),
    ("log_collectif", "bigint"), ("log_individuel", "bigint"), ("plh_nb_log_a_const", "bigint"),
]

# Raw count columns of the school file and their typed names.
SCHOOL_COUNTS = [
    ("nombre_total_classes", "nb_classes"),
    ("nombre_total_eleves", "nb_eleves_total"),
    ("eleves_pre_elementaire", "nb_eleves_maternelle"),
    ("eleves_elementaire", "nb_eleves_elementaire"),
    ("eleves_cp", "nb_eleves_cp"),
    ("eleves_ce1", "nb_eleves_ce1"),
    ("eleves_ce2", "nb_eleves_ce2"),
    ("eleves_cm1", "nb_eleves_cm1"),
    ("eleves_cm2", "nb_eleves_cm2"),
]


def _long(c):
    v = num(c)
    return F.when(v.between(-9.2e18, 9.2e18), v.cast("bigint"))


def load_municipalities(raw: DataFrame) -> DataFrame:
    """Typed municipality reference table with padded codes; nothing dropped."""
    return raw.select(
        pad_code("code_insee").alias("code_insee"),
        F.col("nom_commune"),
        F.col("code_departement").cast("string").alias("code_departement"),
        F.col("departement"),
        F.col("region"),
        F.col("epci"),
        _long("population").alias("population"),
        num("superficie_km2").alias("superficie_km2"),
        num("densite_hab_km2").alias("densite_hab_km2"),
    )


def load_municipal_stats(raw: DataFrame) -> DataFrame:
    """Census snapshot with padded codes, ``Geo Point`` renamed, absent statistics as nulls."""
    out = []
    present = []
    for c in raw.columns:
        if c == "code_insee":
            out.append(pad_code(F.col(c)).alias("code_insee"))
        elif c in ("Geo Point", "geo_point"):
            out.append(F.col(f"`{c}`").cast("string").alias("geo_point"))
        else:
            out.append(F.col(f"`{c}`"))
        present.append("geo_point" if c == "Geo Point" else c)
    if "geo_point" not in present:
        out.append(F.lit(None).cast("string").alias("geo_point"))
    for name, dtype in STAT_COLUMNS:
        if name not in present:
            out.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*out)


def alias_keys(aliases: DataFrame, lookup: str) -> DataFrame:
    """(name_key, code) pairs for one lookup kind, size-checked and broadcast."""
    # Rows sharing an alias and lookup are exact copies, so a distinct pair set is one row per alias.
    keys = (
        aliases.filter(F.col("lookup") == lookup)
        .select(F.col("alias").alias("_name_key"), F.col("code_insee").alias("_alias_code"))
        .distinct()
    )
    return bounded_broadcast(keys, DIMENSION_ROW_LIMIT)


def municipality_codes(municipalities: DataFrame) -> DataFrame:
    """Distinct padded municipality codes, size-checked and broadcast."""
    codes = municipalities.select(F.col("code_insee").alias("_muni_code")).distinct()
    return bounded_broadcast(codes, DIMENSION_ROW_LIMIT)


def territory_departments(municipalities: DataFrame) -> DataFrame:
    """Department prefixes (first two characters of padded codes) of the territory."""
    deps = municipalities.select(F.substring("code_insee", 1, 2).alias("_dep")).distinct()
    return bounded_broadcast(deps, DIMENSION_ROW_LIMIT)


def load_schools(raw: DataFrame, municipalities: DataFrame, aliases: DataFrame) -> DataFrame:
    """Schools of the territory with resolved codes, school type and typed counts.

    ``municipalities`` is the output of :func:`load_municipalities`.  Rows of
    other departments, unresolved names and codes outside the territory are
    dropped; repeats and late re-issues are kept.
    """
    in_scope = raw.join(
        territory_departments(municipalities),
        strip_ws("code_departement") == F.col("_dep"),
        "left_semi",
    )
    resolved = in_scope.join(
        alias_keys(aliases, "upper"), normalize_upper("commune") == F.col("_name_key"), "inner"
    )
    kept = resolved.join(
        municipality_codes(municipalities), F.col("_alias_code") == F.col("_muni_code"), "left_semi"
    )
    denomination = F.coalesce(F.col("denomination_principale"), F.lit(""))
    return kept.select(
        F.col("rentree_scolaire").cast("int").alias("rentree"),
        F.col("_alias_code").alias("code_insee"),
        F.col("commune").alias("nom_commune"),
        F.col("numero_ecole"),
        denomination.alias("denomination"),
        school_type(F.col("denomination_principale")).alias("type_ecole"),
        F.col("secteur"),
        num_to_int("rep", 0).alias("rep"),
        num_to_int("rep_plus", 0).alias("rep_plus"),
        *[num(src).alias(dst) for src, dst in SCHOOL_COUNTS],
    )


def load_population(raw: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Census head counts for codes equal (unpadded) to a padded municipality code."""
    kept = raw.join(
        municipality_codes(municipalities), F.col("code_geographique") == F.col("_muni_code"), "left_semi"
    )
    return kept.select(
        F.col("code_geographique").alias("code_insee"),
        F.col("tranche_age"),
        F.col("nationalite"),
        F.col("sexe"),
        num("nb").alias("effectif"),
    )


def load_sales(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Sale lines resolved to codes (unresolved lines dropped) with typed values."""
    resolved = raw.join(
        alias_keys(aliases, "upper"), normalize_upper("nom_commune") == F.col("_name_key"), "inner"
    )
    return resolved.select(
        F.col("idmutation").cast("bigint").alias("idmutation"),
        F.col("annee").cast("int").alias("annee"),
        iso_or_day_first_date("datemut").alias("date_mutation"),
        F.col("libtypbien").alias("type_bien"),
        num("sterr").alias("surface_terrain"),
        num("sbati").alias("surface_batie"),
        num("valeurfonc").alias("valeur_fonciere"),
        num("prix_bati_m2").alias("prix_bati_m2"),
        F.col("nblocmai").cast("int").alias("nb_maison"),
        F.col("nblocapt").cast("int").alias("nb_appart"),
        F.col("nom_commune"),
        F.col("_alias_code").alias("code_insee"),
        F.col("periodedecst").alias("periode_construction"),
    )


def load_permits(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed permits; lower-cased names resolved, unresolved permits kept with a null code."""
    resolved = raw.join(
        alias_keys(aliases, "lower"), normalize_lower("commune") == F.col("_name_key"), "left"
    )
    return resolved.select(
        F.col("numero_permis"),
        F.col("commune"),
        F.col("_alias_code").alias("code_insee"),
        day_first_date("date_autorisation").alias("date_autorisation"),
        F.col("etat_projet"),
        F.col("superficie_terrain").cast("string"),
        num_to_int("logements_crees", 0).alias("logements_crees"),
        num_to_int("dont_collectifs", 0).alias("logements_collectifs"),
        *[num_to_int(f"logements_{k}p", 0).alias(f"logements_{k}p") for k in range(1, 6)],
        F.col("surface_habitable").cast("string"),
        F.col("type_habitation"),
    )


def load_parcels(raw: DataFrame) -> DataFrame:
    """Dwellings per parcel as a three-column table, repeats kept."""
    return raw.select(
        F.col("parcelle").cast("string"),
        F.col("nb_logement").cast("int"),
        F.col("type_logement").cast("string"),
    )


def load_buildings(raw: DataFrame) -> DataFrame:
    """Building register as a ten-column table."""
    return raw.select(
        F.col("id_bati3d").cast("string"),
        F.col("parcelle").cast("string"),
        *[F.col(c).cast("int") for c in ("jannat", "niveau", "nb_logement", "nb_maison", "nb_appart")],
        F.col("surf_locaux_hab").cast("double"),
        F.col("nb_occ_theorique").cast("double"),
        F.col("nb_piece").cast("int"),
    )


def load_projects(raw: DataFrame) -> DataFrame:
    """Uploaded housing projects with a clean code and typed surface, rooms and dwellings."""
    return raw.select(
        F.col("projet_id").cast("bigint").alias("projet_id"),
        pad_code("code_insee").alias("code_insee"),
        num("surface_m2").alias("surface_m2"),
        num_to_int("nb_pieces").alias("nb_pieces"),
        F.when(F.col("nb_logements").isNull(), F.lit(1))
        .otherwise(num_to_int("nb_logements"))
        .alias("nb_logements"),
    )
