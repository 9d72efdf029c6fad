"""Delimited-text sources: header-driven CSV scans and column conforming.

Published source files name their columns in French with accents, spaces and
apostrophes, and one file family ships under two header spellings.  Every
column is read as text; typing happens in the loaders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CANDIDATE_DELIMITERS = (";", ",", "|", "\t")


def csv_scan(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    columns: Sequence[str] | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed delimited file with every column as text, optionally a column subset.

    With ``multi_line`` quoted text may hold line breaks; each file is then read by one task.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("nullValue", "\0")  # stands for fields without any text, so that quoted empty ones stay empty
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns if c in df.columns])
    return df


def sniff_delimiter(spark: SparkSession, path: str) -> str:
    """Pick the delimiter of a headed file from its header line only.

    The candidate that occurs most often in the first line wins; ties go to
    the earlier candidate.  Only one line is read.
    """
    first = spark.read.text(path).limit(1).collect()
    header = first[0][0] if first else ""
    counts = [(header.count(d), -i, d) for i, d in enumerate(CANDIDATE_DELIMITERS)]
    best = max(counts)
    return best[2] if best[0] > 0 else ";"


def conform_columns(
    df: DataFrame,
    spec: Mapping[str, Sequence[str]],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select and rename: each output takes the first source column that exists.

    ``spec`` maps an output name to candidate source names in preference
    order.  When none exists the output is ``defaults[name]`` (null if not
    given), typed as text.  This picks columns, it is not a row-wise coalesce.
    """
    defaults = defaults or {}
    present = set(df.columns)
    out = []
    for name, candidates in spec.items():
        found = next((c for c in candidates if c in present), None)
        if found is not None:
            out.append(F.col(f"`{found}`").alias(name))
        else:
            out.append(F.lit(defaults.get(name)).cast("string").alias(name))
    return df.select(*out)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case every header (uploaded project files)."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


# Headers of the published files, mapped to the raw column names used here.
SCHOOL_HEADERS = {
    "rentree_scolaire": ["Rentrée scolaire", "rentree_scolaire"],
    "code_departement": ["Code département", "code_departement"],
    "commune": ["Commune", "commune"],
    "numero_ecole": ["Numéro de l'école", "numero_ecole"],
    "denomination_principale": ["Dénomination principale", "denomination_principale"],
    "secteur": ["Secteur", "secteur"],
    "rep": ["REP", "rep"],
    "rep_plus": ["REP +", "rep_plus"],
    "nombre_total_classes": ["Nombre total de classes", "nombre_total_classes"],
    "nombre_total_eleves": ["Nombre total d'élèves", "nombre_total_eleves"],
    "eleves_pre_elementaire": ["Nombre d'élèves en pré-élémentaire hors ULIS", "eleves_pre_elementaire"],
    "eleves_elementaire": ["Nombre d'élèves en élémentaire hors ULIS", "eleves_elementaire"],
    "eleves_cp": ["Nombre d'élèves en CP hors ULIS", "eleves_cp"],
    "eleves_ce1": ["Nombre d'élèves en CE1 hors ULIS", "eleves_ce1"],
    "eleves_ce2": ["Nombre d'élèves en CE2 hors ULIS", "eleves_ce2"],
    "eleves_cm1": ["Nombre d'élèves en CM1 hors ULIS", "eleves_cm1"],
    "eleves_cm2": ["Nombre d'élèves en CM2 hors ULIS", "eleves_cm2"],
}

# Sale files come with either the short or the long header spelling.
SALES_HEADERS = {
    "idmutation": ["idmutation"],
    "annee": ["annee"],
    "datemut": ["datemut", "date_mutation"],
    "libtypbien": ["libtypbien", "type_bien"],
    "sterr": ["sterr", "surface_terrain"],
    "sbati": ["sbati", "surface_batie"],
    "valeurfonc": ["valeurfonc", "valeur_fonciere"],
    "prix_bati_m2": ["prix_bati_m2"],
    "nblocmai": ["nblocmai", "nb_maison"],
    "nblocapt": ["nblocapt", "nb_appart"],
    "nom_commune": ["nom_commune"],
    "periodedecst": ["periodedecst", "periode_construction"],
}

PERMIT_HEADERS = {
    "numero_permis": ["Numéro de permis", "numero_permis"],
    "commune": ["Commune", "commune"],
    "date_autorisation": ["Date d'autorisation", "date_autorisation"],
    "etat_projet": ["État du projet", "etat_projet"],
    "superficie_terrain": ["Superficie du terrain", "superficie_terrain"],
    "logements_crees": ["Logements créés (total)", "logements_crees"],
    "dont_collectifs": ["dont collectifs", "dont_collectifs"],
    "logements_1p": ["Logements 1 pièce", "logements_1p"],
    "logements_2p": ["Logements 2 pièces", "logements_2p"],
    "logements_3p": ["Logements 3 pièces", "logements_3p"],
    "logements_4p": ["Logements 4 pièces", "logements_4p"],
    "logements_5p": ["Logements 5 pièces", "logements_5p"],
    "surface_habitable": ["Surface habitable créée", "surface_habitable"],
    "type_habitation": ["Type d'habitation", "type_habitation"],
}

CENSUS_HEADERS = {
    "code_geographique": ["code géographique", "code_geographique"],
    "tranche_age": ["âge regroupé (4 classes d'âges)", "tranche_age"],
    "nationalite": ["indicateur de nationalité condensé (Français/Étranger)", "nationalite"],
    "sexe": ["sexe"],
    "nb": ["nb"],
}
