"""The school-enrolment preset: column names and constants of the worked example.

The generic operators take entity, period, feature and target names as
parameters; this module holds the values used for municipal school planning.
"""

ENTITY = "code_insee"
PERIOD = "rentree"

# Enrolment targets, in model order.
TARGETS = ["nb_eleves_maternelle", "nb_eleves_elementaire", "nb_classes"]

# Base model features, in model order.
BASE_FEATURES = ["population", "pop_0_14_pct", "natalite", "nb_permis_logements"]

# All raw panel features; the last five were dropped from the models for
# their strong correlation with population.
RAW_FEATURES = BASE_FEATURES + [
    "densite",
    "log_collectif",
    "log_individuel",
    "plh_logements",
    "nb_mutations",
]

# Ratio and product features derived from the base columns.
INTERACTION_FEATURES = [
    "nb_enfants_0_14",
    "taux_croissance_logements",
    "densite_natalite",
    "pct_collectif",
]

ENGINEERED_FEATURES = BASE_FEATURES + INTERACTION_FEATURES

LAGS = (1, 2, 3)
ROLLING_WINDOW = 3

# Statistics columns copied onto the panel, as (panel name, statistics name).
PANEL_STATISTICS = [
    ("pop_0_14_pct", "cat_0_14_2020"),
    ("natalite", "natalite_2022"),
    ("densite", "densite_2021"),
    ("log_collectif", "log_collectif"),
    ("log_individuel", "log_individuel"),
    ("plh_logements", "plh_nb_log_a_const"),
]

# Housing-impact rule: children per dwelling, reference surface and rooms,
# caps on both factors, preschool share and pupils per class.
CHILDREN_PER_DWELLING = 0.35
REFERENCE_SURFACE_M2 = 80.0
SURFACE_FACTOR_CAP = 2.0
REFERENCE_ROOMS = 4.0
ROOMS_FACTOR_CAP = 1.5
PRESCHOOL_SHARE = 0.45
PUPILS_PER_CLASS = 25.0

# Names of the stored tables, in load order, as written to the load log.
STORED_TABLES = [
    "communes",
    "stats_communes",
    "ecoles_effectifs",
    "population_2014",
    "mutations_dvf",
    "permis_construire",
    "logements_parcelle",
    "referentiel_batiment",
    "ml_dataset_commune",
]

NO_ROWS_MESSAGE = "Aucune donnée filtrée"
