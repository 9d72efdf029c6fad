"""Reference SQL (DuckDB dialect) stating what the relational jobs return.

Each constant is one self-contained SELECT over the raw tables registered as
views under their own names.  The tests run it in DuckDB and compare it with
the Spark job of the same name; it is a specification, never executed by the
library itself.  Shared steps (loading and typing) are written once as CTE
text and composed into each statement.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST({s} AS DOUBLE) END)"


def _int(x: str, default: str | None = None) -> str:
    v = f"CAST(trunc({_num(x)}) AS INTEGER)"
    return f"coalesce({v}, {default})" if default is not None else v


def _pad(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN length({s}) < 5 THEN lpad({s}, 5, '0') ELSE {s} END)"


def _round(x: str, digits: int) -> str:
    return f"CAST(printf('%.{digits}f', {x}) AS DOUBLE)"


MUNICIPALITIES = f"""
m AS (
  SELECT {_pad('code_insee')} AS code_insee, nom_commune, CAST(code_departement AS VARCHAR) AS code_departement,
         departement, region, epci, CAST(trunc({_num('population')}) AS BIGINT) AS population,
         {_num('superficie_km2')} AS superficie_km2, {_num('densite_hab_km2')} AS densite_hab_km2
  FROM municipalities)"""

STATS = f"""
st AS (
  SELECT * REPLACE ({_pad('code_insee')} AS code_insee) FROM municipal_stats)"""

ALIASES = """
au AS (SELECT alias, min(code_insee) AS code FROM name_aliases WHERE lookup = 'upper' GROUP BY alias),
al AS (SELECT alias, min(code_insee) AS code FROM name_aliases WHERE lookup = 'lower' GROUP BY alias)"""

SCHOOLS = f"""
sc AS (
  SELECT s.rentree_scolaire AS rentree, au.code AS code_insee, s.commune AS nom_commune, s.numero_ecole,
         coalesce(s.denomination_principale, '') AS denomination,
         CASE WHEN contains(upper(s.denomination_principale), 'MATERNELLE') THEN 'MATERNELLE'
              WHEN contains(upper(s.denomination_principale), 'ELEMENTAIRE') THEN 'ELEMENTAIRE'
              ELSE 'PRIMAIRE' END AS type_ecole,
         s.secteur, {_int('s.rep', '0')} AS rep, {_int('s.rep_plus', '0')} AS rep_plus,
         {_num('s.nombre_total_classes')} AS nb_classes, {_num('s.nombre_total_eleves')} AS nb_eleves_total,
         {_num('s.eleves_pre_elementaire')} AS nb_eleves_maternelle,
         {_num('s.eleves_elementaire')} AS nb_eleves_elementaire,
         {_num('s.eleves_cp')} AS nb_eleves_cp, {_num('s.eleves_ce1')} AS nb_eleves_ce1,
         {_num('s.eleves_ce2')} AS nb_eleves_ce2, {_num('s.eleves_cm1')} AS nb_eleves_cm1,
         {_num('s.eleves_cm2')} AS nb_eleves_cm2
  FROM school_enrolment s JOIN au ON upper({_strip('s.commune')}) = au.alias
  WHERE {_strip('s.code_departement')} IN (SELECT substr(code_insee, 1, 2) FROM m)
    AND au.code IN (SELECT code_insee FROM m))"""

SALES = f"""
sa AS (
  SELECT p.idmutation, p.annee,
         coalesce(CASE WHEN regexp_matches(p.datemut, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                       THEN try_strptime(p.datemut, '%Y-%m-%d')::DATE END,
                  CASE WHEN regexp_matches(p.datemut, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
                       THEN try_strptime(p.datemut, '%d/%m/%Y')::DATE END) AS date_mutation,
         p.libtypbien AS type_bien, {_num('p.sterr')} AS surface_terrain, {_num('p.sbati')} AS surface_batie,
         {_num('p.valeurfonc')} AS valeur_fonciere, {_num('p.prix_bati_m2')} AS prix_bati_m2,
         p.nblocmai AS nb_maison, p.nblocapt AS nb_appart, p.nom_commune, au.code AS code_insee,
         p.periodedecst AS periode_construction
  FROM property_sales p JOIN au ON upper({_strip('p.nom_commune')}) = au.alias)"""

PERMITS = f"""
pe AS (
  SELECT b.numero_permis, b.commune, al.code AS code_insee,
         CASE WHEN regexp_matches(b.date_autorisation, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
              THEN try_strptime(b.date_autorisation, '%d/%m/%Y')::DATE END AS date_autorisation,
         b.etat_projet, b.superficie_terrain,
         {_int('b.logements_crees', '0')} AS logements_crees, {_int('b.dont_collectifs', '0')} AS logements_collectifs,
         {_int('b.logements_1p', '0')} AS logements_1p, {_int('b.logements_2p', '0')} AS logements_2p,
         {_int('b.logements_3p', '0')} AS logements_3p, {_int('b.logements_4p', '0')} AS logements_4p,
         {_int('b.logements_5p', '0')} AS logements_5p, b.surface_habitable, b.type_habitation
  FROM building_permits b LEFT JOIN al ON lower(b.commune) = al.alias)"""

ENROLMENT = """
en AS (
  SELECT sc.rentree, sc.code_insee, m.nom_commune,
         sum(nb_classes) AS nb_classes, sum(nb_eleves_total) AS nb_eleves_total,
         sum(nb_eleves_maternelle) AS nb_eleves_maternelle, sum(nb_eleves_elementaire) AS nb_eleves_elementaire,
         sum(CASE WHEN type_ecole = 'MATERNELLE' THEN nb_eleves_maternelle ELSE 0 END) AS nb_eleves_ecoles_mat,
         sum(CASE WHEN type_ecole = 'ELEMENTAIRE' THEN nb_eleves_elementaire ELSE 0 END) AS nb_eleves_ecoles_elem,
         count(*) FILTER (WHERE rep = 1) AS nb_ecoles_rep, count(*) FILTER (WHERE rep_plus = 1) AS nb_ecoles_rep_plus,
         count(*) AS nb_ecoles
  FROM sc LEFT JOIN m ON sc.code_insee = m.code_insee
  GROUP BY sc.rentree, sc.code_insee, m.nom_commune)"""

PANEL = """
tg AS (
  SELECT code_insee, rentree, sum(nb_eleves_maternelle) AS mat, sum(nb_eleves_elementaire) AS elem,
         sum(nb_classes) AS cls
  FROM sc GROUP BY code_insee, rentree),
mu AS (
  SELECT tg.code_insee, tg.rentree, count(sa.code_insee) AS n
  FROM tg JOIN sa ON sa.code_insee = tg.code_insee AND sa.annee BETWEEN tg.rentree - 3 AND tg.rentree - 1
  GROUP BY tg.code_insee, tg.rentree),
pt AS (SELECT code_insee, sum(logements_crees) AS n FROM pe WHERE code_insee IS NOT NULL GROUP BY code_insee),
panel AS (
  SELECT tg.code_insee, tg.rentree, tg.mat AS nb_eleves_maternelle, tg.elem AS nb_eleves_elementaire,
         tg.cls AS nb_classes, m.population, st.cat_0_14_2020 AS pop_0_14_pct, st.natalite_2022 AS natalite,
         st.densite_2021 AS densite, st.log_collectif, st.log_individuel, st.plh_nb_log_a_const AS plh_logements,
         coalesce(mu.n, 0) AS nb_mutations,
         (SELECT count(*) FROM parcel_dwellings) AS nb_logements_parcelle,
         (SELECT count(*) FROM buildings) AS nb_batiments,
         coalesce(pt.n, 0) AS nb_permis_logements
  FROM tg JOIN m ON tg.code_insee = m.code_insee
  LEFT JOIN st ON tg.code_insee = st.code_insee
  LEFT JOIN mu ON tg.code_insee = mu.code_insee AND tg.rentree = mu.rentree
  LEFT JOIN pt ON tg.code_insee = pt.code_insee)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


LOAD_MUNICIPALITIES_SQL = _with(MUNICIPALITIES) + "SELECT * FROM m"

LOAD_SCHOOLS_SQL = _with(MUNICIPALITIES, ALIASES, SCHOOLS) + "SELECT * FROM sc"

LOAD_SALES_SQL = _with(ALIASES, SALES) + "SELECT * FROM sa"

LOAD_PERMITS_SQL = _with(ALIASES, PERMITS) + "SELECT * FROM pe"

LOAD_POPULATION_SQL = _with(MUNICIPALITIES) + f"""
SELECT code_geographique AS code_insee, tranche_age, nationalite, sexe, {_num('nb')} AS effectif
FROM population_census WHERE code_geographique IN (SELECT code_insee FROM m)"""

LOAD_PARCELS_SQL = "SELECT parcelle, nb_logement, type_logement FROM parcel_dwellings"

LOAD_BUILDINGS_SQL = """SELECT id_bati3d, parcelle, jannat, niveau, nb_logement, nb_maison, nb_appart,
       surf_locaux_hab, nb_occ_theorique, nb_piece FROM buildings"""

LOAD_PROJECTS_SQL = f"""
SELECT projet_id, {_pad('code_insee')} AS code_insee, {_num('surface_m2')} AS surface_m2,
       {_int('nb_pieces')} AS nb_pieces,
       CASE WHEN nb_logements IS NULL THEN 1 ELSE {_int('nb_logements')} END AS nb_logements
FROM housing_projects"""

ENROLMENT_BY_YEAR_SQL = _with(MUNICIPALITIES, ALIASES, SCHOOLS, ENROLMENT) + "SELECT * FROM en"

BUILD_PANEL_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + "SELECT * FROM panel"

PERMIT_TOTALS_SQL = _with(ALIASES, PERMITS) + """
SELECT code_insee, sum(logements_crees) AS nb_permis_logements FROM pe
WHERE code_insee IS NOT NULL GROUP BY code_insee"""

TRAILING_SALES_COUNT_SQL = _with(MUNICIPALITIES, ALIASES, SCHOOLS, SALES) + """
SELECT k.code_insee, k.rentree, count(*) AS nb_mutations
FROM (SELECT DISTINCT code_insee, rentree FROM sc WHERE code_insee IN (SELECT code_insee FROM m)) k
JOIN sa ON sa.code_insee = k.code_insee AND sa.annee BETWEEN k.rentree - 3 AND k.rentree - 1
GROUP BY k.code_insee, k.rentree"""

GLOBAL_STOCK_COUNTS_SQL = """
SELECT (SELECT count(*) FROM parcel_dwellings) AS nb_logements_parcelle,
       (SELECT count(*) FROM buildings) AS nb_batiments"""

COVERAGE_GAPS_SQL = _with(MUNICIPALITIES, ALIASES, SCHOOLS) + """
SELECT code_insee, nom_commune FROM m WHERE code_insee NOT IN (SELECT code_insee FROM sc)"""

YEARLY_TOTALS_SQL = _with(MUNICIPALITIES, ALIASES, SCHOOLS, ENROLMENT) + """
SELECT rentree, sum(nb_eleves_maternelle) AS nb_eleves_maternelle, sum(nb_eleves_elementaire) AS nb_eleves_elementaire,
       sum(nb_classes) AS nb_classes, sum(nb_eleves_maternelle) + sum(nb_eleves_elementaire) AS total,
       (sum(nb_eleves_maternelle) + sum(nb_eleves_elementaire)) / nullif(sum(nb_classes), 0) AS eleves_par_classe
FROM en GROUP BY rentree"""

PANEL_COVERAGE_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + """
SELECT count(*) AS n_rows, count(DISTINCT code_insee) AS n_entities, count(DISTINCT rentree) AS n_periods,
       list_sort(list_distinct(list(rentree))) AS periods, count(*) / count(DISTINCT code_insee) AS rows_per_entity
FROM panel"""

ETL_STATUS_SQL = """
WITH top AS (
  SELECT * FROM etl_runs ORDER BY loaded_at DESC, table_name, status, rows_loaded, message LIMIT 20)
SELECT table_name, rows_loaded, status, message, loaded_at,
       (SELECT count(*) FROM top WHERE status = 'ok') AS n_ok
FROM top"""

SCHOOL_MIX_SQL = _with(MUNICIPALITIES, ALIASES, SCHOOLS) + """
SELECT type_ecole, count(*) AS n_rows, sum(rep) AS n_rep, sum(rep_plus) AS n_rep_plus FROM sc GROUP BY type_ecole"""

TOP_LATEST_YEAR_SQL = _with(MUNICIPALITIES, ALIASES, SCHOOLS, ENROLMENT) + """
SELECT code_insee, nom_commune, rentree, nb_eleves_maternelle, nb_eleves_elementaire, nb_classes, nb_eleves_total
FROM en WHERE rentree = (SELECT max(rentree) FROM en)
ORDER BY nb_eleves_total DESC NULLS FIRST, code_insee LIMIT 20"""

TOP_PERMIT_NAMES_SQL = _with(ALIASES, PERMITS) + """
SELECT commune, sum(logements_crees) AS logements FROM pe GROUP BY commune
ORDER BY logements DESC NULLS LAST, commune ASC NULLS LAST LIMIT 15"""

TOP_SALE_NAMES_SQL = _with(ALIASES, SALES) + """
SELECT nom_commune, count(*) AS mutations, avg(prix_bati_m2) AS prix_m2 FROM sa GROUP BY nom_commune
ORDER BY mutations DESC, nom_commune LIMIT 15"""

MIN_HISTORY_FILTER_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + """
SELECT code_insee, count(*) AS n_periods FROM panel GROUP BY code_insee HAVING count(*) >= 5"""

TOP_SERIES_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + """
SELECT code_insee, mean_value, CAST(row_number() OVER (ORDER BY mean_value DESC, code_insee) AS INTEGER) AS rank
FROM (
  SELECT code_insee, avg(nb_eleves_maternelle) AS mean_value FROM panel
  WHERE code_insee IN (SELECT code_insee FROM panel GROUP BY code_insee HAVING count(*) >= 5)
  GROUP BY code_insee HAVING avg(nb_eleves_maternelle) IS NOT NULL
  ORDER BY mean_value DESC, code_insee LIMIT 4)"""

LIST_MUNICIPALITIES_SQL = _with(MUNICIPALITIES) + """
SELECT code_insee, nom_commune, population, densite_hab_km2 FROM m ORDER BY nom_commune, code_insee"""

DEMOGRAPHIC_PROFILE_SQL = _with(MUNICIPALITIES, STATS) + """
SELECT m.code_insee, m.nom_commune, m.population, st.natalite_2022, st.cat_0_14_2020, st.densite_2021,
       st.pop_proj_2030
FROM m JOIN st ON m.code_insee = st.code_insee ORDER BY m.population DESC NULLS FIRST, m.code_insee"""

ENTITY_LOOKUP_SQL = _with(MUNICIPALITIES, STATS) + """
SELECT m.code_insee, m.nom_commune, m.population, m.densite_hab_km2, st.pop_2020, st.cat_0_14_2020,
       st.natalite_2022, st.densite_2021
FROM m LEFT JOIN st ON m.code_insee = st.code_insee
WHERE m.code_insee = (SELECT min(code_insee) FROM m)"""

ENTITY_HISTORY_SQL = _with(MUNICIPALITIES, ALIASES, SCHOOLS, ENROLMENT) + """
SELECT rentree, nb_classes, nb_eleves_total, nb_eleves_maternelle, nb_eleves_elementaire FROM en
WHERE code_insee = (SELECT min(code_insee) FROM en) ORDER BY rentree"""

RESOLVE_NAMES_SQL = _with(ALIASES) + f"""
SELECT 'schools' AS source, commune AS raw_name, upper({_strip('commune')}) AS normalized_name,
       au.code AS code_insee, count(*) AS n_rows
FROM school_enrolment LEFT JOIN au ON upper({_strip('commune')}) = au.alias GROUP BY ALL
UNION ALL
SELECT 'sales', nom_commune, upper({_strip('nom_commune')}), au.code, count(*)
FROM property_sales LEFT JOIN au ON upper({_strip('nom_commune')}) = au.alias GROUP BY ALL
UNION ALL
SELECT 'permits', commune, lower(commune), al.code, count(*)
FROM building_permits LEFT JOIN al ON lower(commune) = al.alias GROUP BY ALL"""

NULL_RATE_BY_YEAR_SQL = _with(ALIASES, SALES) + f"""
SELECT annee, n_rows, n_null_dates, {_round('100.0 * n_null_dates / n_rows', 1)} AS pct_null,
       avg(100.0 * n_null_dates / n_rows) OVER () AS mean_pct
FROM (SELECT annee, count(*) AS n_rows, count(*) FILTER (WHERE date_mutation IS NULL) AS n_null_dates
      FROM sa GROUP BY annee)"""

_TARGETS = ["nb_eleves_maternelle", "nb_eleves_elementaire", "nb_classes"]
_RAW_FEATURES = ["population", "pop_0_14_pct", "natalite", "nb_permis_logements", "densite", "log_collectif",
                 "log_individuel", "plh_logements", "nb_mutations"]

_CORR_COLS = _RAW_FEATURES + _TARGETS


def _corr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 THEN 1.0 END"
    return (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


CORRELATION_MATRIX_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + "\n".join(
    ("" if i == 0 else "UNION ALL\n")
    + f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr(a, b)} AS r FROM panel "
    + "WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _CORR_COLS)
    for i, (a, b) in enumerate((a, b) for a in _CORR_COLS for b in _CORR_COLS)
)

_PAIRS = [(a, b) for i, a in enumerate(_RAW_FEATURES) for b in _RAW_FEATURES[i + 1:]]

COLLINEAR_PAIRS_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + """
SELECT feature_a, feature_b, CAST(printf('%.3f', r) AS DOUBLE) AS r FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_corr(a, b)} AS r FROM panel WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in _CORR_COLS)
    for a, b in _PAIRS
) + """
) WHERE abs(r) > 0.6 ORDER BY abs(r) DESC, feature_a, feature_b"""

_INTERACTIONS = """
  population * pop_0_14_pct / 100.0 AS nb_enfants_0_14,
  nb_permis_logements / (CASE WHEN population < 1 THEN 1.0 ELSE population END) AS taux_croissance_logements,
  densite * natalite AS densite_natalite,
  log_collectif / (CASE WHEN log_collectif + log_individuel < 1 THEN 1.0 ELSE log_collectif + log_individuel END)
    AS pct_collectif"""

INTERACTION_FEATURES_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + f"""
SELECT code_insee, rentree, {_INTERACTIONS} FROM panel"""

_TC_FEATURES = _RAW_FEATURES + ["nb_enfants_0_14", "taux_croissance_logements", "densite_natalite", "pct_collectif"]

TARGET_CORRELATIONS_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + f""",
fe AS (SELECT *, {_INTERACTIONS} FROM panel),
c AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, '{f}' AS feature, {_corr(f, t)} AS r FROM fe" for t in _TARGETS for f in _TC_FEATURES
) + """
)
SELECT target, feature, r,
       CAST(row_number() OVER (PARTITION BY target ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM c"""

TRAINING_ROWS_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + """
SELECT * FROM panel WHERE population IS NOT NULL AND pop_0_14_pct IS NOT NULL AND natalite IS NOT NULL
  AND nb_permis_logements IS NOT NULL AND nb_eleves_maternelle IS NOT NULL
  AND nb_eleves_elementaire IS NOT NULL AND nb_classes IS NOT NULL"""

FEATURE_MATRIX_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + f"""
SELECT code_insee, rentree, CAST(population AS DOUBLE) AS population, pop_0_14_pct, natalite,
       CAST(nb_permis_logements AS DOUBLE) AS nb_permis_logements,
       nb_enfants_0_14, taux_croissance_logements, densite_natalite, pct_collectif,
       nb_eleves_maternelle, nb_eleves_elementaire, nb_classes
FROM (SELECT *, {_INTERACTIONS} FROM panel)
WHERE population IS NOT NULL AND pop_0_14_pct IS NOT NULL AND natalite IS NOT NULL
  AND nb_permis_logements IS NOT NULL AND nb_eleves_maternelle IS NOT NULL
  AND nb_eleves_elementaire IS NOT NULL AND nb_classes IS NOT NULL"""

TARGET_ENCODE_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + """
SELECT code_insee, count(nb_eleves_maternelle) AS n,
       (count(nb_eleves_maternelle) * avg(nb_eleves_maternelle)
        + 10.0 * (SELECT avg(nb_eleves_maternelle) FROM panel)) / (count(nb_eleves_maternelle) + 10.0) AS encoded
FROM panel GROUP BY code_insee"""

TARGET_ENCODE_TRAIN_ONLY_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + """,
fit AS (SELECT * FROM panel WHERE rentree <= (SELECT max(rentree) - 2 FROM panel) AND nb_eleves_maternelle IS NOT NULL),
g AS (SELECT avg(nb_eleves_maternelle) AS g FROM fit),
enc AS (SELECT code_insee, (count(*) * avg(nb_eleves_maternelle) + 10.0 * (SELECT g FROM g)) / (count(*) + 10.0) AS e
        FROM fit GROUP BY code_insee)
SELECT panel.code_insee, panel.rentree, coalesce(enc.e, (SELECT g FROM g)) AS encoded
FROM panel LEFT JOIN enc ON panel.code_insee = enc.code_insee"""


def _lags(t: str) -> str:
    w = "OVER (PARTITION BY code_insee ORDER BY rentree"
    return (
        f"lag({t}, 1) {w}) AS {t}_lag1, lag({t}, 2) {w}) AS {t}_lag2, lag({t}, 3) {w}) AS {t}_lag3, "
        f"avg({t}) {w} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS {t}_rolling_mean3, "
        f"lag({t}, 1) {w}) - lag({t}, 2) {w}) AS {t}_delta1"
    )


LAG_FEATURES_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + (
    "SELECT code_insee, rentree, " + ", ".join(_lags(t) for t in _TARGETS) + " FROM panel"
)

LATEST_FEATURES_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + f"""
SELECT p.code_insee, p.rentree, m.nom_commune, p.population, p.pop_0_14_pct, p.natalite, p.densite,
       p.log_collectif, p.log_individuel, p.plh_logements, p.nb_mutations, p.nb_permis_logements,
       p.nb_enfants_0_14, p.taux_croissance_logements, p.densite_natalite, p.pct_collectif
FROM (SELECT *, {_INTERACTIONS} FROM panel
      QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY rentree DESC) = 1) p
LEFT JOIN m ON p.code_insee = m.code_insee"""

COLD_START_FEATURES_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + f""",
base AS (
  SELECT m.code_insee, m.nom_commune, m.population, st.cat_0_14_2020 AS pop_0_14_pct, st.natalite_2022 AS natalite,
         st.densite_2021 AS densite, st.log_collectif, st.log_individuel, st.plh_nb_log_a_const AS plh_logements,
         (SELECT count(*) FROM sa WHERE sa.code_insee = m.code_insee
            AND sa.annee >= (SELECT max(rentree) + 1 FROM panel) - 3) AS nb_mutations,
         coalesce((SELECT sum(logements_crees) FROM pe WHERE pe.code_insee = m.code_insee), 0) AS nb_permis_logements
  FROM m LEFT JOIN st ON m.code_insee = st.code_insee
  WHERE m.code_insee NOT IN (SELECT code_insee FROM panel))
SELECT *, {_INTERACTIONS} FROM base"""

SERVING_LAGS_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + """,
h AS (SELECT * FROM panel QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY rentree DESC) <= 4),
v AS (
  SELECT code_insee,
""" + ",\n".join(
    f"    list({t} ORDER BY rentree) FILTER (WHERE {t} IS NOT NULL) AS {t}_v" for t in _TARGETS
) + """
  FROM h GROUP BY code_insee)
SELECT code_insee,
""" + ",\n".join(
    f"  CASE WHEN len(coalesce({t}_v, [])) >= 1 THEN {t}_v[-1] ELSE 0.0 END AS {t}_lag1,\n"
    f"  CASE WHEN len(coalesce({t}_v, [])) >= 2 THEN {t}_v[-2] ELSE 0.0 END AS {t}_lag2,\n"
    f"  CASE WHEN len(coalesce({t}_v, [])) >= 3 THEN {t}_v[-3] ELSE 0.0 END AS {t}_lag3,\n"
    f"  CASE WHEN len(coalesce({t}_v, [])) >= 1 THEN list_avg({t}_v[-3:]) ELSE 0.0 END AS {t}_rolling_mean3,\n"
    f"  CASE WHEN len(coalesce({t}_v, [])) >= 2 THEN {t}_v[-1] - {t}_v[-2] ELSE 0.0 END AS {t}_delta1"
    for t in _TARGETS
) + "\nFROM v"

_PANEL_NUMERIC = ["rentree", "nb_eleves_maternelle", "nb_eleves_elementaire", "nb_classes", "population",
                  "pop_0_14_pct", "natalite", "densite", "log_collectif", "log_individuel", "plh_logements",
                  "nb_mutations", "nb_logements_parcelle", "nb_batiments", "nb_permis_logements"]

DESCRIBE_COLUMNS_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max,
       CASE WHEN avg({c}) <> 0 AND stddev_samp({c}) IS NOT NULL
            THEN CAST(printf('%.1f', 100 * stddev_samp({c}) / abs(avg({c}))) AS DOUBLE) END AS cv
FROM panel"""
    for c in _PANEL_NUMERIC
)

IQR_OUTLIERS_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + """,
cp AS (SELECT * FROM panel WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in ["code_insee"] + _PANEL_NUMERIC) + """),
long AS (""" + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM cp" for c in _PANEL_NUMERIC) + """),
f AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name)
SELECT long.column_name, count(*) AS n_outliers, min(value) AS min_outlier, max(value) AS max_outlier,
       any_value(q1 - 1.5 * (q3 - q1)) AS lower_fence, any_value(q3 + 1.5 * (q3 - q1)) AS upper_fence
FROM long JOIN f ON long.column_name = f.column_name
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
GROUP BY long.column_name"""

_SCHOOL_CATEGORIES = ["code_departement", "secteur", "rep", "rep_plus"]

VALUE_COUNTS_SQL = """
WITH long AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM school_enrolment" for c in _SCHOOL_CATEGORIES
) + """)
SELECT column_name, value, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM long GROUP BY column_name, value"""

CONSTRAINT_VIOLATIONS_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS) + f""",
po AS (SELECT code_geographique AS code_insee FROM population_census WHERE code_geographique IN (SELECT code_insee FROM m)),
t AS (
  SELECT 'municipalities' AS table_name, code_insee FROM m
  UNION ALL SELECT 'municipal_stats', code_insee FROM st
  UNION ALL SELECT 'school_enrolment', code_insee FROM sc
  UNION ALL SELECT 'population_census', code_insee FROM po
  UNION ALL SELECT 'property_sales', code_insee FROM sa
  UNION ALL SELECT 'building_permits', code_insee FROM pe)
SELECT table_name, 'pk' AS rule, 'code_insee' AS column_name,
       count(*) - count(DISTINCT code_insee) AS n_violations
FROM t WHERE table_name IN ('municipalities', 'municipal_stats') GROUP BY table_name
UNION ALL
SELECT table_name, 'fk', 'code_insee', count(*) FILTER (WHERE code_insee IS NOT NULL
       AND code_insee NOT IN (SELECT code_insee FROM m))
FROM t WHERE table_name <> 'municipalities' GROUP BY table_name
UNION ALL SELECT 'municipalities', 'not_null', 'nom_commune', count(*) FILTER (WHERE nom_commune IS NULL) FROM m
UNION ALL SELECT 'school_enrolment', 'not_null', 'rentree', count(*) FILTER (WHERE rentree IS NULL) FROM sc
UNION ALL
SELECT table_name, 'length', 'code_insee', count(*) FILTER (WHERE length(code_insee) <> 5) FROM t GROUP BY table_name"""

LINEAR_TREND_FORECAST_SQL = _with(MUNICIPALITIES, STATS, ALIASES, SCHOOLS, SALES, PERMITS, PANEL) + """,
pts AS (SELECT code_insee, rentree, nb_eleves_maternelle AS y FROM panel WHERE nb_eleves_maternelle IS NOT NULL),
li AS (SELECT code_insee, regr_slope(y, rentree) AS slope, regr_intercept(y, rentree) AS b0, max(rentree) AS last
       FROM pts GROUP BY code_insee HAVING count(DISTINCT rentree) >= 2)
SELECT pts.code_insee, pts.rentree, 'fit' AS kind, b0 + slope * pts.rentree AS value, slope
FROM pts JOIN li ON pts.code_insee = li.code_insee
UNION ALL
SELECT code_insee, CAST(last + h AS INTEGER), 'forecast', b0 + slope * (last + h), slope
FROM li, range(1, 6) r(h)"""

LOAD_MUNICIPAL_STATS_SQL = _with(STATS) + "SELECT * FROM st"

_PROJECTS = f"""
pr AS (
  SELECT projet_id, {_pad('code_insee')} AS code_insee, {_num('surface_m2')} AS surface_m2,
         {_int('nb_pieces')} AS nb_pieces,
         CASE WHEN nb_logements IS NULL THEN 1 ELSE {_int('nb_logements')} END AS nb_logements
  FROM housing_projects)"""

VALIDATE_PROJECTS_SQL = _with(_PROJECTS) + """
SELECT projet_id, len(reasons) = 0 AS is_valid, reasons FROM (
  SELECT projet_id, list_filter([
      CASE WHEN code_insee IS NULL THEN 'code_insee' END,
      CASE WHEN surface_m2 IS NULL OR surface_m2 <= 0 THEN 'surface_m2' END,
      CASE WHEN nb_pieces IS NULL OR nb_pieces < 1 THEN 'nb_pieces' END,
      CASE WHEN nb_logements IS NULL OR nb_logements < 1 THEN 'nb_logements' END], lambda x: x IS NOT NULL) AS reasons
  FROM pr)"""

HOUSING_IMPACT_SQL = _with(_PROJECTS) + f"""
SELECT projet_id, {_round('c', 2)} AS enfants_estimes, {_round('c * CAST(0.45 AS DOUBLE)', 2)} AS maternelle_estimee,
       {_round('c * (CAST(1 AS DOUBLE) - CAST(0.45 AS DOUBLE))', 2)} AS elementaire_estimee,
       {_round('c / CAST(25 AS DOUBLE)', 2)} AS classes_supplementaires
FROM (
  SELECT projet_id,
         nb_logements * CAST(0.35 AS DOUBLE)
         * (CASE WHEN surface_m2 > 0 THEN least(surface_m2 / CAST(80 AS DOUBLE), CAST(2 AS DOUBLE)) ELSE CAST(1 AS DOUBLE) END)
         * (CASE WHEN nb_pieces > 0 THEN least(nb_pieces / CAST(4 AS DOUBLE), CAST(1.5 AS DOUBLE)) ELSE CAST(1 AS DOUBLE) END) AS c
  FROM pr
  WHERE code_insee IS NOT NULL AND surface_m2 > 0 AND nb_pieces >= 1 AND nb_logements >= 1)"""

_FM_ROWS = FEATURE_MATRIX_SQL.replace("SELECT code_insee, rentree, CAST(population", "SELECT * FROM (SELECT code_insee, rentree, CAST(population", 1) + ")"

GROUP_HOLDOUT_SQL = f"""
WITH g AS (SELECT DISTINCT code_insee FROM ({_FM_ROWS})),
r AS (SELECT code_insee, row_number() OVER (ORDER BY md5('42:' || code_insee), code_insee) AS rk,
             count(*) OVER () AS n FROM g)
SELECT code_insee, rk <= greatest(1, floor(n * 0.2)) AS is_test FROM r"""

_ROW_RANKS = f"""
WITH k AS (SELECT code_insee, rentree FROM ({_FM_ROWS})),
r AS (SELECT code_insee, rentree,
             row_number() OVER (ORDER BY md5('42:' || code_insee || ':' || CAST(rentree AS VARCHAR)), code_insee, rentree) AS rk,
             count(*) OVER () AS n FROM k)"""

ROW_HOLDOUT_SQL = _ROW_RANKS + """
SELECT code_insee, rentree, rk <= ceil(n * 0.2) AS is_test FROM r"""

_FOLDS = """
f AS (SELECT code_insee, rentree, n // 5 AS q, n % 5 AS rem, rk - 1 AS pos FROM r),
folds AS (SELECT code_insee, rentree,
                 CAST(CASE WHEN pos < rem * (q + 1) THEN pos // (q + 1) ELSE rem + (pos - rem * (q + 1)) // q END AS INTEGER) AS fold
          FROM f)"""

ROW_KFOLD_SQL = _ROW_RANKS + "," + _FOLDS + "\nSELECT * FROM folds"

FOLD_MEMBERSHIP_SQL = _ROW_RANKS + "," + _FOLDS + """
SELECT code_insee, """ + ", ".join(
    f"CAST(max(CASE WHEN fold = {i} THEN 1 ELSE 0 END) AS INTEGER) AS fold_{i}" for i in range(5)
) + ", CAST(" + " + ".join(f"max(CASE WHEN fold = {i} THEN 1 ELSE 0 END)" for i in range(5)) + """ AS INTEGER) AS n_folds
FROM folds GROUP BY code_insee"""

_RAW_TABLES = ["municipalities", "municipal_stats", "name_aliases", "population_census", "etl_runs",
               "school_enrolment", "property_sales", "building_permits", "parcel_dwellings", "buildings",
               "housing_projects"]

_MISSING = ("CASE WHEN COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) IN ('DOUBLE', 'FLOAT') "
            "AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE))) THEN 1 ELSE 0 END")

TABLE_VOLUMES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS n_columns"
    for t in _RAW_TABLES
)

MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, column_name, {_round(f'100.0 * n / (SELECT count(*) FROM {t})', 2)} AS pct_null "
    f"FROM (UNPIVOT (SELECT sum({_MISSING}) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE n) WHERE n > 0"
    for t in _RAW_TABLES
)

_KEYS = {
    "municipalities": ["code_insee"], "municipal_stats": ["code_insee"], "name_aliases": ["alias", "lookup"],
    "population_census": ["code_geographique", "tranche_age", "nationalite", "sexe"],
    "etl_runs": ["table_name", "loaded_at"], "school_enrolment": ["rentree_scolaire", "numero_ecole"],
    "property_sales": ["idmutation"], "building_permits": ["numero_permis"], "parcel_dwellings": ["parcelle"],
    "buildings": ["id_bati3d"], "housing_projects": ["projet_id"],
}

KEY_QUALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(DISTINCT row({', '.join(k)})) FROM {t}) AS surplus_rows,
       CASE WHEN (SELECT count(*) FROM {t}) > 0 THEN 100.0 * (SELECT sum(n) FROM (UNPIVOT (SELECT sum({_MISSING}) FROM {t})
            ON COLUMNS(*) INTO NAME c VALUE n)) / ((SELECT count(*) FROM {t})
            * (SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')) END AS pct_null_cells"""
    for t, k in _KEYS.items()
)

# Queries whose row order is part of the result; the others are compared as sets of rows.
ORDERED = {"list_municipalities", "demographic_profile", "entity_history", "collinear_pairs"}

REFERENCE_SQL = {
    "load_municipalities": LOAD_MUNICIPALITIES_SQL,
    "load_municipal_stats": LOAD_MUNICIPAL_STATS_SQL,
    "linear_trend_forecast": LINEAR_TREND_FORECAST_SQL,
    "load_schools": LOAD_SCHOOLS_SQL,
    "load_sales": LOAD_SALES_SQL,
    "load_permits": LOAD_PERMITS_SQL,
    "load_population": LOAD_POPULATION_SQL,
    "load_parcels": LOAD_PARCELS_SQL,
    "load_buildings": LOAD_BUILDINGS_SQL,
    "load_projects": LOAD_PROJECTS_SQL,
    "enrolment_by_year": ENROLMENT_BY_YEAR_SQL,
    "build_panel": BUILD_PANEL_SQL,
    "permit_totals": PERMIT_TOTALS_SQL,
    "trailing_sales_count": TRAILING_SALES_COUNT_SQL,
    "global_stock_counts": GLOBAL_STOCK_COUNTS_SQL,
    "coverage_gaps": COVERAGE_GAPS_SQL,
    "yearly_totals": YEARLY_TOTALS_SQL,
    "panel_coverage": PANEL_COVERAGE_SQL,
    "etl_status": ETL_STATUS_SQL,
    "school_mix": SCHOOL_MIX_SQL,
    "top_latest_year": TOP_LATEST_YEAR_SQL,
    "top_permit_names": TOP_PERMIT_NAMES_SQL,
    "top_sale_names": TOP_SALE_NAMES_SQL,
    "min_history_filter": MIN_HISTORY_FILTER_SQL,
    "top_series": TOP_SERIES_SQL,
    "list_municipalities": LIST_MUNICIPALITIES_SQL,
    "demographic_profile": DEMOGRAPHIC_PROFILE_SQL,
    "entity_lookup": ENTITY_LOOKUP_SQL,
    "entity_history": ENTITY_HISTORY_SQL,
    "resolve_names": RESOLVE_NAMES_SQL,
    "null_rate_by_year": NULL_RATE_BY_YEAR_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "collinear_pairs": COLLINEAR_PAIRS_SQL,
    "interaction_features": INTERACTION_FEATURES_SQL,
    "target_correlations": TARGET_CORRELATIONS_SQL,
    "training_rows": TRAINING_ROWS_SQL,
    "feature_matrix": FEATURE_MATRIX_SQL,
    "target_encode": TARGET_ENCODE_SQL,
    "target_encode_train_only": TARGET_ENCODE_TRAIN_ONLY_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "latest_features": LATEST_FEATURES_SQL,
    "cold_start_features": COLD_START_FEATURES_SQL,
    "serving_lags": SERVING_LAGS_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "validate_projects": VALIDATE_PROJECTS_SQL,
    "housing_impact": HOUSING_IMPACT_SQL,
    "group_holdout": GROUP_HOLDOUT_SQL,
    "row_holdout": ROW_HOLDOUT_SQL,
    "row_kfold": ROW_KFOLD_SQL,
    "fold_membership": FOLD_MEMBERSHIP_SQL,
    "table_volumes": TABLE_VOLUMES_SQL,
    "missing_report": MISSING_REPORT_SQL,
    "key_quality": KEY_QUALITY_SQL,
}
