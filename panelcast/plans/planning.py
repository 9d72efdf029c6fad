"""Planning jobs over a folder of raw tables: school needs, cohorts, housing and price checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import planning, scoring
from panelcast.plans.workspace import EnrolmentWorkspace


def school_needs(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality, pupils and classes added by all valid projects, beside its newest enrolment."""
    ws = EnrolmentWorkspace(spark, root)
    valid = scoring.validate_projects(ws.projects).filter("is_valid")
    return planning.school_needs(valid, ws.municipalities, ws.panel)


def permit_lead_effect(spark: SparkSession, root: str) -> DataFrame:
    """Pupils that a permitted dwelling brings, zero to five years after its permit."""
    ws = EnrolmentWorkspace(spark, root)
    return planning.permit_lead_effect(ws.enrolment, ws.permits)


def cohort_projection(spark: SparkSession, root: str) -> DataFrame:
    """Next year's pupils per municipality and grade."""
    return planning.cohort_projection(EnrolmentWorkspace(spark, root).schools)


def school_double_counts(spark: SparkSession, root: str) -> DataFrame:
    """Yearly pupil totals with and without repeated and re-issued school rows."""
    return planning.school_double_counts(EnrolmentWorkspace(spark, root).schools)


def housing_stock_check(spark: SparkSession, root: str) -> DataFrame:
    """Parcel file and building register compared per municipality."""
    ws = EnrolmentWorkspace(spark, root)
    return planning.housing_stock_check(ws.parcels, ws.buildings, ws.municipalities)


def sale_price_trends(spark: SparkSession, root: str) -> DataFrame:
    """Median sale price per square metre by municipality and year."""
    return planning.sale_price_trends(EnrolmentWorkspace(spark, root).sales)
