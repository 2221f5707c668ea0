"""Column functions that turn measures into the dashboard's labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def risk_tier(days: Column) -> Column:
    """Risk tier from the worst delay in days: over 360 CRITIQUE, over 180 ELEVE,
    over 90 MOYEN, over 30 FAIBLE, else SAIN."""
    return (
        F.when(days > 360, "CRITIQUE")
        .when(days > 180, "ELEVE")
        .when(days > 90, "MOYEN")
        .when(days > 30, "FAIBLE")
        .otherwise("SAIN")
    )


def reminder_tier(rate: Column) -> Column:
    """Effectiveness tier from the rounded payment rate: at least 50 EFFICACE,
    at least 20 MOYENNE, else FAIBLE."""
    return F.when(rate >= 50, "EFFICACE").when(rate >= 20, "MOYENNE").otherwise("FAIBLE")


def active_dispute_flag(open_count: Column, ongoing_count: Column) -> Column:
    """'OUI' when a customer has an open or ongoing dispute, else 'NON'."""
    return F.when(open_count + ongoing_count > 0, "OUI").otherwise("NON")


def contract_status(active_count: Column, suspended_count: Column) -> Column:
    """Overall contract status: any active contract CLIENT_ACTIF, else any
    suspended CLIENT_SUSPENDU, else CLIENT_CHURN."""
    return (
        F.when(active_count > 0, "CLIENT_ACTIF")
        .when(suspended_count > 0, "CLIENT_SUSPENDU")
        .otherwise("CLIENT_CHURN")
    )
