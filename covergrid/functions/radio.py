"""Radio technology classifiers.

Two classifiers exist. The deployed one (``rules="etl"``) applies ordered rules to
the upper-cased, untrimmed label; the simpler write-up one (``rules="substring"``)
only tests four substrings. Both are plain ``CASE WHEN`` chains.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the deployed classifier's exact-match classes.
THREE_G_LABELS = ["UMTS", "WCDMA", "HSPA", "HSPA+", "3G"]
TWO_G_LABELS = ["GSM", "EDGE", "2G"]
# Substrings that mark a 5G label in the deployed classifier.
FIVE_G_SUBSTRINGS = ["5G_NR", "NR5G", "NSA5G"]
# "NR" with no ASCII letter directly before or after it.
NR_TOKEN_PATTERN = r"(?<![A-Z])NR(?![A-Z])"

CLASSES = ["5G", "LTE", "3G", "2G", "OTHER"]


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def radio_class(radio: str | Column = "radio") -> Column:
    """Deployed classifier: first matching rule wins, NULL counts as ''."""
    s = F.upper(F.coalesce(_c(radio), F.lit("")))
    five_g = s.rlike(NR_TOKEN_PATTERN) | (s == "5G")
    for sub in FIVE_G_SUBSTRINGS:
        five_g = five_g | s.contains(sub)
    return (
        F.when(five_g, "5G")
        .when(s.contains("LTE"), "LTE")
        .when(s.isin(*THREE_G_LABELS), "3G")
        .when(s.isin(*TWO_G_LABELS), "2G")
        .otherwise("OTHER")
    )


def radio_class_substring(radio: str | Column = "radio") -> Column:
    """Write-up classifier: substrings 5G, LTE, UMTS, GSM in that order."""
    s = F.upper(F.coalesce(_c(radio), F.lit("")))
    return (
        F.when(s.contains("5G"), "5G")
        .when(s.contains("LTE"), "LTE")
        .when(s.contains("UMTS"), "3G")
        .when(s.contains("GSM"), "2G")
        .otherwise("OTHER")
    )


def classifier(rules: str):
    if rules == "etl":
        return radio_class
    if rules == "substring":
        return radio_class_substring
    raise ValueError(f"unknown radio rules: {rules!r}")
