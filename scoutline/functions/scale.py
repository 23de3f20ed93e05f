"""The 20-80 scouting scale, where 50 is average and 10 points equal one standard deviation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoutline.functions.statistics import clamp

# Scouting labels for the scale's anchor grades.
ANCHOR_LABELS = {
    20: "Poor",
    30: "Well Below Average",
    40: "Below Average",
    50: "Average",
    60: "Above Average",
    70: "Well Above Average",
    80: "Elite",
}
LOWEST = min(ANCHOR_LABELS)
HIGHEST = max(ANCHOR_LABELS)

# The width of a normal 95% interval, in standard deviations.
INTERVAL_WIDTH = 3.92


def to_grade(z: Column) -> Column:
    """Convert a z-score to a grade. The result is not clipped, so outliers fall outside 20-80."""
    return 50 + 10 * z


def invert_grade(grade: Column) -> Column:
    """Invert a grade for a metric where lower is better."""
    return 100 - grade


def floor_to_five(grade: Column) -> Column:
    """Round a grade down to a multiple of 5."""
    return F.floor(grade / 5) * 5.0


def for_display(grade: Column) -> Column:
    """Round a grade to two decimal places using half-even rounding."""
    return F.bround(grade, 2)


def nearest_anchor(grade: Column) -> Column:
    """Round a grade to the nearest of 20, 30, ..., 80, with ties rounding up."""
    return (F.floor((clamp(grade, LOWEST, HIGHEST) + 5) / 10) * 10).cast("int")


def anchor_label(anchor: Column) -> Column:
    """Look up the scouting label for an anchor grade."""
    labels = F.map_from_arrays(
        F.lit(list(ANCHOR_LABELS)), F.lit(list(ANCHOR_LABELS.values()))
    )
    return labels[anchor]


def interval_sd(lower: Column, upper: Column) -> Column:
    """Return the standard deviation implied by a 95% interval; negative for reversed bounds."""
    return (upper - lower) / INTERVAL_WIDTH
