"""Pitch outcome labels derived from the feed by exact string matching. Labels are never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoutline.settings import CONTACT_DESCRIPTIONS, TAKE_DESCRIPTIONS


def swing_flag(description: Column) -> Column:
    """Return 0 for a take and 1 otherwise, including for null or unknown descriptions."""
    return F.when(description.isin(*TAKE_DESCRIPTIONS), 0).otherwise(1)


def contact_flag(description: Column) -> Column:
    """Return 1 for contact (fair or foul) and 0 otherwise."""
    return F.when(description.isin(*CONTACT_DESCRIPTIONS), 1).otherwise(0)


def called_strike_flag(description: Column) -> Column:
    """Return 1 for a called strike and 0 otherwise."""
    return description.eqNullSafe("called_strike").cast("int")


def count_label(balls: Column, strikes: Column) -> Column:
    """Format the count as a string such as ``3-2``, omitting null values."""
    return F.concat_ws("", balls, F.lit("-"), strikes)


def batted_ball_class(trajectory: Column, quality: Column) -> Column:
    """Concatenate trajectory and contact quality, e.g. ``fly_ball6``; empty for a foul."""
    return F.concat_ws("", trajectory, quality)


def pitch_result(description: Column, ball_class: Column) -> Column:
    """Return the description, or the batted-ball class for balls in play and null descriptions."""
    return F.when(description != "hit_into_play", description).otherwise(ball_class)
