"""Pitch feed constants and default settings for a grading run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Game types included in the analysis: the regular season and the four playoff rounds.
GAME_TYPES = ("R", "F", "D", "L", "W")
PLAYOFF_GAME_TYPES = GAME_TYPES[1:]

# Values of the ``description`` column that indicate a take (no swing) or contact.
TAKE_DESCRIPTIONS = (
    "ball",
    "called_strike",
    "blocked_ball",
    "hit_by_pitch",
    "pitchout",
)
CONTACT_DESCRIPTIONS = (
    "hit_into_play",
    "foul",
    "foul_tip",
    "foul_bunt",
    "bunt_foul_tip",
    "foul_pitchout",
)

# Tracking measurements for every pitch: movement, plate location and velocity.
TRACKING_COLUMNS = ("pfx_x", "pfx_z", "plate_x", "plate_z", "release_speed")

# Maps each skill's column prefix to its display name in reports.
SKILLS = {
    "dec": "Swing Decision",
    "pow": "Power",
    "prep": "Preparedness",
    "con": "Contact",
}

MIN_QUALIFYING_PITCHES = 1000
MIN_CLASS_PITCHES = 10
MIN_POWER_SCORES = 10

OVERALL_SEASON = 2022
OVERALL_TARGET = "wrc_plus"
NUM_DRAWS = 200
MAX_INVALID_FRACTION = 0.2
HOLDOUT_FRACTION = 0.3
SEED = 6


@dataclass(frozen=True)
class Prior:
    """The prior distribution of a skill, in that skill's units."""

    mean: float
    sd: float


LEAGUE_PRIORS = {
    "dec": Prior(0.0, 0.015),
    "pow": Prior(0.5, 1.5),
    "prep": Prior(50.0, 21.5),
    "con": Prior(0.0, 0.09),
}


@dataclass(frozen=True)
class Period:
    """An inclusive range of game dates. The bounds may be given in either order."""

    start: date
    end: date

    def __post_init__(self) -> None:
        first, last = sorted((self.start, self.end))
        object.__setattr__(self, "start", first)
        object.__setattr__(self, "end", last)

    @classmethod
    def between(cls, start: str, end: str) -> Period:
        """Create a period from two ``yyyy-MM-dd`` date strings."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def season(cls, year: int) -> Period:
        """Create a period covering a full calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))


TRAINING_PERIOD = Period.between("2018-01-01", "2021-12-31")
GRADING_PERIOD = Period.between("2024-04-01", "2024-12-31")
