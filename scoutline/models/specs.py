"""Pitch model specifications: row filter, features, target and loss."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoutline.settings import TRACKING_COLUMNS

CLASSIFIER_LOSSES = ("log_loss", "brier")
REGRESSOR_LOSSES = ("mse", "mae")
RANKING_METRICS = ("roc_auc", "average_precision")


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model to train on prepared pitches.

    ``rows`` is a SQL predicate that selects the training pitches. ``loss`` is the metric for
    hyperparameter tuning, and also determines whether the model is a classifier or a regressor.
    For a binary target it may also be one of the ``RANKING_METRICS``.
    """

    name: str
    rows: str
    features: tuple[str, ...]
    target: str
    loss: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        if self.loss not in CLASSIFIER_LOSSES + REGRESSOR_LOSSES + RANKING_METRICS:
            raise ValueError(f"Model {self.name} has the unknown loss {self.loss}")
        if not self.features or self.target in self.features:
            raise ValueError(
                f"Model {self.name} needs features, and its target cannot be one"
            )

    @property
    def is_classifier(self) -> bool:
        """Whether the model predicts class probabilities."""
        return self.loss not in REGRESSOR_LOSSES

    @property
    def is_ranked(self) -> bool:
        """Whether the model is evaluated with a ranking metric, where higher is better."""
        return self.loss in RANKING_METRICS

    @property
    def condition(self) -> str:
        """SQL predicate combining the row filter with not-null checks on the features and target."""
        not_null_checks = (
            f"{name} IS NOT NULL" for name in (*self.features, self.target)
        )
        return " AND ".join((f"({self.rows})", *not_null_checks))

    def training_rows(self, prepared: DataFrame) -> DataFrame:
        """Filter to the training pitches and select the features and target."""
        return prepared.where(self.condition).selectExpr(*self.features, self.target)


PITCH_AND_COUNT_FEATURES = (*TRACKING_COLUMNS, "balls", "strikes")

STRIKE = ModelSpec("strike", "decision = 0", TRACKING_COLUMNS, "cstrike", "log_loss")
CONTACT = ModelSpec(
    "contact", "decision = 1", PITCH_AND_COUNT_FEATURES, "contact", "log_loss"
)
SWING = ModelSpec("swing", "true", PITCH_AND_COUNT_FEATURES, "decision", "log_loss")
OUTCOME = ModelSpec(
    "outcome", "contact = 1", PITCH_AND_COUNT_FEATURES, "bb_barrels", "log_loss"
)
EXIT_VELOCITY = ModelSpec(
    "exit_velocity",
    "contact = 1",
    (*PITCH_AND_COUNT_FEATURES, "launch_angle"),
    "launch_speed",
    "mse",
)

PITCH_MODELS = (STRIKE, CONTACT, SWING, OUTCOME, EXIT_VELOCITY)
