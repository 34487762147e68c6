"""Business parameters of every KPI family, as frozen dataclasses.

Defaults are the constants the analytics are defined with; a caller changes
them by passing another instance, never by editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReviewCountryParams:
    """How a review line's country is resolved from its legal employer's name."""

    # Normalised employer text containing one of these means Luxembourg
    # (subsidiary names can be added here).
    luxembourg_keywords: tuple[str, ...] = ("luxembourg",)
    france_keywords: tuple[str, ...] = ("france",)


@dataclass(frozen=True)
class ValueParams:
    scopes: tuple[str, ...] = ("group", "europe")
    # Trimmed ledger labels of the three P&L lines used.
    revenue_metric: str = "Net Banking Income (PNB)"
    other_costs_metric: str = "Other Operating Costs"
    personnel_costs_metric: str = "Total Personnel Costs"


@dataclass(frozen=True)
class RiskParams:
    horizon_months: int = 6
    trailing_months: int = 12
    new_joiner_months: float = 24.0
    absence_quantile: float = 0.90
    training_quantile: float = 0.75
    post_threshold_months: float = 36.0
    post_span_months: float = 60.0
    segment_smoothing: float = 20.0
    # Weights of new joiner, low performance, high absence, low training,
    # long time in post and segment risk, in that order.
    weights: tuple[float, float, float, float, float, float] = (0.25, 0.20, 0.20, 0.15, 0.10, 0.10)
    band_quantiles: tuple[float, float] = (0.33, 0.67)
    band_fallback_cuts: tuple[float, float] = (0.33, 0.66)
    segment_keys: tuple[str, ...] = ("country", "entity", "job")
    # Rank accuracy of the sketch used to bracket exact quantiles of continuous scores.
    quantile_sketch_accuracy: int = 100000


@dataclass(frozen=True)
class LearningParams:
    completed_statuses: tuple[str, ...] = ("realise", "completed", "completee")
    hours_quantile: float = 0.95
    # Index weights of hours, delayed survey, immediate survey and certification.
    weights: tuple[float, float, float, float] = (0.40, 0.30, 0.20, 0.10)
    cancelled_cold_statuses: tuple[str, ...] = ("annulee", "non envoyee", "en attente")


@dataclass(frozen=True)
class AbsenceParams:
    working_days_per_fte: float = 220.0
    finance_scope: str = "group"
    keep_missing_entity: bool = False
    unknown_label: str = "Unknown"
    top_loads: int = 200


@dataclass(frozen=True)
class RoleParams:
    countries: tuple[str, ...] = ("France", "Luxembourg")
    excluded_jobs: tuple[str, ...] = ("", "total", "total general")
    review_country: ReviewCountryParams = field(default_factory=ReviewCountryParams)


@dataclass(frozen=True)
class ModelParams:
    features: tuple[str, ...] = (
        "tenure_months",
        "months_in_current_post",
        "absence_days_12m",
        "training_hours_12m",
        "performance_score",
        "new_joiner_risk",
        "low_performance_risk",
        "high_absence_risk",
        "low_training_risk",
        "long_time_in_post_risk",
        "segment_risk",
    )
    test_fraction: float = 0.25
    seed: int = 7
    min_positives: int = 30
    trees: int = 180
    depth: int = 3
    step: float = 0.07
    top_fraction: float = 0.10
    # Boosting runs a few Spark jobs per tree, so the train rows are spread over
    # as few partitions as keep every core busy and each partition this size or less.
    rows_per_fit_partition: int = 2_000_000


@dataclass(frozen=True)
class SegmentParams:
    features: tuple[str, ...] = (
        "tenure_months",
        "months_in_current_post",
        "absence_days_12m",
        "training_hours_12m",
        "performance_score",
    )
    k: int = 5
    starts: int = 12
    starts_at_once: int = 4
    seed: int = 7


@dataclass(frozen=True)
class ActionParams:
    value_share: float = 0.40
    money_scale: float = 1000.0
    default_persona: str = "Workforce"


@dataclass(frozen=True)
class Lever:
    scenario: str
    absence_cut: float | None
    retained_share: float | None
    uplift: float | None
    assumption: str


# The three steering-committee scenarios: name, absence-drag cut, retained share
# of the High band, value uplift on the retained, and the stated assumption.
DEFAULT_LEVERS: tuple[Lever, ...] = (
    Lever("A. Cut absence drag by 1 percentage point", 0.01, None, None,
          "Days no longer lost are worked, and each is worth what a day is worth today."),
    Lever("B. Retain 25% of the at-risk population", None, 0.25, 0.10,
          "Replacing a leaver costs a tenth of their yearly value; those who stay save it."),
    Lever("C. Combined (A + B)", 0.01, 0.25, 0.10,
          "Neither measure weakens the other, so their factors are multiplied."),
)
