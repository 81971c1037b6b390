"""Business constants of the SLA and risk jobs.

The values below define the results; change them only together with the
service-level agreement they describe.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Instant a run treats as "now"; every age and open-ended duration is measured to it.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 5, 0, 0, 0)

# Status values that mean a ticket is still being worked on (exact text).
OPEN_STATUSES = ("Assigned", "Pending", "In Progress", "Open", "New")

# Working window: 09:00 to midnight, Monday to Friday, holidays excluded.
WORKDAY_START_HOUR = 9
WORKDAY_HOURS = 15

# Severity bands on working hours, upper bound inclusive, then the breach label.
SEVERITY_BANDS = ((6.0, "S1"), (12.0, "S2"), (105.0, "S3"), (210.0, "S4"))
BREACH_SEVERITY = "S4+ (Breach)"

# SLA target in working hours per model severity class.
SLA_TARGET_HOURS = {"S1": 6.0, "S2": 12.0, "S3": 105.0, "S4": 210.0}

# Historical breach percentage used when a severity class has no history.
DEFAULT_SEVERITY_RISK = {"S1": 60.0, "S2": 45.0, "S3": 25.0, "S4": 10.0}

# Report duration bands on working hours: (upper edge inclusive, label); the
# first band also includes 0, values above the last edge get no band.
DURATION_BANDS = (
    (4.0, "<=4h"), (8.0, "4-8h"), (12.0, "8-12h"), (24.0, "12-24h"), (48.0, "24-48h"),
    (72.0, "48-72h"), (105.0, "72-105h"), (140.0, "105-140h"), (210.0, "140-210h"),
    (99999.0, ">210h"),
)

# Risk cut-offs.
HIGH_RISK = 70.0
MEDIUM_RISK = 40.0
URGENCY_STEPS = ((1.0, 25), (0.75, 15), (0.5, 8))
CATEGORY_RISK_WEIGHT = 30.0
ZOMBIE_AGE_MULTIPLE = 2.0

# Classification confidence cut-offs on the winning category score.
CONFIDENCE_HIGH = 10
CONFIDENCE_MEDIUM = 6
MAX_RULE_TEXT = 4000
MAX_REASON_TOKENS = 40
MAX_REASON_CUES = 4
DEFAULT_RULE_SCORE = 8

# Applications recognised in product tier 2 (first match wins), else OTHER.
APPLICATION_KEYWORDS = ("TRADEX", "VOYAGER")

# Text similarity.
SAME_CATEGORY_BONUS = 0.15
VOCAB_MIN_DF = 2
VOCAB_MAX_TERMS = 5000
SIMILAR_TOP_K = 9
SUGGESTIONS_PER_TICKET = 3
MIN_KB_ROWS = 10
NOTE_KEY_CHARS = 60
# Resolution notes that carry no fix, lower-cased.
JUNK_NOTES = ("advise user to try again", "amend manually via call")

# Boosted-tree model.
MODEL_FEATURES = (
    "severity_num", "sla_target_hours", "cat_breach_rate", "cat_median_hours",
    "cat_p75_hours", "cat_p90_hours", "cat_ticket_count", "hour_reported", "day_of_week",
    "is_monday", "is_friday", "is_weekend", "is_after_hours", "month_num", "quarter",
    "is_qtr_end", "category_enc", "app_enc", "func_enc", "team_enc",
)
MIN_TRAINING_ROWS = 10


@dataclass(frozen=True)
class ModelParams:
    """Gradient-boosted tree settings and the calibration fold count."""

    max_iter: int = 300
    step_size: float = 0.08
    max_depth: int = 4
    subsampling_rate: float = 0.85
    seed: int = 42
    folds: int = 5
    test_fraction: float = 0.2


@dataclass(frozen=True)
class RunConfig:
    """Everything a run depends on besides its input tables."""

    as_of: _dt.datetime = DEFAULT_AS_OF
    model: ModelParams = field(default_factory=ModelParams)

# Drift check of the breach model: tickets reported from this day on test a model fitted on
# those resolved before it; below this AUC the model needs retraining.
DRIFT_FROM = _dt.datetime(2025, 7, 1)
RETRAIN_BELOW_AUC = 0.65
