"""Constants of the loan book and the defaults of the feature jobs.

Every value a job depends on lives here, in one frozen dataclass, so that a run
can be reproduced from its configuration alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# The seven overdue tiers, lowest first: right-closed day ranges of days_overdue.
TIER_LABELS: tuple[str, ...] = (
    "(-1, 0]",
    "(0, 7]",
    "(7, 30]",
    "(30, 60]",
    "(60, 90]",
    "(90, 120]",
    "(120, 10000]",
)

# Tiers at most seven days overdue; loans in any other tier (or none) carry a provision.
NO_PROVISION_TIERS: tuple[str, ...] = ("(-1, 0]", "(0, 7]")

# Ledger transaction types after trimming and lower-casing.
TXN_TYPES: tuple[str, ...] = (
    "pay_installment",
    "disbursement",
    "admin_fee",
    "late_fee",
    "reversal",
)
PAYMENT_TYPE = "pay_installment"

# Reschedule event kinds, compared exactly.
RESCHEDULED = "rescheduled"
POSTPONED = "postponed"

# Risk segments, each with its own model.
SEGMENTS: tuple[str, ...] = ("provision", "variable", "static")

# Snapshot measures whose month-over-month change, volatility and correlation are tracked.
BALANCE_MEASURES: tuple[str, ...] = (
    "principal_overdue",
    "interest_overdue",
    "days_overdue",
    "installments_overdue",
    "principal_paid",
    "wallet",
    "provision",
)
CORRELATION_MEASURES: tuple[str, ...] = (
    "principal",
    "principal_overdue",
    "interest_overdue",
    "installments_overdue",
    "days_overdue",
    "principal_paid",
    "wallet",
    "provision",
)

# Categorical columns that are one-hot encoded for the models (governorate is dropped).
CATEGORICAL_COLUMNS: tuple[str, ...] = (
    "beneficiary_type",
    "business_sector",
    "gender",
    "overdue_tier",
)

DAY_MS = 86_400_000
MONTH30_MS = 30 * DAY_MS
YEAR360_MS = 360 * DAY_MS


@dataclass(frozen=True)
class BookConfig:
    """Parameters of the feature jobs, with the values the pipeline was tuned on."""

    utc_offset_hours: int = 2
    excluded_months: tuple[date, ...] = (
        date(2019, 9, 1),
        date(2019, 10, 1),
        date(2019, 11, 1),
        date(2019, 12, 1),
    )
    missing_event_date: date = date(2018, 1, 1)
    never_overdue_months: int = 50
    never_overdue_sentinel: int = 999
    no_payment_months: int = 999
    training_min_tenure: int = 2
    early_days_min_tenure: int = 1
    correlation_threshold: float = 0.95
    sample_size: int = 200_000
    test_fraction: float = 0.3
    split_seed: int = 42
    model_seed: int = 40
    undersample_ratios: dict = field(
        default_factory=lambda: {"provision": None, "variable": 1.0, "static": 0.1}
    )

    @property
    def offset_ms(self) -> int:
        return self.utc_offset_hours * 3_600_000


DEFAULT = BookConfig()
DEFAULT_LABEL_MONTH = date(2021, 1, 1)
DEFAULT_SCORING_MONTH = date(2021, 4, 1)
