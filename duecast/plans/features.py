"""Shared feature frames of a book for a set of label months.

`Features` builds each intermediate frame once (snapshot statistics, schedule
statistics, event statistics, payment gaps...) and hands the same lazy frame
to every job and plan that needs it, so one plan reads each input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.config import CATEGORICAL_COLUMNS, DEFAULT_LABEL_MONTH
from duecast.functions.calendar import add_months, as_months
from duecast.functions.keyed import side_by_side
from duecast.operators import history, labels, ledger, schedule, segments
from duecast.sources.tables import Book


KEY = ["loan_id", "label_month"]

# Frames that a full training or scoring plan writes as tables in the session's
# shared checkpoint folder. A stage sorts the sides of all its joins at once, and each
# sort holds memory until the stage ends, so a plan must not join many frames in one.
SHARED = ("active", "stats", "inst_stats", "payment_label", "loan_rows")

HISTORY_FEATURES = [
    "months_since_last_overdue",
    "never_overdue",
    "overdue_tier",
    "is_mature",
    "rescheduled_insts",
    "postponed_insts",
    "rescheduled_times",
    "days_since_last_rescheduled",
    "days_since_last_postponed",
    "is_rescheduled_inst",
    "is_postponed_inst",
    "days_till_next_inst",
    "days_till_next_inst_isna",
]


class Features:
    """Shared feature frames of one book and a set of label months.

    Without `labelled`, `loan_rows` leaves out what happened in the label months.
    """

    def __init__(self, book: Book, months=DEFAULT_LABEL_MONTH, checkpoint: bool = False, labelled: bool = True):
        self.book = book
        self.months = as_months(months)
        self.cfg = book.cfg
        self.checkpoint = checkpoint
        self.labelled = labelled
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            df = build()
            if self.checkpoint and name in SHARED:
                from duecast.session import materialize

                df = materialize(df, name)
            self._cache[name] = df
        return self._cache[name]

    @property
    def snap(self) -> DataFrame:
        return self._get("snap", self.book.snapshots)

    @property
    def inst(self) -> DataFrame:
        return self._get("inst", self.book.installments)

    @property
    def events(self) -> DataFrame:
        return self._get("events", self.book.events)

    @property
    def active(self) -> DataFrame:
        return self._get("active", lambda: history.active_loans(self.book.snapshots(()), self.months))

    @property
    def stats(self) -> DataFrame:
        snap = self.book.snapshots(copies=True)
        return self._get("stats", lambda: history.snapshot_stats(snap, self.months, self.cfg, self.active))

    @property
    def inst_stats(self) -> DataFrame:
        """The whole schedule of the loans active in any of the months."""
        loans = lambda: self.active.select("loan_id").distinct().hint("merge")
        return self._get("inst_stats", lambda: schedule.installment_stats(self.inst.join(loans(), "loan_id", "left_semi"), self.months))

    def dues(self, until=None) -> DataFrame:
        """Statistics of the installments due from the first month on, and before `until`, of every loan.

        They hold for what concerns such installments only; older ones are never read.
        """
        due = F.col("due_date")
        rows = self.inst.where(due >= F.lit(self.months[0]))
        return schedule.installment_stats(rows if until is None else rows.where(due < F.lit(until)), self.months)

    @property
    def ev_stats(self) -> DataFrame:
        return self._get("ev_stats", lambda: schedule.event_stats(self.events, self.months))

    @property
    def profile(self) -> DataFrame:
        return history.loan_profile(self.stats)

    @property
    def tenure(self) -> DataFrame:
        return history.tenure_and_age(self.stats)

    @property
    def tier(self) -> DataFrame:
        return self._get("tier", lambda: history.tier_at_cutoff(self.book.snapshots(("overdue_tier",)), self.months))

    @property
    def maturity(self) -> DataFrame:
        return schedule.maturity_flag(self.active, self.inst_stats)

    @property
    def payment_label(self) -> DataFrame:
        return self._get(
            "payment_label",
            lambda: labels.payment_label(
                self.dues(add_months(self.months[-1], 1)), self.ev_stats, ledger.window_payments(
                    self.book.payments(self.months[0], add_months(self.months[-1], 1)), self.months
                )
            ),
        )

    @property
    def label_attach(self) -> DataFrame:
        return labels.label_attach(self.active, self.payment_label, self.profile)

    @property
    def early_features(self) -> DataFrame:
        pop = history.tenure_filter(self.tenure, self.cfg.early_days_min_tenure).select(
            "loan_id", "label_month"
        )
        pop = pop.join(self.maturity, ["loan_id", "label_month"], "inner")
        return schedule.early_payment_features(pop, self.inst_stats)

    @property
    def gaps(self) -> DataFrame:
        return self._get("gaps", lambda: ledger.payment_gaps(self.book.payments(until=self.months[-1]), self.months))

    @property
    def monthly(self) -> DataFrame:
        """Monthly payments of the three months before each label month."""
        payments = lambda: self.book.payments(add_months(self.months[0], -3), self.months[-1])
        return self._get("monthly", lambda: ledger.monthly_payments(payments()))

    @property
    def never(self) -> DataFrame:
        return history.never_overdue(self.stats, self.cfg)

    @property
    def segments(self) -> DataFrame:
        return self._get("segments", lambda: segments.risk_segments(self.tier, self.never))

    @property
    def cadence(self) -> DataFrame:
        return ledger.payment_cadence(self.active, self.gaps, self.cfg)

    @property
    def pivot(self) -> DataFrame:
        return ledger.payment_history_pivot(self.active, self.monthly, self.months)

    @property
    def eligible(self) -> DataFrame:
        """Active keys of loans on non-seasonal products."""
        loans = labels.eligible_products(self.book.loans(), self.book.products()).select("loan_id")
        return self.active.join(loans, "loan_id", "left_semi")

    @property
    def loan_rows(self) -> DataFrame:
        """One row per active loan and label month with all its statistics, null where it has none.

        A plan that needs many features derives them from these rows, without joining a frame
        for each. `product_id` is null for loans on seasonal products.
        """
        return self._get("loan_rows", self._loan_rows)

    def _loan_rows(self) -> DataFrame:
        frames = [
            self.stats,
            self.inst_stats,
            self.ev_stats,
            schedule.moved_installments(self.inst, self.events, self.months),
            self.gaps,
            ledger.recent_months(self.monthly, self.months),
        ]
        if self.labelled:
            frames.append(self.payment_label.select(*KEY, "label"))
        # A few columns are small in files but large in memory, so no side is collected and sent to every executor.
        products = labels.eligible_products(self.book.loans(), self.book.products()).hint("merge")
        out = self.tier.join(products, "loan_id", "left")
        return out.join(side_by_side(frames).hint("merge"), KEY, "left")

    @property
    def categories(self) -> DataFrame:
        """Categorical model inputs per active loan: profile attributes and the tier at M-1."""
        cols = [c for c in CATEGORICAL_COLUMNS if c != "overdue_tier"]
        return self.profile.select("loan_id", "label_month", *cols).join(
            self.tier, ["loan_id", "label_month"], "left"
        )

    @property
    def model_features(self) -> DataFrame:
        """Every feature of each active loan on a non-seasonal product, null where a loan has none."""
        rows = history.never_overdue(self.loan_rows, self.cfg, whole=True)
        rows = schedule.maturity_flag(rows)
        rows = schedule.reschedule_features(rows, cfg=self.cfg)
        rows = schedule.early_payment_stats(rows)
        rows = schedule.next_installment_status(rows)
        rows = schedule.days_to_next_installment(rows)
        rows = ledger.payment_history_pivot(rows)
        rows = ledger.payment_cadence(rows, cfg=self.cfg)
        snapshot = [*history.LOAN_PROFILE_COLUMNS, *history.TENURE_COLUMNS, "months_since_last_max_days", "wallet_ratio"]
        unused = {*KEY, "governorate", "first_issue_ms"}
        return rows.where(F.col("product_id").isNotNull()).select(
            *KEY, *[c for c in snapshot if c not in unused], *HISTORY_FEATURES, *schedule.EARLY_STATS_COLUMNS, *ledger.PIVOT_COLUMNS, *ledger.CADENCE_COLUMNS
        )
