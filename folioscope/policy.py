"""Run parameters and thresholds, with their documented defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Policy:
    """Parameters shared by the operators of one run.

    ``as_of`` is the report date; every "today" in the calculations is this
    date, never the wall clock, so reruns are reproducible.
    """

    as_of: dt.date = dt.date(2025, 6, 30)
    base_currency: str = "AUD"
    # "total" weighs positions against total value (cash included),
    # "invested" against equity only.
    basis: str = "total"
    # Rebalance orders smaller than this (in base currency) are left alone.
    band: float = 1000.0
    # Stop distance (percent) below which a position's note says NEAR_STOP.
    note_near_stop_pct: float = 5.0
    # Stop distance (percent) below which a position joins the near-stop list.
    near_stop_pct: float = 10.0
    # Positions under this weight (percent) fold into "Other (n)".
    min_slice_pct: float = 1.0
    top_k: int = 10
    movers_k: int = 3
    # Risk status thresholds, in percent.
    elevated_top3_pct: float = 45.0
    elevated_cash_pct: float = 5.0
    watch_top3_pct: float = 35.0
    watch_cash_pct: float = 8.0
    # Cash band, in percent of total value, both bounds inclusive.
    cash_floor_pct: float = 5.0
    cash_ceiling_pct: float = 15.0
    # Herfindahl index cut-offs.
    hhi_diversified: float = 0.10
    hhi_moderate: float = 0.18
    # Money still to deploy is flagged above this amount.
    dry_powder_flag: float = 1000.0
    # A TWR baseline this many days after the period start is a late start.
    late_start_days: int = 3
    # Price pulse needs priced positions covering more than this equity share.
    min_pulse_coverage: float = 0.5
    # Number of latest trading dates used for valuation quotes.
    quote_days: int = 5
    # Length of the price-history window, in months.
    history_months: int = 12
    # Parse targets written with % as percent even when at most 1 (the sheet
    # convention divides by 100 only above 1, so "1%" means 100%).
    honour_percent_sign: bool = False
    # Text cells that mean "empty" once stripped of white space.
    empty_text_tokens: tuple[str, ...] = ("", "nan")

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)

    @property
    def denominator_column(self) -> str:
        if self.basis == "total":
            return "total"
        if self.basis == "invested":
            return "equity"
        raise ValueError(f"basis must be 'total' or 'invested', not {self.basis!r}")


DEFAULT_POLICY = Policy()
