"""Business dates and thresholds of the reports.

Every report takes a :class:`Params`; the defaults describe the shop's 2024-2025
data with a loyalty launch on 2025-03-01.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The ordered conversion funnel; 'search' is an event but not a funnel step.
FUNNEL_STEPS = ("session_start", "product_view", "add_to_cart", "begin_checkout", "purchase")

# The declared order status domain.
STATUSES = ("Completed", "Returned", "Cancelled")


@dataclass(frozen=True)
class Params:
    # last day with data
    data_end: dt.date = dt.date(2025, 12, 31)
    # day the loyalty programme launched
    launch_date: dt.date = dt.date(2025, 3, 1)
    # first orders before this day have a full 90-day window for the quarterly repeat rate
    repeat_cutoff: dt.date = dt.date(2025, 10, 1)
    # a second order within this many days (inclusive) is a repeat
    repeat_days: int = 90
    # first-year value window: [first_order, first_order + value_days)
    value_days: int = 365
    # only first orders before this day have a full first year
    value_cutoff: dt.date = dt.date(2025, 1, 1)
    # recency is counted in days up to this day
    snapshot_date: dt.date = dt.date(2026, 1, 1)
    # average order value of the what-if sizing uses completed orders from this day
    aov_from: dt.date = dt.date(2025, 1, 1)
    # devices compared by the lost-checkout sizing
    laggard_device: str = "Mobile"
    benchmark_device: str = "Desktop"
    # win-back campaign recovers this share range of the At Risk revenue
    winback_low: float = 0.10
    winback_high: float = 0.15
    # customers' segments are compared from each of these days to the next
    migration_dates: tuple[dt.date, ...] = tuple(dt.date(2024 + q // 4, q % 4 * 3 + 1, 1) for q in range(1, 9))
    # chances of another order are estimated as of the end of this day
    score_date: dt.date = dt.date(2025, 10, 2)

    @property
    def repeat_denominator_end(self) -> dt.date:
        """Last first-order day whose 90-day window ends inside the data."""
        return self.data_end - dt.timedelta(days=self.repeat_days)


DEFAULT = Params()
