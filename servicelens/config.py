"""Run settings shared by every job.

Nothing in the library reads the wall clock: the reporting date, the plan
year, the analysis period and every business threshold live here, so a
rerun over the same inputs always gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Reporting date; its month is the current, possibly partial, month.
    as_of: dt.date = dt.date(2030, 9, 30)
    # Inclusive month range used by the period analytics (yyyy-MM).
    period_start: str = "2030-01"
    period_end: str = "2030-09"
    # First month of the plan year that variance analytics compare against.
    plan_start: str = "2030-01"
    plan_year: int = 2030
    # Hourly rate the plan assumes when a person's own rate is missing.
    target_rate: float = 112.0
    # Fallback utilisation target, in percent, when no plan target is known.
    fallback_util: float = 57.0
    # Hourly rate under which billable T&M services are flagged for uplift.
    rate_card_target: float = 125.0
    # Burn thresholds, in percent, for the AMBER and RED budget flags.
    amber_burn: float = 70.0
    red_burn: float = 100.0
    # Lower-cased company names that are not real clients.
    house_accounts: tuple[str, ...] = ("our own agency", "holding account")
    own_company: str = "our own agency"
    # Scenario grid for the slider-style revenue scenarios.
    scenario_hours: tuple[float, ...] = (1000.0, 1500.0, 2000.0)
    scenario_util: tuple[float, ...] = (50.0, 60.0, 70.0)
    scenario_rate: tuple[float, ...] = (100.0, 112.0, 125.0)
    # Plan year → workbook layout name (see servicelens.plans.workbook).
    layouts: dict = field(default_factory=lambda: {2029: "older", 2030: "newer"})

    @property
    def current_year(self) -> int:
        return self.as_of.year

    @property
    def current_month(self) -> str:
        return self.as_of.strftime("%Y-%m")

    @property
    def prior_year(self) -> int:
        return self.as_of.year - 1


DEFAULT = Settings()
