"""Domain model shared by all jobs: regions, stages, report grain, monetary types and periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Sales regions and their roll-up label.
SALES_REGIONS = ("AMER", "EMEA", "APAC", "JAPAN", "DASH")
GLOBAL = "GLOBAL"
VALID_REGIONS = (*SALES_REGIONS, GLOBAL)

# Sales channels and the fallback label for deals whose channel cannot be determined.
DIRECT = "Direct"
CHANNEL = "Channel"
UNKNOWN_CHANNEL = "UNKNOWN"

# Open deal stages in pipeline order, followed by the two terminal stages.
OPEN_STAGES = ("Prospect", "Qualify", "Propose", "Negotiate", "Commit")
WON = "Won"
LOST = "Lost"

# Key columns that define the report grain. Each combination of values is one cell.
CELL_KEYS = ("region", "product", "channel_type")

# Decimal types for individual and aggregated monetary amounts.
AMOUNT_TYPE = "decimal(18,2)"
TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


# Default reporting period and as-of date, used unless the caller overrides them.
REPORTING_QUARTER = Period(date(2025, 4, 1), date(2025, 6, 30))
REPORTING_DAY = date(2025, 6, 2)
