"""Schema definitions for the raw tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from dealtally.model import AMOUNT_TYPE


class FeedError(ValueError):
    """Raised when a feed is invalid and cannot be loaded."""


@dataclass(frozen=True)
class TableSpec:
    """A raw table's schema, required columns, and string columns to parse as amounts or dates."""

    name: str
    schema: str
    required: tuple[str, ...] = ()
    money: str | None = None
    days: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def typed_schema(self) -> str:
        """The schema after casting the amount and date columns."""
        cast_types = {self.money: AMOUNT_TYPE, **dict.fromkeys(self.days, "date")}
        return ", ".join(
            f"{name} {cast_types.get(name, dtype)}"
            for name, dtype in self.types.items()
        )

    def require(self, columns: Iterable[str]) -> None:
        """Raise :class:`FeedError` if any required column is missing from ``columns``."""
        missing = sorted(set(self.required) - set(columns))
        if missing:
            raise FeedError(
                f"{self.name} lacks the required columns {', '.join(missing)}"
            )


_DEAL_DATE_COLUMNS = (
    "close_date",
    "start_date",
    "created_date",
    "qualified_date",
    "week_start",
)
_DEAL_REQUIRED_COLUMNS = (
    "product_flag",
    "reporting_region",
    "reporting_manager",
    "net_new_acv_usd",
    "close_date",
)

BOOKINGS = TableSpec(
    "bookings",
    """row_index bigint, opp_id bigint, opp_name string, account_id bigint, renews_opp_id bigint,
    opp_type string, type string, deal_type string, product_flag string, reporting_region string,
    crm_region string, reporting_manager string, net_new_acv_usd string, close_date string,
    start_date string, created_date string, qualified_date string, week_start string,
    received_at timestamp_ntz""",
    required=(
        *_DEAL_REQUIRED_COLUMNS,
        "opp_name",
        "opp_type",
        "deal_type",
        "crm_region",
    ),
    money="net_new_acv_usd",
    days=_DEAL_DATE_COLUMNS,
)
OPEN_DEALS = TableSpec(
    "open_deals",
    """row_index bigint, opp_id bigint, opp_name string, account_id bigint, opp_type string,
    type string, stage string, product_flag string, reporting_region string,
    reporting_manager string, net_new_acv_usd string, close_date string, start_date string,
    created_date string, qualified_date string, week_start string, next_step string""",
    required=_DEAL_REQUIRED_COLUMNS,
    money="net_new_acv_usd",
    days=_DEAL_DATE_COLUMNS,
)
FORECAST = TableSpec(
    "forecast",
    """row_index bigint, division_id bigint, region string, level string, manager string,
    product string, forecast_value string, crm_region string""",
    required=("region", "level", "manager", "product", "forecast_value"),
    money="forecast_value",
)
TARGETS = TableSpec(
    "targets",
    """row_index bigint, division_id bigint, region string, hierarchy string, status string,
    type string, product string, net_new_acv_target string""",
    required=("region", "type", "product", "net_new_acv_target"),
    money="net_new_acv_target",
)
FEEDS = (BOOKINGS, FORECAST, OPEN_DEALS, TARGETS)

DEAL_HISTORY = TableSpec(
    "deal_history",
    """record_id bigint, export_date date, sent_at timestamp_ntz, opp_id bigint, account_id bigint,
    opp_type string, type string, stage string, product_flag string, reporting_region string,
    reporting_manager string, net_new_acv_usd string, close_date string""",
    required=("record_id", "export_date", "opp_id", "stage", *_DEAL_REQUIRED_COLUMNS),
    money="net_new_acv_usd",
    days=("close_date",),
)
FEED_FILES = TableSpec(
    "feed_files",
    "file_id bigint, feed string, file_name string, received_at timestamp_ntz, content string",
)
MANAGERS = TableSpec(
    "managers",
    "manager_id bigint, manager string, reports_to bigint, home_region string",
)
ACCOUNTS = TableSpec(
    "accounts",
    """account_id bigint, account_name string, web_domain string, parent_account_id bigint,
    segment string, industry string, employees bigint""",
)
FISCAL_PERIODS = TableSpec(
    "fiscal_periods",
    "period_id bigint, period_name string, kind string, first_day date, last_day date",
)
