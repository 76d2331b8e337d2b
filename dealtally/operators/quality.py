"""Data-quality rules that repair and flag rows without dropping them, and build the issue log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, contains, expr, inline, lit, struct, when

from dealtally.functions.fields import quote_identifier, sql_list, sql_text
from dealtally.model import VALID_REGIONS
from dealtally.operators.rows import union_by_name

MESSAGE_TERMINATOR = "; "
PASSED = "Pass"
FAILED = "Failed"


@dataclass(frozen=True)
class Rule:
    """A row-level data-quality check expressed in Spark SQL.

    Rows matching ``condition`` are flagged with ``message``, and each column in ``repairs`` is set
    to its expression. The issue log records the final value of ``logged_column``.
    """

    message: str
    logged_column: str
    condition: str
    repairs: Mapping[str, str] = field(default_factory=dict)


def repair_booking_region(valid_regions: Iterable[str] = VALID_REGIONS) -> Rule:
    """Replace a missing or invalid region with the CRM region, which is not itself validated."""
    return Rule(
        "Reporting Region was missing or invalid and was set to CRM Region",
        "reporting_region",
        f"(reporting_region IN {sql_list(valid_regions)}) IS NOT TRUE",
        {"reporting_region": "crm_region"},
    )


def prefix_churn_names() -> Rule:
    """Prefix the names of negative bookings with CHURN. A null name is flagged but stays null."""
    return Rule(
        "Opp name prefixed with 'CHURN' to reflect negative ACV",
        "opp_name",
        "net_new_acv_usd < 0 AND startswith(opp_name, 'CHURN') IS NOT TRUE",
        {"opp_name": "'CHURN - ' || opp_name"},
    )


def reclassify_churn(net_new_only: bool = False) -> Rule:
    """Reclassify negative bookings as renewals; ``net_new_only`` limits this to Net New deals."""
    type_filter = " AND contains(lower(opp_type), 'net new')" if net_new_only else ""
    return Rule(
        "Deal type changed from 'Net New' to 'Renewal' due to churn status",
        "deal_type",
        "net_new_acv_usd < 0" + type_filter,
        {"opp_type": "'Renewal'"},
    )


def check_unmarked_churn() -> Rule:
    return Rule(
        "ACV is negative, but opportunity is not marked as churn",
        "net_new_acv_usd",
        "net_new_acv_usd < 0 AND contains(lower(opp_type), 'churn') IS NOT TRUE",
    )


def repair_forecast_region(valid_regions: Iterable[str] = VALID_REGIONS) -> Rule:
    return Rule(
        "Region was invalid and imputed from CRM Region",
        "region",
        f"(region IN {sql_list(valid_regions)}) IS NOT TRUE",
        {"region": "crm_region"},
    )


def check_open_deal_amount() -> Rule:
    return Rule(
        "Pipeline ACV is zero or negative, which is invalid",
        "net_new_acv_usd",
        "(net_new_acv_usd > 0) IS NOT TRUE",
    )


def check_target_amount() -> Rule:
    return Rule(
        "Target ACV is missing or not positive",
        "net_new_acv_target",
        "(net_new_acv_target > 0) IS NOT TRUE",
    )


def get_feed_rules(feed: str, net_new_only: bool = False) -> list[Rule]:
    """Return a feed's rules in execution order."""
    return {
        "bookings": [
            repair_booking_region(),
            prefix_churn_names(),
            reclassify_churn(net_new_only),
            check_unmarked_churn(),
        ],
        "forecast": [repair_forecast_region()],
        "open_deals": [check_open_deal_amount()],
        "targets": [check_target_amount()],
    }[feed]


def flag_rows(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Apply the rules in order and add ``dq_flag``. Each rule sees the repairs of earlier ones.

    ``dq_flag`` holds the message of every rule that matched, or an empty string for a clean row.
    """
    df = df.withColumn("dq_flag", lit(""))
    for rule in rules:
        message_literal = sql_text(rule.message + MESSAGE_TERMINATOR)
        updates = {"dq_flag": f"dq_flag || IF({rule.condition}, {message_literal}, '')"}
        for name, repair_expr in rule.repairs.items():
            updates[name] = (
                f"IF({rule.condition}, {repair_expr}, {quote_identifier(name)})"
            )
        df = df.withColumns(
            {name: expr(sql_expr) for name, sql_expr in updates.items()}
        )
    return df


def add_dq_check(flagged_df: DataFrame) -> DataFrame:
    """Add the pass/fail column ``dq_check``. Repaired rows also count as failed."""
    return flagged_df.withColumn(
        "dq_check", when(col("dq_flag") == "", PASSED).otherwise(FAILED)
    )


def build_issue_log(cleaned_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule violation in ``cleaned_feeds``, which is keyed by feed name.

    The log depends only on the cleaned rows, so it can be built from the stored tables by reading
    a few columns of the failed rows.
    """
    return union_by_name(
        _extract_feed_issues(feed, cleaned_df)
        for feed, cleaned_df in cleaned_feeds.items()
    )


def _extract_feed_issues(feed: str, cleaned_df: DataFrame) -> DataFrame:
    possible_issues = [
        struct(
            lit(rule.logged_column).alias("column"),
            lit(rule.message).alias("issue"),
            col(rule.logged_column).cast("string").alias("value"),
        )
        for rule in get_feed_rules(feed)
    ]
    return (
        cleaned_df.where(col("dq_check") == FAILED)
        .select("row_index", "dq_flag", inline(array(*possible_issues)))
        .where(contains("dq_flag", "issue"))
        .select(lit(feed).alias("dataset"), "row_index", "column", "issue", "value")
    )
