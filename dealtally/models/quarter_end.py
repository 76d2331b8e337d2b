"""Project quarter-end bookings from historical pacing or from open deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    when,
)

from dealtally.functions.fields import is_label
from dealtally.functions.money import coalesce_zero, ratio, share, total, total_or_zero
from dealtally.model import REPORTING_QUARTER, SALES_REGIONS, TOTAL, Period
from dealtally.operators.cells import (
    conform_dimensions,
    filter_deals_in_period,
    filter_positive_deals,
    conform_targets,
)
from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join


def project_quarter_end(
    bookings: DataFrame, quarters: Period, early_days: int = 45, lookback: int = 4
) -> DataFrame:
    """Project each sales region's final bookings from the first ``early_days`` of each quarter.

    Deals cluster at quarter end, which linear extrapolation misses. Remaining bookings are the
    mean of two estimates from the previous ``lookback`` quarters: the region's average bookings
    after that day, and its early bookings times the company-wide late-to-early ratio.
    """
    quarter_start = trunc("close_date", "quarter")
    deals = conform_dimensions(bookings).select(
        "region",
        quarter_start.alias("quarter_start"),
        (datediff("close_date", quarter_start) < early_days).alias("is_early"),
        "amount",
    )
    first_quarter, last_quarter = (
        trunc(lit(day), "quarter") for day in (quarters.start, quarters.end)
    )
    lookback_start = add_months(first_quarter, -3 * lookback)
    quarter_starts = sequence(lookback_start, last_quarter, expr("INTERVAL 3 MONTHS"))
    quarter_spine = (
        bookings.sparkSession.range(1)
        .select(explode(lit(list(SALES_REGIONS))).alias("region"))
        .withColumn("quarter_start", explode(quarter_starts))
    )
    early_acv = col("early_acv")
    late_acv = col("booked_acv") - col("early_acv")
    lookback_window = (
        Window.partitionBy("region").orderBy("quarter_start").rowsBetween(-lookback, -1)
    )
    history = (
        union_by_name([deals.where(col("region").isin(*SALES_REGIONS)), quarter_spine])
        .groupBy("region", "quarter_start")
        .agg(
            total_or_zero("amount", where=col("is_early")).alias("early_acv"),
            total_or_zero("amount").alias("booked_acv"),
            (count("amount") > 0).alias("was_selling"),
        )
        .where(col("quarter_start").between(lookback_start, last_quarter))
        .withColumn(
            "usual_early",
            avg(when(col("was_selling"), early_acv)).over(lookback_window),
        )
        .withColumn(
            "usual_late", avg(when(col("was_selling"), late_acv)).over(lookback_window)
        )
    )

    quarter_window = Window.partitionBy("quarter_start")
    company_early = F.sum("usual_early").over(quarter_window)
    company_late = F.sum("usual_late").over(quarter_window)
    linear_ratio = (
        datediff(add_months("quarter_start", 3), "quarter_start") / early_days - 1
    )
    late_to_early_ratio = when(company_early > 0, share(company_late, company_early))
    pace_estimate = early_acv * late_to_early_ratio.otherwise(linear_ratio)
    projected = early_acv + (pace_estimate + coalesce("usual_late", pace_estimate)) / 2
    return history.where(col("quarter_start") >= first_quarter).select(
        "region",
        "quarter_start",
        "early_acv",
        "booked_acv",
        projected.alias("projected_acv"),
    )


def quarter_outlook(
    bookings: DataFrame,
    open_deals: DataFrame,
    targets: DataFrame,
    stage_probabilities: DataFrame,
    period: Period = REPORTING_QUARTER,
) -> DataFrame:
    """Compare bookings plus probability-weighted open ACV to target, per sales region and product.

    Each open deal that is due in the period and not yet booked is weighted by the
    ``win_probability`` for its product and stage in ``stage_probabilities``, or 0 if missing.
    """
    market_keys = ["region", "product"]
    due_deals = filter_positive_deals(filter_deals_in_period(open_deals, period))
    booked_ids = bookings.groupBy("opp_id").agg(lit(True).alias("is_booked"))
    weighted_pipeline = (
        lookup_join(due_deals, booked_ids, ["opp_id"], "left", salt="row_index")
        .where(col("is_booked").isNull())
        .groupBy(*market_keys, "stage")
        .agg(total("amount").alias("open_acv"))
        .join(stage_probabilities, ["product", "stage"], "left")
        .withColumn(
            "likely_acv", coalesce_zero(col("open_acv") * col("win_probability"))
        )
    )
    measure_dfs = [
        weighted_pipeline,
        filter_deals_in_period(bookings, period).select(
            *market_keys, col("amount").alias("bookings")
        ),
        conform_targets(targets).select(*market_keys, col("amount").alias("target")),
    ]
    measures = ("bookings", "open_acv", "likely_acv", "target")
    return (
        union_by_name(measure_dfs)
        .where(col("region").isin(*SALES_REGIONS) & ~is_label("product", "total"))
        .groupBy(*market_keys)
        .agg(*(total_or_zero(name).alias(name) for name in measures))
        .withColumn("outlook", (col("bookings") + col("likely_acv")).cast(TOTAL))
        .withColumn("outlook_ratio", ratio("outlook", "target", 2))
    )
