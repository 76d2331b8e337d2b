"""Root cause analysis of the quarter's shortfall against target."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    rint,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from dealtally.functions.money import ratio, share, total, total_or_zero
from dealtally.model import REPORTING_QUARTER, TOTAL, Period
from dealtally.operators.cells import (
    filter_deals_in_period,
    leaf_targets,
    filter_positive_deals,
)
from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join, repartition_by_key
from dealtally.runtime import measured_snapshot, releasing_snapshots, snapshot

UNKNOWN = "(unknown)"
# Values of the ``kind`` output column.
LAGGING = "lagging"
REST = "rest"
UNTARGETED = "without target"
_MARKET_KEYS = ["region", "product"]
_DIMENSIONS = [*_MARKET_KEYS, "manager", "segment"]
# Smoothing term that keeps the score finite for a slice with no share of the target.
_MIN_WEIGHT = 0.01


@releasing_snapshots
def explain_target_shortfall(
    bookings: DataFrame,
    open_deals: DataFrame,
    targets: DataFrame,
    accounts: DataFrame,
    period: Period = REPORTING_QUARTER,
    max_slices: int = 5,
) -> DataFrame:
    """Find up to ``max_slices`` slices whose target attainment lags furthest behind the rest.

    A slice filters on a subset of region, product, manager and segment; the other dimensions are
    null. Its ``excess_shortfall`` is the additional amount it would have booked at the overall
    attainment of the business not yet explained. The search is greedy and removes the worst slice
    on each iteration, so no amount is counted twice. These rows have ``kind`` set to ``LAGGING``.
    Two more rows cover the remaining targeted business and all business without a positive target,
    so every monetary column sums to its grand total.
    """
    is_targeted = col("is_targeted")
    leaves, remaining = measured_snapshot(
        _aggregate_leaf_slices(bookings, open_deals, targets, accounts, period),
        target=zeroifnull(F.sum(when(is_targeted, col("target")))),
        bookings=total_or_zero("bookings", is_targeted).cast("double"),
        shortfall=F.sum("target") - F.sum("bookings"),
    )
    total_shortfall = lit(remaining.pop("shortfall")).cast(TOTAL)
    unexplained = leaves.where(is_targeted)
    selected = []
    while len(selected) < max_slices and remaining["target"] >= 0.01:
        worst_slice = _find_worst_slice(unexplained, **remaining)
        if worst_slice is None:
            break
        selected.append(worst_slice)
        unexplained = unexplained.where(~_matches_slice(worst_slice))
        remaining = {
            name: amount - worst_slice[name] for name, amount in remaining.items()
        }

    labels = [
        when(~is_targeted, _build_slice_label(len(selected) + 2, UNTARGETED)),
        *(
            when(_matches_slice(row), _build_slice_label(rank, LAGGING, row))
            for rank, row in enumerate(selected, 1)
        ),
        _build_slice_label(len(selected) + 1, REST),
    ]
    shortfall = (col("target") - col("bookings")).cast(TOTAL)
    return (
        leaves.groupBy(coalesce(*labels).alias("slice"))
        .agg(*(total(name).alias(name) for name in ("target", "bookings", "open_acv")))
        .select(
            "slice.*", "target", "bookings", shortfall.alias("shortfall"), "open_acv"
        )
        .withColumn("shortfall_share", ratio("shortfall", total_shortfall, 3))
        .withColumn("booked_ratio", ratio("bookings", "target", 2))
        .withColumn("coverage_ratio", ratio("open_acv", "shortfall", 2))
        .orderBy("slice_rank")
    )


def _aggregate_leaf_slices(
    bookings: DataFrame,
    open_deals: DataFrame,
    targets: DataFrame,
    accounts: DataFrame,
    period: Period,
) -> DataFrame:
    """Aggregate target, bookings and open ACV by all four dimensions.

    Targets are set per region and product only, so they are allocated to managers and segments in
    proportion to sales in the year before the period. Without such sales, they stay unallocated.
    """
    prior_year = Period(
        period.start - timedelta(days=365), period.start - timedelta(days=1)
    )
    measure_dfs = {
        "bookings": filter_deals_in_period(bookings, period),
        "open_acv": filter_positive_deals(filter_deals_in_period(open_deals, period)),
        "sold_before": filter_positive_deals(
            filter_deals_in_period(bookings, prior_year)
        ),
    }
    keys = ["row_index", "account_id", "manager", *_MARKET_KEYS]
    deals = union_by_name(
        df.select(*keys, col("amount").alias(name)) for name, df in measure_dfs.items()
    )
    segments = accounts.select("account_id", "segment")
    market_targets = (
        leaf_targets(targets)
        .groupBy(*_MARKET_KEYS)
        .agg(total_or_zero("amount").alias("goal"))
    )
    leaves = snapshot(
        union_by_name(
            [
                lookup_join(deals, segments, ["account_id"], "left", salt="row_index"),
                market_targets,
            ]
        )
        .fillna(UNKNOWN, ["manager", "segment"])
        .groupBy(*_DIMENSIONS)
        .agg(*(total_or_zero(name).alias(name) for name in [*measure_dfs, "goal"]))
    )
    market_totals = snapshot(
        leaves.groupBy(*_MARKET_KEYS)
        .agg(
            total("sold_before").alias("market_before"),
            total("goal").alias("market_goal"),
        )
        .where(col("market_goal") > 0)
    )
    target = coalesce(
        col("market_goal") * share("sold_before", "market_before"), "goal"
    )
    is_targeted = col("market_goal").isNotNull().alias("is_targeted")
    return lookup_join(
        leaves, market_totals, _MARKET_KEYS, "left", salt="manager"
    ).select(*_DIMENSIONS, is_targeted, target.alias("target"), "bookings", "open_acv")


def _find_worst_slice(leaves: DataFrame, target: float, bookings: float) -> Row | None:
    """Return the lagging slice that explains the most variance in attainment, if any.

    The score is the split criterion of a regression tree: given equal excess shortfall, it prefers
    the smaller slice, where attainment is lower. Ties go to the slice with the fewest dimensions.
    """
    excess = (
        rint((col("target") * min(bookings / target, 1.0) - col("bookings")) * 100)
        / 100
    )
    weight = col("target") / target
    # Cast to single precision so scores that differ only by summation order compare as equal.
    split_score = (col("excess") / sqrt(weight * (1 - weight) + _MIN_WEIGHT)).cast(
        "float"
    )
    num_dimensions = sum(col(name).isNotNull().cast("int") for name in _DIMENSIONS)
    sums = (
        F.sum(col(name).cast("double")).alias(name) for name in ("target", "bookings")
    )
    return (
        repartition_by_key(leaves, "manager")
        .cube(*_DIMENSIONS)
        .agg(*sums)
        .withColumn("excess", excess)
        .where((col("excess") > 0) & (num_dimensions > 0))
        .orderBy(split_score.desc(), num_dimensions, *_DIMENSIONS)
        .first()
    )


def _matches_slice(slice_row: Row) -> Column:
    return reduce(
        and_, (col(d) == slice_row[d] for d in _DIMENSIONS if slice_row[d] is not None)
    )


def _build_slice_label(rank: int, kind: str, slice_row: Row | None = None) -> Column:
    values = slice_row.asDict() if slice_row else {}
    return struct(
        lit(rank).cast("long").alias("slice_rank"),
        *(lit(values.get(name)).cast("string").alias(name) for name in _DIMENSIONS),
        lit(kind).alias("kind"),
        lit(values.get("excess")).cast(TOTAL).alias("excess_shortfall"),
    )
