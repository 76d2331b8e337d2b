"""Global running totals and ranks that avoid shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    spark_partition_id,
    struct,
)

from dealtally.operators.skew import lookup_join
from dealtally.runtime import releasing_snapshots, snapshot


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add a running total per measure. Measures must be non-null and ``order_by`` free of ties.

    Rows are range-partitioned and summed within each partition, then offset by the totals of the
    preceding partitions. The partitioning is materialized because its boundaries are sampled and
    could change if a lost task were recomputed.
    """
    partitioned = snapshot(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    # Collects only one row per shuffle partition, regardless of table size.
    partition_totals = totals.toArrow().sort_by("_range")
    offset_data = partition_totals.to_pydict()
    for name in measures:
        offset_data[name] = list(accumulate(offset_data[name], initial=0))[:-1]
    offsets = df.sparkSession.createDataFrame(
        pa.table(offset_data, schema=partition_totals.schema)
    )
    offsets = offsets.select("_range", struct(*measures).alias("_start"))

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col("_start")[name] + F.sum(expr).over(window)
        for name, expr in measures.items()
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range", "_start")
    )


@releasing_snapshots
def rank_descending(
    df: DataFrame, value_col: str, rank: str, identity: str
) -> DataFrame:
    """Rank each row as 1 plus the number of rows with a greater ``value_col`` (must be non-null).

    Only distinct values are sorted, and the join back is salted by the ``identity`` column, so a
    value shared by many rows does not cause skew.
    """
    df = snapshot(df)
    value_counts = df.groupBy(value_col).agg(count("*").alias("_ties"))
    cumulative_counts = add_running_totals(
        value_counts, [desc(value_col)], _through=col("_ties")
    )
    ranks = cumulative_counts.select(
        value_col, (col("_through") - col("_ties") + 1).alias(rank)
    )
    return lookup_join(df, snapshot(ranks), [value_col], salt=identity).select(
        *df.columns, rank
    )
