"""Order statistics for groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from forgepulse.session import cut_lineage


def add_group_row_numbers(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``row_no`` (1-based position in the group by ``order_cols``) and ``group_rows`` (group size).

    ``row_number`` would send a whole group to one task. Instead, rows are range-partitioned, numbered
    within each partition, and offset by the group's row count in earlier partitions. Sampling the
    range boundaries takes an extra pass, so cache ``df`` if it is expensive to compute.
    """
    partitioned = cut_lineage(
        df.repartitionByRange(group_col, *order_cols)
        .sortWithinPartitions(group_col, *order_cols)
        .withColumns(
            {"range_no": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(group_col)
    preceding_rows = F.sum("rows").over(group_window.orderBy("range_no")) - col("rows")
    offsets = (
        partitioned.groupBy(group_col, "range_no")
        .agg(count("*").alias("rows"), F.min("serial").alias("first_serial"))
        .select(
            group_col,
            "range_no",
            (preceding_rows + 1 - col("first_serial")).alias("shift"),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    row_no = (col("serial") + col("shift")).alias("row_no")
    return partitioned.join(offsets, [group_col, "range_no"]).select(
        *df.columns, row_no, "group_rows"
    )


def exact_median(
    df: DataFrame, group_col: str, value_col: str, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's exact ``median``, ignoring nulls and averaging the middle two for even counts.

    ``tiebreak_cols`` distinguishes rows with equal values so they can be spread across partitions.
    """
    non_null = df.filter(col(value_col).isNotNull()).select(
        group_col, value_col, *tiebreak_cols
    )
    return (
        add_group_row_numbers(non_null, group_col, [value_col, *tiebreak_cols])
        .filter("row_no IN ((group_rows + 1) div 2, group_rows div 2 + 1)")
        .groupBy(group_col)
        .agg(avg(value_col).alias("median"))
    )
