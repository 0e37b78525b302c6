"""Global ranks and running totals without a single-partition sort.

Rows are range-partitioned into similar sizes, so a large group spans many tasks. A slice is the
part of a group in one partition. Each slice is counted or summed independently, then offset by the
total of the preceding slices in its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.joins import broadcast_if_small
from aerolake.sources.scratch import materialize

Order = Sequence[Column | str]


def top(df: DataFrame, n: int, order_by: Order, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_col``.

    Each task keeps only its local top rows, and only the global top rows are numbered.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def with_row_numbers(
    df: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``."""
    sliced = _assign_ordered_slices(df, order_by, within)
    prefix_count, total = _prefix_sum_and_total(F.count("*"), within)
    offsets = sliced.groupBy("_slice").agg(
        (prefix_count + 1 - F.min("_serial")).alias("_offset"),
        total.alias("group_size"),
    )
    return sliced.join(broadcast_if_small(offsets), "_slice").select(
        *df.columns,
        (F.col("_serial") + F.col("_offset")).alias("position"),
        "group_size",
    )


def with_running_totals(
    df: DataFrame, measures: Sequence[str], order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<m>`` (up to and including the row) and ``total_<m>`` for each measure.

    Totals restart for each ``within`` group. The measures must not contain nulls.
    """
    sliced = _assign_ordered_slices(df, order_by, within)
    slice_window = Window.partitionBy("_slice").orderBy("_serial")
    offset_exprs, output_cols = [], []
    for name in measures:
        prefix_sum, total = _prefix_sum_and_total(F.sum(name), within)
        offset_exprs += [
            prefix_sum.alias(f"_before_{name}"),
            total.alias(f"total_{name}"),
        ]
        running_total = F.col(f"_before_{name}") + F.sum(name).over(slice_window)
        output_cols += [running_total.alias(f"running_{name}"), f"total_{name}"]
    offsets = sliced.groupBy("_slice").agg(*offset_exprs)
    return sliced.join(offsets, "_slice").select(*df.columns, *output_cols)


def _assign_ordered_slices(
    df: DataFrame, order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Add ``_slice`` (group keys and partition ID) and ``_serial`` (increasing within the slice)."""
    slice_cols = {
        "_slice": F.struct(*within, F.spark_partition_id().alias("_number")),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    # Range boundaries are sampled, so checkpoint to give every consumer the same partitioning.
    return materialize(sorted_df.withColumns(slice_cols))


def _prefix_sum_and_total(
    agg_expr: Column, within: Sequence[str]
) -> tuple[Column, Column]:
    """Return the exclusive prefix sum and the total of a per-slice aggregate within its group."""
    window = Window.partitionBy(*[f"_slice.{name}" for name in within])
    return F.sum(agg_expr).over(window.orderBy("_slice._number")) - agg_expr, F.sum(
        agg_expr
    ).over(window)
