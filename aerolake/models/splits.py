"""Selection of flights for modelling, and three train/test split strategies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.flights import arrived_late, is_operated, is_valid_flight
from aerolake.functions.numbers import flag
from aerolake.models.inputs import LABEL, SEED
from aerolake.operators.joins import broadcast_if_small, join_lookup
from aerolake.operators.ordering import with_row_numbers

TRAIN, TEST = "train", "test"


def is_train() -> Column:
    """Return whether the row is in the training set."""
    return F.col("split") == TRAIN


def is_test() -> Column:
    """Return whether the row is in the test set."""
    return F.col("split") == TEST


def random_order(seed: int = SEED) -> list[Column]:
    """Return pseudo-random sort keys that depend only on the flight id and the seed."""
    return [F.xxhash64(F.lit(seed), "flight_id"), F.col("flight_id")]


def select_modelling_rows(flights: DataFrame) -> DataFrame:
    """Select valid, operated flights with a unique id and add the delay label.

    All rows with a duplicate id are dropped, since they could leak across the train/test split.
    """
    operated = flights.filter(
        is_operated() & is_valid_flight() & F.col("flight_id").isNotNull()
    )
    duplicate_ids = (
        operated.groupBy("flight_id")
        .count()
        .filter(F.col("count") > 1)
        .select("flight_id")
    )
    unique = join_lookup(
        operated, broadcast_if_small(duplicate_ids), "flight_id", "left_anti"
    )
    return unique.withColumn(LABEL, flag(arrived_late()))


def split_at_random(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a stratified ``split``: a random 20% per label, rounded to the nearest row, is test."""
    test_size = F.expr("(group_size + 2) DIV 5")
    with_boundary, in_test = _with_split_boundary(
        rows, test_size, random_order(seed), [LABEL]
    )
    return with_boundary.select(*rows.columns, _split_column(in_test))


def split_by_id(rows: DataFrame) -> DataFrame:
    """Add ``split``, assigning the 20% of rows with the highest ids to the test set."""
    with_boundary, in_train = _with_split_boundary(
        rows, F.expr("4 * group_size DIV 5"), [F.col("flight_id")]
    )
    return with_boundary.select(*rows.columns, _split_column(~in_train))


def split_by_date(rows: DataFrame) -> DataFrame:
    """Add ``split``, assigning the latest 20% of dates to the test set. Drops null-date rows."""
    dates = rows.select("flight_date").dropna().distinct()
    ranked_dates = dates.select(
        "flight_date",
        F.row_number().over(Window.orderBy("flight_date")).alias("position"),
        F.count("*").over(Window.partitionBy()).alias("group_size"),
    )
    splits = broadcast_if_small(
        ranked_dates.select("flight_date", _split_column(_in_last_fifth()))
    )
    return join_lookup(rows, splits, "flight_date", "inner")


def _with_split_boundary(
    rows: DataFrame,
    count: Column,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, Column]:
    """Return the rows with their group's split boundary, and a predicate for its first ``count`` rows.

    The boundary is the sort key of row ``count + 1``. Only the ids are sorted to find it, which
    avoids shuffling the full rows.
    """
    sort_key = F.struct(
        *[column.alias(f"key_{i}") for i, column in enumerate(order_by)]
    )
    ranked_ids = with_row_numbers(
        rows.select("flight_id", *partition_by), order_by, partition_by
    )
    boundaries = ranked_ids.filter(F.col("position") == count + 1).select(
        *partition_by, sort_key.alias("_border")
    )
    return rows.join(
        broadcast_if_small(boundaries), list(partition_by) or None
    ), sort_key < F.col("_border")


def _in_last_fifth() -> Column:
    return 5 * F.col("position") > 4 * F.col("group_size")


def _split_column(in_test: Column) -> Column:
    return F.when(in_test, TEST).otherwise(TRAIN).alias("split")
