"""As-of join: match each row to the latest event with the same key at or before its timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.joins import broadcast_if_small, join_lookup

HOT_KEY_ROWS = 200_000


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    ts_col: str,
    event_col: str,
    *,
    strict: bool = False,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add a struct column ``event_col`` with the latest event at or before each row's timestamp.

    Both sides must have the columns ``key`` and ``ts_col``. The struct holds the event's timestamp
    and payload columns. Timestamp ties go to the greatest payload, compared in column order with
    nulls lowest. With ``strict``, only earlier events match. Null keys and timestamps never match,
    and no row is dropped or duplicated.

    Rows and events are normally sorted together per key, which takes one shuffle. Hot keys, with
    more than ``hot_key_rows`` rows and events combined, are too large for one task and are also
    partitioned by day.
    """
    payload_cols = [column for column in events.columns if column not in (key, ts_col)]
    is_matchable = F.col(key).isNotNull() & F.col(ts_col).isNotNull()
    events = events.select(
        key,
        ts_col,
        F.when(is_matchable, F.struct(ts_col, *payload_cols)).alias(event_col),
    )
    hot_keys = broadcast_if_small(
        df.select(key)
        .union(events.select(key))
        .groupBy(F.col(key).alias("_hot"))
        .count()
        .filter(F.col("count") > hot_key_rows)
        .select("_hot")
    )
    if hot_keys.isEmpty():
        return _as_of_join_by_key(df, events, key, ts_col, event_col, strict)

    def filter_inputs(how: str) -> list[DataFrame]:
        is_hot = F.col(key).eqNullSafe(F.col("_hot"))
        return [join_lookup(side, hot_keys, is_hot, how) for side in (df, events)]

    non_skewed = _as_of_join_by_key(
        *filter_inputs("left_anti"), key, ts_col, event_col, strict
    )
    return non_skewed.unionByName(
        _as_of_join_by_day(*filter_inputs("left_semi"), key, ts_col, event_col, strict)
    )


def _last_non_null(
    column: str, partition_by: list[str], order_by: list[Column | str], frame_end: int
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _as_of_join_by_key(
    df: DataFrame,
    events: DataFrame,
    key: str,
    ts_col: str,
    event_col: str,
    strict: bool,
) -> DataFrame:
    combined = df.withColumn("_is_row", F.lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    tiebreaker = F.asc_nulls_last("_is_row") if strict else F.asc_nulls_first("_is_row")
    latest_event = _last_non_null(
        event_col, [key], [ts_col, tiebreaker, event_col], Window.currentRow
    )
    return (
        combined.withColumn(event_col, latest_event).filter("_is_row").drop("_is_row")
    )


def _as_of_join_by_day(
    df: DataFrame,
    events: DataFrame,
    key: str,
    ts_col: str,
    event_col: str,
    strict: bool,
) -> DataFrame:
    """Forward-fill events by key and day over both sides' distinct timestamps, then join back.

    A second pass, with one row per key and day, carries events forward from earlier days.
    """
    timeline = (
        events.unionByName(df.select(key, ts_col), allowMissingColumns=True)
        .groupBy(key, ts_col)
        .agg(F.max(event_col).alias(event_col))
        .withColumn("_day", F.col(ts_col).cast("date"))
    )
    prior_events = (
        timeline.groupBy(key, "_day")
        .agg(F.max(event_col).alias(event_col))
        .select(
            key,
            "_day",
            _last_non_null(event_col, [key], ["_day"], -1).alias("_carried"),
        )
    )
    same_day_event = _last_non_null(
        event_col, [key, "_day"], [ts_col], -1 if strict else Window.currentRow
    )
    matches = timeline.join(prior_events, [key, "_day"], "left").select(
        key, ts_col, F.coalesce(same_day_event, "_carried").alias(event_col)
    )
    return join_lookup(df, matches, [key, ts_col])
