"""Per-click behavioural features: click counts, time between clicks and distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    dayofmonth,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from clickspark.functions.columns import all_not_null
from clickspark.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    QUARTER_SECONDS,
    click_date,
    epoch_micros,
    hour_start,
    to_seconds,
)
from clickspark.operators.slicing import Slices
from clickspark.operators.splits import POOLED_ORDER, SPLIT_ROW_KEY
from clickspark.operators.windows import (
    BucketTotals,
    DistinctCount,
    Gaps,
    GroupTotal,
    RunningDistinct,
    RunningTotal,
    with_features,
)
from clickspark.schema import USER, VISITOR

# A row's contribution to a click count: only clicks with a non-null channel are counted.
CLICK_COUNT_EXPR = "int(channel IS NOT NULL)"
USER_HOUR = (*USER, "day", "hour")

CLICK_GAPS = Gaps("click_gaps", (*VISITOR, "day"))
# `app` is the last key so that the visitor's hourly features can reuse this count's sort.
HOUR_COUNT = GroupTotal(
    "user_clicks_this_hour_count", (*VISITOR, "day", "hour", "app"), CLICK_COUNT_EXPR
)
UNIQUE_APPS_HOUR = DistinctCount(
    "unique_apps_hour", (*VISITOR, "channel", "day", "hour"), "app"
)
UNIQUE_APPS = DistinctCount("unique_apps", (*VISITOR, "channel"), "app")
UNIQUE_CHANNELS_HOUR = DistinctCount(
    "unique_channels_hour", (*VISITOR, "day", "hour"), "channel"
)
UNIQUE_CHANNELS = DistinctCount("unique_channels", VISITOR, "channel")
DISTINCT_COUNTS = (UNIQUE_APPS_HOUR, UNIQUE_APPS, UNIQUE_CHANNELS_HOUR, UNIQUE_CHANNELS)

SPLIT_HOUR_COUNT = GroupTotal(HOUR_COUNT.name, ("split", *USER_HOUR), CLICK_COUNT_EXPR)
SPLIT_QUARTER_COUNTS = BucketTotals(
    "user_clicks_this_quarter_count",
    ("split", *USER, "day", "quarter"),
    CLICK_COUNT_EXPR,
    earlier=("user_clicks_quarter_count_1", "user_clicks_quarter_count_2"),
)

IP_COUNTS = (
    GroupTotal("ip_day_hour_count", ("ip", "day", "hour"), CLICK_COUNT_EXPR),
    GroupTotal("ip_app_count", ("ip", "app"), CLICK_COUNT_EXPR),
    GroupTotal("ip_app_os_count", ("ip", "app", "os"), CLICK_COUNT_EXPR),
)

TRAILING_SPANS = {
    "clicks_last_quarter": QUARTER_SECONDS,
    "clicks_last_hour": HOUR_SECONDS,
}


def with_split_counts(splits_df: DataFrame, feature: GroupTotal) -> DataFrame:
    """Add click counts per time bucket (the last key). Counts are null for missing groups."""
    return with_features(
        splits_df, [feature], Slices.of(splits_df, feature.keys[:-1], SPLIT_ROW_KEY)
    )


def group_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_clicks` per group, excluding rows with a null key."""
    return (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.sum(expr(CLICK_COUNT_EXPR)).alias("n_clicks"))
    )


def mean_group_counts(splits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `typical_count` per split: the mean count over groups (not rows), rounded down."""
    return (
        group_counts(splits_df, keys)
        .groupBy("split")
        .agg(expr("sum(n_clicks) div count(*)").alias("typical_count"))
    )


def with_imputed_counts(splits_df: DataFrame, feature: GroupTotal) -> DataFrame:
    """Apply `with_split_counts` and impute missing counts with the split's mean group count."""
    # Safe to broadcast: one row for each of the three splits.
    means_df = broadcast(mean_group_counts(splits_df, feature.keys))
    return (
        with_split_counts(splits_df, feature)
        .join(means_df, "split", "left")
        .withColumns(
            {name: coalesce(name, "typical_count") for name in feature.columns}
        )
        .select(*splits_df.columns, *feature.columns)
    )


def with_arrival_gaps(
    log_df: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Add `day` and the time gaps to the visitor's previous and next rows on that day."""
    df = log_df.withColumn("day", dayofmonth("click_time"))
    return with_features(df, [CLICK_GAPS], Slices.of(df, CLICK_GAPS.keys, order_by))


def with_ip_counts(pooled_df: DataFrame) -> DataFrame:
    """Add each IP's click counts by hour, by app, and by app and OS. Requires `day` and `hour`."""
    return with_features(
        pooled_df, IP_COUNTS, Slices.of(pooled_df, ["ip"], POOLED_ORDER)
    )


def with_time_ordered_gaps(pooled_df: DataFrame) -> DataFrame:
    """Add the time gaps between a visitor's clicks on each date, ordered by event time.

    Late-arriving rows cannot make these gaps negative. `next_app_click_sec` is the time to the next
    click on the same app, and `mean_diff_click_seconds` is the mean gap per visitor and date.
    """
    keys = (*VISITOR, "click_date")
    df = pooled_df.select("*", click_date(), epoch_micros().alias("_time"))
    gaps = [
        Gaps("visitor_gaps", keys),
        Gaps(
            "user_gaps", (*keys, "app"), previous=None, following="next_app_click_sec"
        ),
    ]
    daily_stats = [
        GroupTotal("_earliest", keys, "_time", F.min),
        GroupTotal("_latest", keys, "_time", F.max),
        GroupTotal("_n_clicks", keys, "1"),
    ]
    gaps_df = with_features(
        df, gaps + daily_stats, Slices.of(df, keys, ("_time", *POOLED_ORDER))
    )
    # In event-time order, the gaps sum to the time between the first and last clicks.
    mean_gap = try_divide(
        to_seconds(expr("_latest - _earliest")), expr("_n_clicks - 1")
    )
    return gaps_df.select(
        *pooled_df.columns,
        *(column for feature in gaps for column in feature.columns),
        mean_gap.alias("mean_diff_click_seconds"),
    )


def with_cumulative_counts(pooled_df: DataFrame) -> DataFrame:
    """Add cumulative counts in arrival order, up to and including the current click."""
    df = pooled_df.select("*", hour_start())
    features = [
        RunningTotal("hour_clicks_so_far", (*USER, "hour_start"), CLICK_COUNT_EXPR),
        RunningDistinct("unique_apps_so_far", (*VISITOR, "channel"), "app"),
        RunningDistinct("unique_channels_so_far", VISITOR, "channel"),
    ]
    slices = Slices.of(df, VISITOR, POOLED_ORDER)
    return with_features(df, features, slices).drop("hour_start")


def with_trailing_counts(
    pooled_df: DataFrame, spans: Mapping[str, int] = TRAILING_SPANS
) -> DataFrame:
    """Add per-user click counts over trailing windows (in seconds), including timestamp ties."""
    df = pooled_df.withColumns(
        {"_time": epoch_micros(), "_counted": expr(CLICK_COUNT_EXPR)}
    )
    spans_us = {name: seconds * MICROS_PER_SECOND for name, seconds in spans.items()}
    slices = Slices.of(df, USER, POOLED_ORDER)
    counts_df = _trailing_by_window(df.filter(~slices.is_cut()), spans_us)
    if slices.cuts:
        counts_df = counts_df.unionByName(
            _trailing_by_events(df.filter(slices.is_cut()), spans_us)
        )
    has_user_and_time = all_not_null([*USER, "click_time"])
    return counts_df.select(
        *pooled_df.columns,
        *(when(has_user_and_time, col(name)).alias(name) for name in spans),
    )


def _trailing_by_window(df: DataFrame, spans: Mapping[str, int]) -> DataFrame:
    """Subtract running counts to get trailing counts without rescanning a sliding frame per row."""
    user_window = Window.partitionBy(*USER).orderBy("_time")

    def count_until(offset: int) -> Column:
        frame = user_window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum("_counted").over(frame), lit(0))

    return df.withColumns(
        {name: count_until(0) - count_until(-span) for name, span in spans.items()}
    )


def _trailing_by_events(df: DataFrame, spans: Mapping[str, int]) -> DataFrame:
    """Compute trailing counts for skewed users whose rows do not fit in one task.

    The counts are running sums over events, which can be partitioned at any point. Each click
    increments every count at its timestamp and decrements it one span later. A read event, ordered
    after all other events at the click's timestamp, captures the counts.
    """
    read_kind = len(spans) + 1

    def make_event(kind: int, delay: int, signs: Mapping[str, int]) -> Column:
        deltas = [
            (col("_counted") * signs.get(name, 0)).alias(f"_step_{name}")
            for name in spans
        ]
        return struct(
            (col("_time") + delay).alias("_at"), lit(kind).alias("_kind"), *deltas
        )

    events = [
        make_event(0, 0, dict.fromkeys(spans, 1)),
        *(
            make_event(kind, span, {name: -1})
            for kind, (name, span) in enumerate(spans.items(), 1)
        ),
        make_event(read_kind, 0, {}),
    ]
    events_df = df.select("*", inline(array(*events)))
    counts = [RunningTotal(name, USER, f"_step_{name}") for name in spans]
    return (
        with_features(
            events_df,
            counts,
            Slices.of(events_df, USER, ("_at", "_kind", *POOLED_ORDER)),
        )
        .filter(col("_kind") == read_kind)
        .select(*df.columns, *spans)
    )
