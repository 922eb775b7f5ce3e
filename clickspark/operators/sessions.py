"""Sessionization of each visitor's clicks by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lit,
    pmod,
    posexplode_outer,
    size,
    when,
)

from clickspark.functions.columns import all_not_null
from clickspark.functions.labels import count_attributed
from clickspark.functions.times import MICROS_PER_SECOND, QUARTER_SECONDS, epoch_micros
from clickspark.schema import VISITOR


def sessionize(
    clicks_df: DataFrame, max_gap_seconds: int = QUARTER_SECONDS
) -> DataFrame:
    """Return one row per session, starting a new session after a gap exceeding `max_gap_seconds`.

    Clicks in the same time bucket of that length always share a session, so they are pre-aggregated
    before the shuffle. The window then processes one row per bucket regardless of the visitor's
    click volume, and the collected sets are bounded by the cardinality of app and channel.
    """
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    buckets_df = (
        clicks_df.filter(all_not_null([*VISITOR, "click_time"]))
        .groupBy(
            *VISITOR,
            (epoch_micros() - pmod(epoch_micros(), lit(max_gap_micros))).alias("slot"),
        )
        .agg(
            F.min("click_time").alias("first_click"),
            F.max("click_time").alias("last_click"),
            count("*").alias("n_clicks"),
            count_attributed(),
            collect_set("app").alias("apps"),
            collect_set("channel").alias("channels"),
        )
    )
    visitor_window = Window.partitionBy(*VISITOR).orderBy("slot")
    gap = epoch_micros("first_click") - lag(epoch_micros("last_click")).over(
        visitor_window
    )
    # Explode the sets so that the aggregation holds each value once, however long the session is.
    exploded_values = posexplode_outer(arrays_zip("apps", "channels")).alias(
        "place", "value"
    )
    is_first_element = coalesce("place", lit(0)) == 0
    return (
        buckets_df.withColumn("pause", gap)
        .withColumn(
            "session", count_if(col("pause") > max_gap_micros).over(visitor_window)
        )
        .select("*", exploded_values)
        .groupBy(*VISITOR, "session")
        .agg(
            F.min("first_click").alias("session_start"),
            F.max("last_click").alias("session_end"),
            *(
                F.sum(when(is_first_element, col(c))).alias(c)
                for c in ("n_clicks", "n_attributed")
            ),
            size(collect_set("value.apps")).cast("bigint").alias("n_apps"),
            size(collect_set("value.channels")).cast("bigint").alias("n_channels"),
        )
        .drop("session")
    )
