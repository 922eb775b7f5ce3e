"""Many-to-one joins that choose a strategy based on the lookup's row count.

A small lookup is broadcast. Otherwise both sides are shuffled: rows with skewed keys are split into
slices by `identity`, the columns that uniquely identify a row, and the lookup row is replicated to
each slice. Lookups must have one row per key, and joins are null-safe. Lookups are counted before
the join, so they should be materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, every, expr

from clickspark.functions.columns import all_not_null
from clickspark.operators.slicing import SLICE, Slices
from clickspark.session import MAX_BROADCAST_ROWS, get_setting


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `lookup_df` on `keys`, adding its non-key columns."""
    return _join(
        df,
        lookup_df,
        lookup_df.count(),
        keys,
        partial(Slices.of, df, keys, identity),
        how,
    )


def unpivot_features(df: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot to one row per input row and feature, so one aggregation covers all features."""
    return df.unpivot(list(keep), list(features), "feature", "feature_value")


def join_feature_lookups(
    df: DataFrame,
    lookups_df: DataFrame,
    features: Sequence[str],
    identity: Sequence[str],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join a lookup table keyed by `feature`, `feature_value` and `also_on`, once per feature.

    Each non-key column is added as `<feature>_<column>`.
    """
    keys_not_null = every(all_not_null([*also_on, "feature_value"]))
    summaries = lookups_df.groupBy("feature").agg(F.count("*"), keys_not_null).collect()
    row_counts = {feature: count for feature, count, _ in summaries}
    null_key_features = {feature for feature, _, no_nulls in summaries if not no_nulls}
    value_cols = [
        name
        for name in lookups_df.columns
        if name not in ("feature", "feature_value", *also_on)
    ]
    joined_df = df
    for feature in features:
        keys = [*also_on, feature]
        lookup_df = lookups_df.filter(col("feature") == feature).selectExpr(
            *also_on,
            f"feature_value AS `{feature}`",
            *(f"`{name}` AS `{feature}_{name}`" for name in value_cols),
        )
        # Sample the input: sampling `joined_df` would recompute earlier joins for every feature.
        plan_slices = partial(Slices.of, df, keys, identity)
        # Spark joins on a plain integer key much faster, and in less memory, than a null-safe one.
        equality_op = "<=>" if feature in null_key_features else "="
        joined_df = _join(
            joined_df,
            lookup_df,
            row_counts.get(feature, 0),
            keys,
            plan_slices,
            "left",
            equality_op,
        )
    return joined_df


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches in `keys_df` and non-matches.

    The Bloom filter is a table of 64-bit words, capped at the broadcast row limit regardless of the
    number of keys. More keys only increase the false positive rate.
    """
    n_words = get_setting(df.sparkSession, MAX_BROADCAST_ROWS)
    key_hash = f"xxhash64(`{key}`)"
    slot = f"pmod(shiftright({key_hash}, 18), {max(1, n_words)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(expr(f"{slot} AS _slot")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_match = expr(f"_slot = {slot} AND (~_bits & ({mask})) = 0")
    bloom_df = broadcast(bloom_df)
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, keep: bool
) -> DataFrame:
    """Semi-join (if `keep`) or anti-join with the materialized `keys_df`. Null keys never match.

    If `keys_df` is too large to broadcast, a Bloom filter limits the shuffle to possible matches.
    """
    how = "left_semi" if keep else "left_anti"
    # Equal values of different types hash differently.
    keys_df = keys_df.select(col(key).try_cast(df.schema[key].dataType).alias(key))
    if keys_df.count() <= get_setting(df.sparkSession, MAX_BROADCAST_ROWS):
        return df.join(broadcast(keys_df), key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, key)
    filtered_df = candidates_df.join(keys_df, key, how)
    return filtered_df if keep else filtered_df.unionByName(unmatched_df)


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    n_lookup_rows: int,
    keys: Sequence[str],
    plan_slices: Callable[[], Slices],
    how: str,
    equality_op: str = "<=>",
) -> DataFrame:
    if n_lookup_rows <= get_setting(df.sparkSession, MAX_BROADCAST_ROWS):
        lookup_df = broadcast(lookup_df)
    else:
        # Slices are looked up by hash, and equal values of different types hash differently.
        lookup_df = lookup_df.withColumns(
            {k: col(k).cast(df.schema[k].dataType) for k in keys}
        )
        slices = plan_slices()
        df, lookup_df, keys = (
            slices.assign(df),
            slices.replicate(lookup_df),
            [*keys, SLICE],
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    joined_df = df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(SLICE, *aliases.values())
