"""As-of join: match each row to the version of its key that was valid at a given timestamp.

Each key's history is split into equal-width time buckets averaging a few versions each. Rows compute
their bucket and look it up with an equi-join. This avoids sorting the rows or fanning them out over a
hot key's full history, and both joins can be broadcast or salted like any other lookup.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from tallyhouse.operators.joins import lookup_join, lookup_join_on, prune_to_keys
from tallyhouse.sources.scratch import materialize

VERSIONS_PER_BUCKET = 4
# Caps the size of each key's window partition, which has one row per bucket. Longer histories get larger buckets.
MAX_TIME_BUCKETS = 2**18


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, timestamp: Column
) -> DataFrame:
    """Add a `version` struct holding the key's row with the latest `valid_from` at or before `timestamp`, if any.

    Ties are broken by the greatest values in the remaining version columns. A null `valid_from` sorts
    before all times, and a null `timestamp` after all times.
    """
    versions = prune_to_keys(versions, df, key)
    valid_from_micros = unix_micros("valid_from")
    num_buckets = least(ceil(count("*") / VERSIONS_PER_BUCKET), lit(MAX_TIME_BUCKETS))
    width = (
        floor((F.max(valid_from_micros) - F.min(valid_from_micros)) / num_buckets) + 1
    )
    bucket_spec = struct(
        F.min(valid_from_micros).alias("start"),
        width.alias("width"),
        (num_buckets - 1).alias("last"),
    )
    bucket_specs = materialize(versions.groupBy(key).agg(bucket_spec.alias("_grid")))

    bucket = coalesce(_time_bucket(timestamp), "_grid.last")
    bucketed = lookup_join(df, "left", **{key: bucket_specs}).withColumn(
        "_stretch", bucket
    )
    joined = lookup_join_on(
        bucketed,
        materialize(_bucket_versions(versions, bucket_specs, key)),
        key,
        "_stretch",
        how="left",
    )
    eligible_versions = F.filter(
        "_versions",
        lambda version: coalesce(version["valid_from"] <= timestamp, lit(True)),
    )
    return joined.select(
        *df.columns, try_element_at(eligible_versions, lit(-1)).alias("version")
    )


def _time_bucket(timestamp: Column) -> Column:
    """Return the bucket index clamped to the key's range, or null if the timestamp or the range is null."""
    bucket = floor((unix_micros(timestamp) - col("_grid.start")) / col("_grid.width"))
    return when(bucket < 0, 0).when(bucket >= 0, least(bucket, "_grid.last"))


def _bucket_versions(
    versions: DataFrame, bucket_specs: DataFrame, key: str
) -> DataFrame:
    """Return the sorted `_versions` for every key and bucket, beginning with the version valid at the bucket's start."""
    version = struct("valid_from", *versions.drop(key, "valid_from").columns)
    bucket = coalesce(_time_bucket(col("valid_from")), lit(0)).alias("first")
    grouped = lookup_join(versions, **{key: bucket_specs}).groupBy(key, "_grid", bucket)
    non_empty_buckets = grouped.agg(
        sort_array(collect_list(version)).alias("own")
    ).withColumn("final", F.slice("own", -1, 1))

    window = Window.partitionBy(key).orderBy("first")
    previous_version = coalesce(lag("final").over(window), array())
    end_bucket = coalesce(lead("first").over(window) - 1, "_grid.last")
    bucket_ranges = non_empty_buckets.withColumns(
        {"own": concat(previous_version, "own"), "reach": end_bucket}
    )
    all_buckets = bucket_ranges.withColumn(
        "_stretch", explode(sequence("first", "reach"))
    )
    return all_buckets.select(
        key, "_stretch", expr("if(_stretch = first, own, final)").alias("_versions")
    )
