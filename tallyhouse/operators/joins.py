"""Lookup joins that handle large tables and skewed join keys.

The join strategy depends on the input sizes. A small table is broadcast. A large table is semi-joined
to the broadcast keys of a small input, so that a micro-batch never shuffles a whole dimension. If both
sides are large, a shuffle join is used with the hot keys salted.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.sources.sizes import fits_broadcast, get_target_parallelism

HOT_KEY_SAMPLE_FRACTION = 0.01
SALTS_PER_TASK = 8
# Keys sampled at most this many times are never hot, which guards against noise in small samples.
SAMPLE_NOISE_THRESHOLD = 2
# Keys tracked by the top-k sketch per key reported, and Spark's limit on tracked keys.
SKETCH_SLACK = 16
SKETCH_CAPACITY = 1_000_000
# With more keys than this, a scan reads most pages of a file even with predicate pushdown.
MAX_PUSHDOWN_KEYS = 250
# For longer IN lists, Parquet checks only the list's min and max against its statistics.
KEYS_PER_IN_LIST = 10

JoinKey = tuple[str, ...]


def lookup_join(
    rows: DataFrame, how: str = "inner", /, **tables: DataFrame
) -> DataFrame:
    """Join `rows` to lookup tables, using each keyword as the join key: `lookup_join(lines, store_id=stores)`."""
    return _join_all(rows, {(key,): table for key, table in tables.items()}, how)


def lookup_join_on(
    rows: DataFrame, table: DataFrame, *key_cols: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a single lookup table on one or more key columns."""
    return _join_all(rows, {key_cols: table}, how)


def prune_to_keys(table: DataFrame, rows: DataFrame, *key_cols: str) -> DataFrame:
    """Filter a large table to the keys of a small input with a broadcast semi-join; otherwise return it unchanged."""
    if fits_broadcast(table) or not fits_broadcast(rows):
        return table
    return table.join(
        broadcast(rows.select(*key_cols).distinct()), list(key_cols), "left_semi"
    )


def build_pushdown_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate that lets a scan of files sorted by `key` read only the pages with keys in `rows`.

    With too many keys to benefit, the predicate is always true. Use it before a join, never instead of one.
    """
    keys = [
        value for (value,) in rows.select(key).distinct().head(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(keys) > MAX_PUSHDOWN_KEYS:
        return lit(True)
    chunks = (
        keys[start : start + KEYS_PER_IN_LIST]
        for start in range(0, len(keys), KEYS_PER_IN_LIST)
    )
    return reduce(or_, map(col(key).isin, chunks), lit(False))


def find_hot_keys(rows: DataFrame, keys: Sequence[JoinKey]) -> dict[JoinKey, list[int]]:
    """For each join key, return the hashes of the values (including null) that would each fill half a shuffle partition.

    There are at most twice as many hot values as partitions, so the sketch scales with the parallelism to fit
    them all. They are estimated from a sample and affect only a join's data distribution, never its result.
    """
    max_hot_keys = 2 * get_target_parallelism(rows.sparkSession)
    max_tracked = min(SKETCH_SLACK * max_hot_keys, SKETCH_CAPACITY)
    sketches = [
        expr(
            f"approx_top_k(xxhash64({', '.join(key)}), {min(max_hot_keys, max_tracked)}, {max_tracked})"
        )
        for key in keys
    ]
    sample_size, *top_counts = (
        rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .agg(F.count("*"), *sketches)
        .first()
    )
    threshold = max(sample_size / max_hot_keys, SAMPLE_NOISE_THRESHOLD)
    return {
        key: [key_hash for key_hash, count in counts if count > threshold]
        for key, counts in zip(keys, top_counts)
    }


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    hot_hashes: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting each hot key to spread its rows across all partitions.

    Only the table's hot-key rows are replicated. The salt hashes the row and its partition ID, so that
    duplicate rows spread too. It is deterministic, so a retried task sends every row to the same partition.
    """
    if not hot_hashes:
        return rows.join(table, list(key), how)
    num_salts = SALTS_PER_TASK * get_target_parallelism(rows.sparkSession)
    # Equal numbers of different types hash differently, so both sides cast to the key type in `rows`.
    is_hot = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in key)
    ).isin(*hot_hashes)
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    salted_rows = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salted_table = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_rows.join(salted_table, [*key, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def _join_all(
    rows: DataFrame, tables: Mapping[JoinKey, DataFrame], how: str
) -> DataFrame:
    large_table_keys = [
        key for key, table in tables.items() if not fits_broadcast(table)
    ]
    hot_hashes = (
        find_hot_keys(rows, large_table_keys)
        if large_table_keys and not fits_broadcast(rows)
        else {}
    )
    joined = rows
    for key, table in tables.items():
        if key in large_table_keys:
            joined = salted_join(
                joined,
                prune_to_keys(table, rows, *key),
                key,
                hot_hashes.get(key, ()),
                how,
            )
        else:
            joined = joined.join(broadcast(table), list(key), how)
    return joined
