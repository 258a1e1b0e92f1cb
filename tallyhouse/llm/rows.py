"""Helpers for selecting documents on narrow key columns and joining back with minimal shuffling of text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyhouse.llm.tasks import sanitize_text
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import fits_broadcast

# Number of 64-bit words in a bitmap filter, which caps its broadcast at 16 MB of data.
SIEVE_WORDS = 2**20
# Large enough to fill the sample even when text sizes are skewed.
SAMPLE_OVERSCAN_FACTOR = 8


def row_key() -> Column:
    """Build a `row` key that identifies a document even if its id is null or reused. Only duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")


def join_narrow(
    wide: DataFrame, narrow: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Hash join on a non-skewed key to avoid sorting `wide`. Broadcast `narrow` if it fits, to avoid a shuffle."""
    return wide.join(
        narrow.hint("broadcast" if fits_broadcast(narrow) else "shuffle_hash"), key, how
    )


def prefiltered_join(
    wide: DataFrame, keys: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or semi join, using a broadcast or bitmap filter so that few unmatched wide rows are shuffled."""
    if not fits_broadcast(keys):
        wide = wide.join(*_build_bitmap_filter(keys, key), "left_semi")
    return join_narrow(wide, keys, key, how)


def prefiltered_anti_join(wide: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Run an anti join, using a broadcast or bitmap filter so that few unmatched wide rows are shuffled."""
    if fits_broadcast(keys):
        return join_narrow(wide, keys, key, "left_anti")
    bitmap_filter = _build_bitmap_filter(keys, key)
    unmatched = wide.join(*bitmap_filter, "left_anti")
    possible_matches = wide.join(*bitmap_filter, "left_semi")
    return unmatched.unionByName(join_narrow(possible_matches, keys, key, "left_anti"))


def filter_by_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in a large set of ids, without shuffling their text.

    The bitmap filter's false positives are identified from the ids alone, and only those need a join.
    """
    ids = ids.select(col("doc_id").try_cast(documents.schema["doc_id"].dataType))
    candidates = documents.join(
        *_build_bitmap_filter(ids, "doc_id"), "left_semi"
    ).filter(isnotnull("doc_id"))
    return prefiltered_anti_join(
        candidates,
        materialize(candidates.select("doc_id").join(ids, "doc_id", "left_anti")),
        "doc_id",
    )


def with_serial_ids(rows: DataFrame) -> DataFrame:
    """Add a unique `serial` id, which distinguishes even duplicate rows, and materialize the result."""
    return materialize(rows.withColumn("serial", monotonically_increasing_id()))


def select_representatives(members: DataFrame, largest_id: bool) -> DataFrame:
    """Mark one row to keep per `group`: the one with the largest or smallest id, nulls last.

    Requires a `serial` column. Adds `doc_id`, the representative's id as `keep_id`, `group_size` and `kept`.
    Groups may be of any size.
    """
    has_id = isnotnull("row.doc_id")
    sort_key = struct(
        (has_id if largest_id else ~has_id).alias("precedence"), "row", "serial"
    )
    representative = (F.max if largest_id else F.min)(sort_key).alias("chosen")
    groups = (
        members.groupBy("group")
        .agg(representative, count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return lookup_join(members, "left", group=materialize(groups)).select(
        *members.drop("group", "serial").columns,
        "row.doc_id",
        coalesce("chosen.row", "row")["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (coalesce("chosen.serial", "serial") == col("serial")).alias("kept"),
    )


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents whose `row` is marked `kept`, with all their columns. One copy of a duplicate row is kept."""
    by_row = keep_flags.groupBy("row").agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    keys_with_drops = materialize(
        by_row.filter("NOT all_stay").select("row", "one_stays")
    )
    keyed_documents = documents.select(struct("*").alias("document"), row_key())
    parts = [prefiltered_anti_join(keyed_documents, keys_with_drops, "row")]
    duplicate_keys = keys_with_drops.filter("one_stays")
    if not duplicate_keys.isEmpty():
        parts.append(
            prefiltered_join(
                keyed_documents, duplicate_keys, "row", "left_semi"
            ).dropDuplicates(["row"])
        )
    return union_all(parts).select("document.*")


def with_prefix_sum(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of `value` per group, supporting groups too large for one window partition.

    Rows are range-partitioned. One window sums within each partition, and another computes offsets
    from the partition totals.
    """
    partition_keys = [*group, "_run"]
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn("_run", spark_partition_id())
    )
    partition_totals = partitioned.groupBy(*partition_keys).agg(
        F.sum(value).alias(value)
    )
    offsets = partition_totals.select(
        *partition_keys, prefix_sum(value, group, ["_run"]).alias("_shift")
    )
    local_sums = partitioned.withColumn(name, prefix_sum(value, partition_keys, order))
    return local_sums.join(offsets, partition_keys).select(
        *rows.columns, (col(name) + col("_shift")).alias(name)
    )


def prefix_sum(
    value: Column | str, group: Sequence[str], order: Sequence[str]
) -> Column:
    """Return the exclusive prefix sum as a window expression. Groups must be of bounded size."""
    preceding_rows = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def text_key() -> Column:
    """Build a compact `text_key` from the text's hash and its size in bytes."""
    return struct(
        xxhash64("text").alias("hash"), octet_length("text").alias("size")
    ).alias("text_key")


def sample_training_texts(
    documents: DataFrame, labelled: DataFrame, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated `text`s with their `label`, splitting a `max_bytes` budget equally across labels.

    `labelled` pairs a `label` with a `text_key`. Texts are sampled in hash order, so duplicates do not
    affect the result. Null labels, null or empty texts, and texts over the per-label budget are excluded.
    """
    size = col("text_key.size")
    candidates = materialize(
        labelled.filter(isnotnull("label") & (size > 0))
        .select("label", "text_key")
        .distinct()
    )
    label_budget = max_bytes // max(candidates.select("label").distinct().count(), 1)
    candidates = candidates.filter(size <= label_budget)
    totals = materialize(candidates.groupBy("label").agg(F.sum(size).alias("total")))
    # Prefilter to the lowest hashes so that only a small multiple of each label's budget has to be sorted.
    hash_fraction = col("text_key.hash") / 2.0**64 + 0.5
    prefiltered = lookup_join(candidates, label=totals).filter(
        hash_fraction * col("total") <= SAMPLE_OVERSCAN_FACTOR * label_budget
    )
    with_offsets = with_prefix_sum(
        prefiltered.withColumn("size", size), ["label"], ["text_key"], "size", "before"
    )
    sampled_keys = materialize(
        with_offsets.filter(col("before") + size <= label_budget).select(
            "text_key", "label"
        )
    )
    texts = documents.select(text_key(), sanitize_text().alias("text"))
    return (
        prefiltered_join(texts, sampled_keys, "text_key")
        .select("label", "text")
        .distinct()
    )


def _build_bitmap_filter(keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of the key hashes and a join condition that probes it with no false negatives."""
    word_index = expr(f"pmod(shiftright(xxhash64({key}), 6), {SIEVE_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return broadcast(bitmap), (col("_word") == word_index) & (
        col("_bits").bitwiseAND(bit_mask) != 0
    )
