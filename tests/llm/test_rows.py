"""Tests for the shared transforms: prefiltered joins, prefix sums and size-limited sampling."""

from collections import Counter

from pyspark.sql.functions import col, explode, lit, sequence, when

from tallyhouse.llm import rows
from tests.llm.corpus import prose, table
from tests.rows import values


def test_prefiltered_joins_are_exact_when_filter_is_saturated(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(rows, "SIEVE_WORDS", 4)
    df = spark.range(1000)
    keys_df = spark.range(0, 2000, 7)
    assert values(rows.prefiltered_join(df, keys_df, "id")) == list(range(0, 1000, 7))
    assert values(
        rows.filter_by_doc_ids(df.toDF("doc_id"), keys_df.toDF("doc_id"))
    ) == list(range(0, 1000, 7))
    assert values(rows.prefiltered_anti_join(df, keys_df, "id")) == [
        key for key in range(1000) if key % 7
    ]


def test_prefix_sum_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(1000).selectExpr(
        "id", "least(id % 10, 2) AS team", "id * 37 % 11 AS size"
    )
    expected_df = df.withColumn("before", rows.prefix_sum("size", ["team"], ["id"]))
    assert values(
        rows.with_prefix_sum(df, ["team"], ["id"], "size", "before")
    ) == values(expected_df)


def test_sample_respects_size_limit_and_returns_distinct_untruncated_texts(spark):
    texts = (
        [(prose(seed), "common") for seed in range(200)]
        + [(prose(0), "common")] * 100
        + [("short", "rare")]
    )
    documents_df = table(
        spark,
        [
            (doc_id, *row)
            for doc_id, row in enumerate([*texts, ("x" * 6000, "rare"), ("a", None)])
        ],
    )
    labelled_df = documents_df.select(col("lang").alias("label"), rows.text_key())
    sampled = values(
        rows.sample_training_texts(documents_df, labelled_df, 10_000), "text", "label"
    )
    chars_by_label = Counter(label for text, label in sampled for _ in text)
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(texts)
    assert 4400 < chars_by_label["common"] <= 5000 and chars_by_label["rare"] == 5


def test_duplicates_and_oversized_texts_do_not_consume_sample_budget(spark):
    texts = [(prose(seed), "flooded") for seed in range(5)] + [
        (prose(5), "only copies"),
        (prose(6), "books"),
    ]
    oversized = [(prose(seed, 1000), "books") for seed in range(200)]
    copy_index = explode(
        sequence(lit(1), when(col("doc_id").isin(4, 5), 20_000).otherwise(1))
    )
    documents_df = table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(texts + oversized)]
    ).withColumn("copy", copy_index)
    labelled_df = documents_df.select(col("lang").alias("label"), rows.text_key())
    assert values(
        rows.sample_training_texts(documents_df, labelled_df, 10_000), "text", "label"
    ) == sorted(texts)
