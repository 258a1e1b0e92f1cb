"""Temperature-based source mixing using only DataFrame operations.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 keeps the
original proportions and 0 weights all sources equally. The weights split a token budget into quotas.
Each source fills its quota from hash-partitioned blocks of documents, permuted every epoch. Per-source
prefix sums run over block-level aggregates, so no step collects a whole source in one task. A single
distributed sort of the draws interleaves the sources.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    ln,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.rows import join_narrow, prefix_sum, with_prefix_sum
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
HALVINGS_PER_PASS = 7
BISECTION_PASSES = 3


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words as a tokenizer-free measure of size. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


@dataclass(frozen=True)
class MixTarget:
    """Mixing settings. Weights are flattened until they reach `entropy` or any source reaches `max_epochs`.

    `entropy` is a fraction of the entropy of uniform weights. `budget` is the number of tokens to sample and
    defaults to the corpus size. Blocks hold about `block_tokens` tokens. Output is deterministic for a given `seed`.
    """

    entropy: float = 0.99
    max_epochs: float = 2.0
    budget: int | None = None
    block_tokens: int = 2**18
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or self.block_tokens < 1
            or (self.budget or 0) < 0
        ):
            raise ValueError(f"impossible target: {self}")


@dataclass(frozen=True)
class Mixture:
    """Mixing result: the `exponent`, the `sources` with their `tokens`, `weight` and `quota`, and the `draws`.

    Each draw has the full input row as `document`, its source's `weight` and a zero-based `epoch`. Draws are
    sorted by `progress` and `turn`, so any contiguous range spanning many blocks follows the source weights.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame

    @property
    def documents(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per draw, in sampling order."""
        return self.draws.select("document.*")


def mix_sources(
    documents: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> Mixture:
    """Sample documents until each `source` fills its quota, overshooting by less than its last draw.

    `tokens` gives each document's size and defaults to its word count. Documents without tokens are never
    sampled, so a table with no tokens yields an empty mixture. Null is treated as a separate source. Rows with
    the same `doc_id`, including null, are sampled together. Raises ValueError if the budget exceeds
    `max_epochs` times the size of a non-empty corpus.
    """
    tokens = word_count() if tokens is None else tokens
    key_columns = [
        struct("source").alias("origin"),
        xxhash64(lit(target.seed), "doc_id").alias("lot"),
    ]
    rows = documents.select(
        struct("*").alias("document"), *key_columns, tokens.cast("long").alias("tokens")
    )
    doc_sizes = materialize(rows.drop("document")).filter("tokens > 0")
    source_totals = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("tokens").alias("tokens"))
    )
    exponent, sources = _compute_source_weights(source_totals, target)

    block_draws = _plan_block_draws(_assign_blocks(doc_sizes, sources), sources)
    candidates = join_narrow(
        _assign_blocks(rows.filter("tokens > 0"), sources),
        block_draws,
        ["origin", "block"],
    )
    sampled = candidates.withColumn("turn", _turn()).filter(
        "last_turn IS NULL OR turn <= last_turn"
    )
    return Mixture(
        exponent,
        sources.select("origin.source", "tokens", "weight", "quota"),
        sampled.select("document", "weight", "epoch", "progress", "turn").orderBy(
            "progress", "turn"
        ),
    )


def _compute_source_weights(
    source_totals: DataFrame, target: MixTarget
) -> tuple[float, DataFrame]:
    num_sources, corpus_tokens = source_totals.agg(count("*"), F.sum("tokens")).first()
    budget = (corpus_tokens or 0) if target.budget is None else target.budget
    if num_sources and budget > target.max_epochs * corpus_tokens:
        raise ValueError(
            f"{budget} tokens can't be drawn from {corpus_tokens} in {target.max_epochs} epochs"
        )
    exponent = (
        _bisect_exponent(
            source_totals,
            target.entropy * math.log(num_sources),
            target.max_epochs,
            budget,
        )
        if num_sources > 1
        else 1.0
    )
    raw_weight = F.pow("tokens", exponent)
    weight = raw_weight / lit(source_totals.agg(F.sum(raw_weight)).first()[0] or 1.0)
    num_blocks = ceil(col("tokens") / target.block_tokens)
    columns = {
        "weight": weight,
        "quota": F.round(weight * budget).cast("long"),
        "blocks": num_blocks,
    }
    return exponent, materialize(source_totals.withColumns(columns))


def _bisect_exponent(
    source_totals: DataFrame, max_entropy: float, max_epochs: float, budget: int
) -> float:
    """Find the smallest exponent within both limits, or 1 if none exists. Entropy and epochs decrease as it grows."""
    raw_weight = F.pow("tokens", "exponent")
    num_steps = 2**HALVINGS_PER_PASS
    entropy = ln(F.sum(raw_weight)) - F.sum(raw_weight * ln(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = F.max(raw_weight / col("tokens")) / F.sum(raw_weight) * budget
    is_feasible = ((entropy <= max_entropy) & (epochs <= max_epochs)).alias("is_within")
    upper_bound, step_size = 1.0, 1.0
    for _ in range(BISECTION_PASSES):
        step_size /= num_steps
        grid = source_totals.select(
            "tokens", explode(sequence(lit(0), lit(num_steps - 1))).alias("step")
        )
        evaluated = (
            grid.withColumn("exponent", upper_bound - col("step") * step_size)
            .groupBy("exponent")
            .agg(is_feasible)
        )
        upper_bound = (
            evaluated.filter("is_within").agg(F.min("exponent")).first()[0]
            or upper_bound
        )
    return upper_bound


def _assign_blocks(df: DataFrame, sources: DataFrame) -> DataFrame:
    joined = lookup_join(df, origin=sources.select("origin", "blocks"))
    return joined.withColumn("block", pmod("lot", "blocks")).drop("blocks")


def _plan_block_draws(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per sampled block and epoch. A block that exceeds the remaining quota gets a `last_turn` cutoff."""
    blocks = doc_sizes.groupBy("origin", "block").agg(
        F.sum("tokens").alias("size"), F.min("lot").alias("lot")
    )
    epochs = explode(
        sequence(lit(0), ceil(col("quota") / col("tokens")).cast("int") - 1)
    )
    candidates = lookup_join(
        materialize(blocks), origin=sources.filter("quota > 0")
    ).withColumn("epoch", epochs)
    permuted = candidates.withColumn("place", xxhash64("block", _turn())).drop(
        "lot", "tokens", "blocks"
    )
    with_offsets = with_prefix_sum(
        permuted, ["origin"], ["epoch", "place", "block"], "size", "before"
    )
    block_draws = materialize(
        with_offsets.withColumn("room", col("quota") - col("before")).filter("room > 0")
    )

    draw_keys = ["origin", "block", "epoch"]
    boundary_docs = join_narrow(
        doc_sizes,
        block_draws.filter("size > room").select(*draw_keys, "room"),
        ["origin", "block"],
    )
    boundary_sizes = boundary_docs.groupBy(
        *draw_keys, "room", _turn().alias("turn")
    ).agg(F.sum("tokens").alias("tokens"))
    within_quota = boundary_sizes.withColumn(
        "used", prefix_sum("tokens", draw_keys, ["turn"])
    ).filter("used < room")
    cutoffs = within_quota.groupBy(*draw_keys).agg(F.max("turn").alias("last_turn"))
    progress = ((col("before") + least("size", "room") / 2) / col("quota")).alias(
        "progress"
    )
    return materialize(
        block_draws.join(cutoffs, draw_keys, "left").select(
            *draw_keys, "weight", progress, "last_turn"
        )
    )


def _turn() -> Column:
    """Return a document's pseudo-random sort key within its block, which changes every epoch."""
    return xxhash64("lot", "epoch")
