"""Pre-aggregated star schemas that let many reports share one scan of the fact table.

Customers with identical attributes are mapped to one representative key, as are the products of a
category. A report that groups by attributes, and not by those two keys, gets the same results as from
the full star schema. Size scales with distinct attribute combinations, not with facts, customers or products.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallyhouse.functions.measures import total
from tallyhouse.operators.calendar import Period
from tallyhouse.operators.dimensions import (
    CUSTOMER,
    PRODUCT,
    STORE,
    SUPPLIER,
    Dimension,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import AMOUNT, AMOUNT_COUNT, Star
from tallyhouse.sources.scratch import materialize

# The fact table keys that a summary is grouped by.
Grain = tuple[str, ...]


@dataclass(frozen=True)
class Summary:
    """A pre-aggregated report source, with the calendar of the original star schema."""

    tables: Mapping[str, DataFrame]
    calendar: Period

    def __getitem__(self, table: str) -> DataFrame:
        return self.tables[table]


def summarise(star: Star, grains: Collection[Grain]) -> dict[Grain, Summary]:
    """Sum and count sales amounts at each grain, joining at most once each to customers and products.

    Facts with an unknown customer or product are kept with a null key, for reports that don't use that key.
    """
    keys = sorted(set().union(*grains))
    dimensions = {dim.table: star.tables[dim.table] for dim in (STORE, SUPPLIER)}
    key_mappings = {}
    for dim in (CUSTOMER, PRODUCT):
        if dim.key in keys:
            dimensions[dim.table], key_mappings[dim.key] = _deduplicate_by_attributes(
                star.tables[dim.table], dim
            )
    joined = lookup_join(star.facts().select(*keys, AMOUNT), "left", **key_mappings)
    facts = joined.withColumns({key: col(f"stand_in_{key}") for key in key_mappings})
    measures = [total(AMOUNT).alias(AMOUNT), count(AMOUNT).alias(AMOUNT_COUNT)]
    totals = materialize(
        facts.groupingSets(list(grains), *keys).agg(
            F.grouping_id().alias("merged"), *measures
        )
    )

    def select_grain(grain: Grain) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )
        return totals.filter(col("merged") == grouping_id).select(
            *grain, AMOUNT, AMOUNT_COUNT
        )

    return {
        grain: Summary(dimensions | {"sales_fact": select_grain(grain)}, star.calendar)
        for grain in grains
    }


def _deduplicate_by_attributes(
    df: DataFrame, dim: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Return the dimension deduplicated by attributes (keeping the lowest key) and a key-to-representative mapping."""
    representative_col = f"stand_in_{dim.key}"
    members = df.select(dim.key, struct(*dim.attributes).alias("profile"))
    representatives = materialize(
        members.groupBy("profile").agg(F.min(dim.key).alias(representative_col))
    )
    deduplicated = representatives.select(
        col(representative_col).alias(dim.key), "profile.*"
    )
    return deduplicated, materialize(
        lookup_join(members, profile=representatives).drop("profile")
    )
