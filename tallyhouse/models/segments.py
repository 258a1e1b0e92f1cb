"""Segment customers by their spending distribution across product categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    row_number,
    when,
)

from tallyhouse import schemas
from tallyhouse.functions.measures import total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import AMOUNT, Star
from tallyhouse.operators.windows import number_rows
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source
from tallyhouse.sources.warehouse import ReconciliationError, Warehouse

# Maximum fraction of customers that may be closer to another segment's centroid than to their own.
MAX_MISASSIGNED_SHARE = 0.01
# If k-means leaves a cluster empty or fails to converge, it is retried with the next tolerance.
TOLERANCES = (1e-3, 1e-6, 0.0, 0.0, 0.0)


def customer_segments(
    spark: SparkSession, source: Source, target: str | None = None, segments: int = 6
) -> DataFrame:
    """Cluster customers with k-means on their share of spending per category, for any number of categories.

    Returns, free goods and uncategorised products are excluded. If there are at most `segments` distinct
    profiles, each becomes its own segment. Each segment's mean share per category is written to
    `segment_centres` for interpretation. Nothing is published unless the clustering converges.
    """
    positive_amount = when(col(AMOUNT) > 0, col(AMOUNT))
    spending = materialize(
        Star(spark, source)
        .totals(["customer_id", "product_category"], spent=positive_amount)
        .dropna()
    )
    categories = spending.select("product_category", lit(0).alias("all")).distinct()
    numbered = number_rows(categories, "all", ["product_category"], "number")
    category_index = materialize(
        numbered.selectExpr("product_category", "int(number - 1) AS axis")
    )
    customers = materialize(
        _build_spending_profiles(lookup_join(spending, product_category=category_index))
    )
    profiles = materialize(
        customers.groupBy("profile").agg(count("*").alias("customers"))
    )
    num_profiles = profiles.count()
    if num_profiles > segments:
        assignments = _cluster_profiles(profiles, category_index.count(), segments)
    else:
        assignments = materialize(
            profiles.withColumn(
                "segment", row_number().over(Window.orderBy("profile")) - 1
            )
        )

    segment_ids = explode(
        lit(list(range(min(num_profiles, segments)))).cast("array<int>")
    ).alias("segment")
    centroids = (
        category_index.select(segment_ids, "*")
        .join(_compute_centroids(assignments), ["segment", "axis"], "left")
        .fillna({"centre": 0})
    )
    segmented_customers = lookup_join(
        customers, profile=assignments.select("profile", "segment")
    )
    with Warehouse(spark, target).transaction("segment customers") as tx:
        tx.replace(
            customer_segments=segmented_customers.select(
                "customer_id", "total_purchase", "segment"
            ),
            segment_centres=centroids.selectExpr(
                "segment", "product_category", "centre AS share"
            ),
        )
    return tx["customer_segments"]


def _build_spending_profiles(spending: DataFrame) -> DataFrame:
    """Build each customer's `profile` of category shares. Dividing whole cents keeps equal shares bit-identical."""
    customers = spending.groupBy("customer_id").agg(
        total("spent").alias("total_purchase"),
        expr(
            "sort_array(collect_list(struct(axis, double(spent * 100) AS cents)))"
        ).alias("parts"),
    )
    shares_sql = "transform(parts, part -> struct(part.axis AS axis, part.cents / double(total_purchase * 100) AS share))"
    return customers.select(
        "customer_id", "total_purchase", expr(shares_sql).alias("profile")
    )


def _cluster_profiles(
    profiles: DataFrame, num_features: int, num_segments: int
) -> DataFrame:
    # Spark SQL can't construct sparse vectors directly, so build VectorUDT's underlying struct.
    vector_sql = f"struct(0Y AS type, {num_features} AS size, profile.axis AS indices, profile.share AS values)"
    vector_schema = schemas.build_struct(profiles.schema, features=VectorUDT())
    features_df = materialize(
        profiles.withColumn("features", expr(vector_sql)), vector_schema
    )
    kmeans = KMeans(
        k=num_segments,
        initSteps=num_segments,
        maxIter=1000,
        weightCol="customers",
        predictionCol="segment",
    )
    for seed, tolerance in enumerate(TOLERANCES):
        model = kmeans.setSeed(seed).setTol(tolerance).fit(features_df)
        assignments = materialize(model.transform(features_df).drop("features"))
        if (
            all(model.summary.clusterSizes)
            and _misassigned_share(assignments) <= MAX_MISASSIGNED_SHARE
        ):
            return assignments
    raise ReconciliationError(f"k-means did not settle on {num_segments} segments")


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each segment's mean share per category as `centre`, omitting categories with no spending."""
    segment_sizes = materialize(
        assignments.groupBy("segment").agg(F.sum("customers").alias("members"))
    )
    shares = assignments.select("segment", "customers", inline("profile"))
    weighted_sums = shares.groupBy("segment", "axis").agg(
        expr("sum(share * customers)").alias("summed")
    )
    return lookup_join(materialize(weighted_sums), segment=segment_sizes).selectExpr(
        "segment", "axis", "summed / members AS centre"
    )


def _misassigned_share(assignments: DataFrame) -> float:
    """Return the fraction of customers not assigned to their nearest centroid.

    Squared distances omit the profile's own squared norm, which is the same for every centroid.
    """
    centroids = materialize(
        _compute_centroids(assignments).withColumnRenamed("segment", "other")
    )
    squared_norms = materialize(
        centroids.groupBy("other").agg(expr("sum(centre * centre)").alias("squared"))
    )
    joined = lookup_join(assignments.select("*", inline("profile")), axis=centroids)
    dot_products = joined.groupBy(*assignments.columns, "other").agg(
        expr("sum(share * centre)").alias("product")
    )
    distance = expr("squared - 2 * product")
    # A centroid that shares no category with a profile has no joined row, and its distance is its squared norm.
    min_distance = least(
        F.min(distance), lit(squared_norms.agg(F.min("squared")).first()[0])
    )
    is_misassigned = (
        F.min(when(expr("other = segment"), distance)) > min_distance + 1e-12
    )
    flagged = (
        lookup_join(dot_products, other=squared_norms)
        .groupBy(*assignments.columns)
        .agg(is_misassigned.alias("is_misplaced"))
    )
    return flagged.selectExpr(
        "sum(if(is_misplaced, customers, 0)) / sum(customers)"
    ).first()[0]
