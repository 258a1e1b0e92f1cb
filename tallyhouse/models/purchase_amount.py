"""Predict purchase amounts from customer attributes, product category and quarter."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    expr,
    isnotnull,
    lit,
    log1p,
    signum,
)

from tallyhouse.operators.calendar import ALL_DAYS, Period
from tallyhouse.operators.dimensions import CUSTOMER
from tallyhouse.operators.star import AMOUNT, Star
from tallyhouse.plans.reports import REPORT_DATE
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source
from tallyhouse.sources.warehouse import Warehouse

PREDICTORS = [*CUSTOMER.attributes, "product_category", "quarter"]
# Use the single-pass normal equation solver up to this many features. Above it, L-BFGS avoids the Gram matrix.
DIRECT_SOLVER_MAX_FEATURES = 512
MODEL_MARKER = "purchase amount model"


def purchase_amount_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    train_until: date = REPORT_DATE,
) -> DataFrame:
    """Train on line amounts through `train_until` and predict the amounts of all later facts.

    Amounts are long-tailed and effects are multiplicative, so the label uses a signed log transform,
    which also handles free goods and returns. Each predictor value seen in training gets a
    coefficient, and unseen values are treated as average. The model's folder is recorded in the
    warehouse marker `MODEL_MARKER`. Its mean absolute error is written to `purchase_amount_error`,
    alongside that of a baseline that always predicts the training mean.
    """
    star = Star(spark, source)
    warehouse = Warehouse(spark, target)
    train_df = materialize(
        _aggregate_training_rows(star, Period(ALL_DAYS.first, train_until))
    )
    test_df = star.rows(
        ["sales_id", AMOUNT, *PREDICTORS],
        Period(train_until + timedelta(days=1), ALL_DAYS.last),
    )
    test_df = test_df.filter(isnotnull(AMOUNT)).select(
        "sales_id", col(AMOUNT).alias("actual_amount"), predictor_terms()
    )
    fact_count, training_mean = train_df.agg(
        F.sum("facts"), F.sum("spent").cast("double") / F.sum("facts")
    ).first()
    if training_mean is None:
        return test_df.select(
            "sales_id", "actual_amount", lit(0.0).alias("predicted_amount")
        ).limit(0)

    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**31 - 1
    ).fit(train_df)
    solver = (
        "normal"
        if len(vectorizer.vocabulary) <= DIRECT_SOLVER_MAX_FEATURES
        else "l-bfgs"
    )
    # Cap the L2 penalty at the weight of one fact so it doesn't over-shrink the coefficients of a large catalogue.
    reg_param = min(1e-4, 1 / fact_count)
    regression = LinearRegression(
        weightCol="facts", solver=solver, regParam=reg_param, standardization=False
    )
    model = PipelineModel([vectorizer, regression.fit(vectorizer.transform(train_df))])
    predicted_amount = F.round(
        signum("prediction") * expm1(F.abs("prediction")), 2
    ).alias("predicted_amount")
    with warehouse.transaction("train purchase amount model") as tx:
        tx.commit.marks[MODEL_MARKER] = tx.new_folder("purchase_amount_model")
        model.save(warehouse.path(tx.commit.marks[MODEL_MARKER]))
        tx.replace(
            purchase_amount_predictions=model.transform(test_df).select(
                "sales_id", "actual_amount", predicted_amount
            )
        )
        tx.replace(
            purchase_amount_error=_compute_error_metrics(
                tx["purchase_amount_predictions"], training_mean
            )
        )
    return tx["purchase_amount_predictions"]


def predictor_terms() -> Column:
    """Build the model's input column: one 'name=value' term per predictor, or just the name if the value is null."""
    terms = ", ".join(
        f"concat_ws('=', '{name}', cast({name} AS string))" for name in PREDICTORS
    )
    return expr(f"array({terms})").alias("terms")


def _aggregate_training_rows(star: Star, period: Period) -> DataFrame:
    """Aggregate facts with identical predictors into one weighted row, giving the same fit from far fewer rows."""
    log_amount = signum(AMOUNT) * log1p(F.abs(AMOUNT))
    aggregated = star.totals(
        PREDICTORS,
        period,
        facts=isnotnull(AMOUNT).cast("int"),
        spent=AMOUNT,
        scaled=log_amount,
    )
    label = (col("scaled") / col("facts")).alias("label")
    return aggregated.filter(col("facts") > 0).select(
        predictor_terms(), "facts", "spent", label
    )


def _compute_error_metrics(predictions: DataFrame, training_mean: float) -> DataFrame:
    actual = col("actual_amount")
    return predictions.agg(
        count("*").alias("predicted_facts"),
        avg(F.abs(actual - col("predicted_amount"))).alias("mean_absolute_error"),
        avg(F.abs(actual - training_mean)).alias("baseline_error"),
    )
