"""Predict the probability that a bag item is blocked at checkout, using data the website has before checkout.

An item is blocked when no single store can fulfil its full quantity. This is likely when the website shows low total
stock across stores, or the bag requests a large share of it. Neither signal requires any history for the item.
"""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from stockloom.forecasting.models import load_model, save_model
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import TableSet

MODEL_NAME = "block_risk_model"
SCORES_TABLE = "block_risk"
SCORE_QUALITY_TABLE = "block_risk_quality"

# Fallback risk score used until a model has been trained.
DEFAULT_RISK = 0.5

# SQL expression per feature. `greatest` skips nulls, so a missing website quantity counts as 0 and has its own flag.
FEATURES = {
    "log_units": "ln(units)",
    "log_shown": "log1p(greatest(website_qty_shown, 0))",
    "shown_is_missing": "int(website_qty_shown IS NULL)",
    "share_of_shown": "least(units / (greatest(website_qty_shown, 0) + 1L), 1)",
}


def examples(checkout_df: DataFrame) -> DataFrame:
    """Build labelled examples from stock checks that have a timestamp, a positive quantity and a known result."""
    is_valid = "event_ts IS NOT NULL AND units > 0 AND item_result IN ('available', 'unavailable')"
    feature_exprs = (f"double({expr}) AS {name}" for name, expr in FEATURES.items())
    return checkout_df.where(is_valid).selectExpr(
        "attempt_no",
        "item_no",
        "event_ts",
        "item_result = 'unavailable' AS was_blocked",
        *feature_exprs,
    )


def train(tables: TableSet, train_df: DataFrame) -> None:
    """Fit a logistic regression on the training examples and save the model."""
    regression = LogisticRegression(family="binomial", regParam=0.0001, tol=0.0001)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            regression,
        ]
    )
    save_model(
        tables,
        MODEL_NAME,
        pipeline.fit(train_df.selectExpr(*FEATURES, "double(was_blocked) AS label")),
    )


def score(tables: TableSet, examples_df: DataFrame) -> DataFrame:
    """Add a `risk` column predicted by the saved model, falling back to `DEFAULT_RISK` if there is no model."""
    model = load_model(tables, MODEL_NAME)
    if model is None:
        return examples_df.withColumn("risk", lit(DEFAULT_RISK))
    return model.transform(examples_df).select(
        *examples_df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def train_and_score(
    tables: TableSet, checkout_df: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on checks before `train_before` and score the rest, committing the model, scores and metrics together."""
    examples_df = materialize(examples(checkout_df))
    is_train = col("event_ts") < train_before
    if not examples_df.where(is_train).isEmpty():
        train(tables, examples_df.where(is_train))
    predictions_df = score(tables, examples_df.where(~is_train)).select(
        "attempt_no", "item_no", "was_blocked", "risk"
    )
    scores_df = tables.replace(SCORES_TABLE, predictions_df)

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    roc_auc = evaluator.evaluate(
        scores_df.selectExpr("risk", "double(was_blocked) AS label")
    )
    metrics_df = scores_df.agg(
        count("*").alias("scored"), count_if("was_blocked").alias("blocked")
    )
    tables.append(
        SCORE_QUALITY_TABLE,
        metrics_df.withColumns(
            {"roc_area": lit(roc_auc), "train_before": lit(train_before)}
        ),
    )
    tables.commit()
    return scores_df
