"""Regression and classification models of town-level voting."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.features import read_features
from tallyhouse.analytics.votes import SHARE_COLUMNS, unpivot_bloc_shares
from tallyhouse.models.fitting import (
    compute_moments,
    report_evaluation,
    create_parameter_df,
)
from tallyhouse.plans.indicators import MEASURES
from tallyhouse.storage.scratch import materialize, materialize_with_metrics
from tallyhouse.storage.store import TableStore

_HISTORY_COLUMNS = tuple(f"usual_{share}" for share in SHARE_COLUMNS)
_PREDICTIONS_SCHEMA = "ville string, annee int, actual_bloc string, predicted_bloc string, probability double"


def fit_share_regressions(features: DataFrame) -> DataFrame:
    """Regress each bloc's share on the indicators, skipping rank-deficient fits and too-small samples."""
    shares = unpivot_bloc_shares(features.dropna(subset=list(MEASURES)), *MEASURES)
    terms, rows = ["intercept", *MEASURES], []
    for bloc, moments in compute_moments(
        shares, [*MEASURES, "share"], by="bloc"
    ).items():
        fit = moments.regress_last()
        if fit.is_unique and moments.n > len(terms):
            coefficients = [fit.intercept, *fit.slopes]
            rows += [
                (bloc, term, moments.n, value, fit.r_squared)
                for term, value in zip(terms, coefficients)
            ]
    schema = (
        "bloc string, term string, n_rows bigint, coefficient double, r_squared double"
    )
    return create_parameter_df(features.sparkSession, rows, schema)


def regress_bloc_share(spark: SparkSession, source: str) -> DataFrame:
    """Fit a multiple regression of each bloc's vote share on the four unstandardised indicators."""
    return fit_share_regressions(read_features(spark, source))


def _with_history(features: DataFrame, holdout_year: int) -> DataFrame:
    """Add each town's leave-one-out mean shares over the elections before `holdout_year`.

    Excluding a training row's own year prevents target leakage. A town with a single earlier
    election falls back to that election's shares, so it only teaches the model that votes persist.
    """
    town_window = Window.partitionBy("ville")
    history_columns = {}
    for share, name in zip(SHARE_COLUMNS, _HISTORY_COLUMNS):
        train_share = F.when(F.col("annee") < holdout_year, F.col(share))
        sum_others = F.sum(train_share).over(town_window) - F.coalesce(
            train_share, F.lit(0.0)
        )
        n_others = F.count(train_share).over(
            town_window
        ) - train_share.isNotNull().cast("int")
        history_columns[name] = F.coalesce(
            F.try_divide(sum_others, n_others), train_share
        )
    return features.withColumns(history_columns).drop("votes", *SHARE_COLUMNS)


def _train_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression, imputing missing features with their training means."""
    input_columns = [*_HISTORY_COLUMNS, *MEASURES]
    train_df, means = materialize_with_metrics(
        train_df, **{name: F.avg(name) for name in input_columns}
    )
    impute_sql = ", ".join(
        f"coalesce({name}, {means[name] or 0.0:.9e}) AS x_{name}"
        for name in input_columns
    )
    stages = [
        StringIndexer(
            inputCol="leading_bloc", outputCol="label", stringOrderType="alphabetAsc"
        ),
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"x_{name}" for name in input_columns], outputCol="features"
        ),
        LogisticRegression(family="multinomial", regParam=0.02, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(train_df)


def leading_bloc_predictions(features: DataFrame, store: TableStore) -> DataFrame:
    """Train on all years but the last, save the model in `store`, and predict the holdout year."""
    features, years = materialize_with_metrics(
        features, first=F.min("annee"), last=F.max("annee")
    )
    if years["first"] == years["last"]:
        return create_parameter_df(store.spark, [], _PREDICTIONS_SCHEMA)
    dataset = _with_history(features, years["last"])
    is_holdout = F.col("annee") == years["last"]
    model_path = store.new_folder("models")
    _train_classifier(dataset.filter(~is_holdout)).save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(
        dataset.filter(is_holdout).withColumnRenamed("leading_bloc", "actual_bloc")
    )
    # Round for reproducibility: the last digits depend on task completion order.
    predictions = materialize(
        scored.select(
            "ville",
            "annee",
            "actual_bloc",
            F.lit(model.stages[0].labels)[F.col("prediction").cast("int")].alias(
                "predicted_bloc"
            ),
            F.round(F.array_max(vector_to_array("probability")), 6).alias(
                "probability"
            ),
        )
    )
    bloc_counts = predictions.groupBy("actual_bloc").agg(
        F.count("*").alias("n"),
        F.count_if(F.expr("actual_bloc = predicted_bloc")).alias("right"),
    )
    report_evaluation(
        store,
        bloc_counts,
        "accuracy",
        F.sum("right") / F.sum("n"),
        F.max("n") / F.sum("n"),
    )
    return predictions


def predict_leading_bloc(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each town's leading bloc at the latest election from indicators and earlier votes.

    The `evaluation` table compares the model's accuracy with a majority-class baseline.
    """
    return leading_bloc_predictions(
        read_features(spark, source), TableStore(spark, target)
    )
