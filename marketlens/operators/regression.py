"""Ordinary least squares studies: fit, score, metrics and row ids.

A study fits a linear model with an intercept and no regularisation on a seeded
training sample and scores an independent test sample of the same eligible rows.
The fit uses MLlib's normal-equation solver: one distributed pass accumulates the
small (features x features) normal equations, which are solved on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.sampling import draw_samples
from marketlens.operators.segmentation import assemble_features
from marketlens.sources.stored import written

TRAIN_SEED = 1
TEST_SEED = 2


@dataclass(frozen=True)
class Study:
    """One regression study: features, label, row key and sample size."""

    name: str
    features: tuple[str, ...]
    label: str
    key: tuple[str, ...]
    sample_size: int
    prediction: str
    columns: tuple[str, ...]


def eligible_rows(df: DataFrame, study: Study) -> DataFrame:
    """The study's columns, keeping rows whose features and label are all present
    and not NaN (the vector assembler cannot take missing values)."""
    cols = list(dict.fromkeys([*study.columns, *study.features, study.label]))
    kept = df.select(*cols)
    for c in [*study.features, study.label]:
        kept = kept.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    return kept


def fit_linear(train: DataFrame, features: tuple[str, ...] | list[str],
               label: str) -> LinearRegressionModel:
    """Least squares with an intercept and no regularisation of ``label`` on
    ``features``."""
    data = assemble_features(train, features, "_features")
    lr = LinearRegression(featuresCol="_features", labelCol=label, predictionCol="_prediction",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, standardization=False)
    return lr.fit(data)


def predict_linear(model: LinearRegressionModel, rows: DataFrame,
                   features: tuple[str, ...] | list[str], name: str) -> DataFrame:
    """Score ``rows`` and name the prediction ``name`` (no rounding or clipping)."""
    data = assemble_features(rows, features, "_features")
    return (model.transform(data).drop("_features")
            .withColumnRenamed(model.getPredictionCol(), name))


def with_row_id(df: DataFrame, order_by: list[str] | None = None, name: str = "id") -> DataFrame:
    """Add a distinct long id.

    Without ``order_by`` the id is ``monotonically_increasing_id`` (distributed, no
    shuffle; values depend on the partitioning).  With ``order_by`` it is the
    0-based position in that order - a single ordered partition, so use it only on
    bounded tables such as samples.
    """
    if not order_by:
        return df.withColumn(name, F.monotonically_increasing_id())
    return df.withColumn(name, (F.row_number().over(Window.orderBy(*order_by)) - 1).cast("long"))


def metrics_of(predictions: DataFrame, train_r2: float | None, label: str,
               prediction: str) -> DataFrame:
    """One row: ``r2``, the fit's R squared on its training rows, and ``rmse``, the
    root mean squared error computed from the prediction table itself."""
    err = F.col(label) - F.col(prediction)
    r2 = F.lit(None).cast("double") if train_r2 is None else F.lit(float(train_r2))
    return predictions.agg(r2.alias("r2"), F.sqrt(F.avg(err * err)).alias("rmse"))


def regression_metrics(model: LinearRegressionModel, predictions: DataFrame, label: str,
                       prediction: str) -> DataFrame:
    """Train R squared of ``model`` and RMSE of ``predictions``, as one row."""
    return metrics_of(predictions, model.summary.r2, label, prediction)


@dataclass(frozen=True)
class StudyResult:
    """Predictions on the test sample, the metrics row and the train R squared."""

    predictions: DataFrame
    metrics: DataFrame
    train_r2: float | None


def run_study(eligible: DataFrame, study: Study, train_seed: int = TRAIN_SEED,
              test_seed: int = TEST_SEED, disjoint: bool = False) -> StudyResult:
    """Fit on one seeded sample and score an independent one (``disjoint=True``:
    a test sample sharing no row with the training sample).

    Predictions have the study's columns, the named prediction and ``id``, the
    position of the row in the test sample's seeded order.
    """
    train, test = draw_samples(eligible, study.sample_size, study.key, [train_seed, test_seed],
                               disjoint=disjoint)
    if train.isEmpty():
        empty = (test.withColumn(study.prediction, F.lit(None).cast("double"))
                 .withColumn("id", F.lit(None).cast("long"))
                 .select(*study.columns, study.prediction, "id"))
        return StudyResult(empty, metrics_of(empty, None, study.label, study.prediction), None)
    model = fit_linear(train, study.features, study.label)
    scored = predict_linear(model, test, study.features, study.prediction)
    predictions = (with_row_id(scored, ["_rank", *study.key])
                   .select(*study.columns, study.prediction, "id"))
    r2 = float(model.summary.r2)
    return StudyResult(predictions, metrics_of(predictions, r2, study.label, study.prediction), r2)


def fit_all(eligible: DataFrame, study: Study) -> DataFrame:
    """Fit on every eligible row: one row with the intercept, one ``coef_<feature>``
    per feature, and ``r2`` and ``rmse`` over all eligible rows (all null when
    there is no eligible row)."""
    names = ["intercept", *[f"coef_{f}" for f in study.features], "r2", "rmse"]
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    # The fit and its measures each pass over the rows.
    eligible = written(eligible, "eligible")
    if eligible.isEmpty():
        return eligible.sparkSession.createDataFrame([tuple([None] * len(names))], schema)
    model = fit_linear(eligible, study.features, study.label)
    summary = model.summary
    values = [float(model.intercept), *[float(c) for c in model.coefficients],
              float(summary.r2), float(summary.rootMeanSquaredError)]
    return eligible.sparkSession.createDataFrame([tuple(values)], schema)
