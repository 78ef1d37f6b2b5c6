"""Regression on categorical features with MLlib.

Features are one-hot encoded and unseen categories are ignored, so model size depends on feature
cardinality rather than row count. Rows with identical features are aggregated into weighted rows,
which greatly reduces the data scanned in each optimizer iteration.
"""

import json
import math
from collections.abc import Callable, Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat_ws,
    count,
    datediff,
    exp,
    floor,
    from_json,
    lit,
    log1p,
    substring,
    unwrap_udt,
)

from caremarts.functions.text import normalize_code
from caremarts.sources.scratch import ScratchTable

MAX_ITERATIONS = 1000
_TOLERANCE = 1e-4
_MAX_VOCAB_SIZE = 2**31 - 1


def check_convergence(iterations: int, max_iterations: int) -> None:
    """Raise if a fit reached its iteration limit, as MLlib silently returns unconverged models."""
    if iterations >= max_iterations:
        raise RuntimeError(
            f"the model has not converged in {max_iterations} iterations"
        )


def age_band() -> Column:
    """Bucket the patient's age at admission into decades."""
    return floor(datediff("admission_date", "date_of_birth") / 3652.5)


def log_band(amount: Column | str) -> Column:
    """Bucket a non-negative amount on a log scale, as ``floor(log2(1 + amount))``."""
    return floor(log1p(amount) / math.log(2))


def coding_features() -> dict[str, Column]:
    """Return diagnosis features for the output of :func:`caremarts.marts.facts.with_coding`."""
    code = normalize_code("main_code")
    return {
        "code": code,
        "chapter": substring(code, 1, 1),
        "diagnoses": log_band("diagnosis_count"),
    }


def fit_and_predict(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    passthrough_columns: list[str],
    max_iterations: int = MAX_ITERATIONS,
    shrinkage: float = 10.0,
) -> DataFrame:
    """Train on the rows with a non-null ``label`` and return a ``prediction`` for every row.

    Uses logistic regression for a boolean label and linear regression for a numeric one. The result
    also includes ``passthrough_columns``. ``shrinkage`` is the L2 regularization strength (the
    precision of a zero-mean prior), so a rare category needs strong evidence to get a large weight.
    """
    # A null is encoded as the bare feature name, which cannot collide with a "name=value" term.
    terms = array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )
    encoded = df.select(
        *passthrough_columns, terms.alias("terms"), label.alias("label")
    )
    is_classification = dict(encoded.dtypes)["label"] == "boolean"
    table = ScratchTable(
        encoded.withColumn("label", col("label").cast("double")),
        examples=count("label"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if table.metrics["lowest"] == table.metrics["highest"]:
        constant = lit(table.metrics["lowest"] or 0.0)
        return table.rows.select(*passthrough_columns, constant.alias("prediction"))

    reg_param = shrinkage / table.metrics["examples"]
    add_score = _fit_linear_model(
        table.rows.filter("label IS NOT NULL"),
        is_classification,
        reg_param,
        max_iterations,
    )
    prediction = 1 / (1 + exp(-col("score"))) if is_classification else col("score")
    return add_score(table.rows).select(
        *passthrough_columns, prediction.alias("prediction")
    )


def _fit_linear_model(
    training_set: DataFrame,
    is_classification: bool,
    reg_param: float,
    max_iterations: int,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a linear model and return a function that adds a ``score`` computed from ``terms``."""
    group_keys = ["terms", "label"] if is_classification else ["terms"]
    weighted_examples = ScratchTable(
        training_set.groupBy(*group_keys).agg(
            avg("label").alias("target"), count("*").alias("rows")
        )
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    estimator = (LogisticRegression if is_classification else LinearRegression)(
        labelCol="target",
        weightCol="rows",
        regParam=reg_param,
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    )
    vectorizer_model, model = (
        Pipeline(stages=[vectorizer, estimator]).fit(weighted_examples.rows).stages
    )
    weighted_examples.discard()
    check_convergence(model.summary.totalIterations, max_iterations)

    # The model cannot be serialized to executors because its summary references the SparkSession.
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    active_indices = unwrap_udt("features")["indices"]
    score = aggregate(
        active_indices, lit(model.intercept), lambda acc, i: acc + weights[i]
    )
    return lambda df: vectorizer_model.transform(df).withColumn("score", score)
