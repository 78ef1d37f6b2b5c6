"""Patient segmentation by hospital utilization."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, get, greatest, lit, log1p, stddev_pop

from caremarts.marts.facts import patient_utilization
from caremarts.models.learning import MAX_ITERATIONS, check_convergence
from caremarts.sources.scratch import ScratchTable

_FEATURE_COLUMNS = ["stay_count", "code_count", "total_billed"]


def segment_patients(
    stays: DataFrame,
    diagnoses: DataFrame,
    claims: DataFrame,
    num_segments: int = 5,
    seed: int = 42,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return utilization features and a k-means ``segment`` for each patient with a stay.

    Stay count, code count and total billed are log-transformed and standardized so none dominates.
    Segments are numbered from 1 (lowest utilization) to ``num_segments`` (highest).
    """
    utilization = patient_utilization(stays, diagnoses, claims)
    utilization = utilization.withColumnRenamed("distinct_codes", "code_count").select(
        "patient_id", *_FEATURE_COLUMNS
    )
    log_features = {name: log1p(greatest(name, lit(0))) for name in _FEATURE_COLUMNS}
    table = ScratchTable(
        utilization,
        **{f"{name}_mean": avg(value) for name, value in log_features.items()},
        **{f"{name}_spread": stddev_pop(value) for name, value in log_features.items()},
    )
    scaled_features = [
        (value - table.metrics[f"{name}_mean"]) / table.metrics[f"{name}_spread"]
        for name, value in log_features.items()
        if table.metrics[f"{name}_spread"]
    ]
    if not scaled_features:
        return table.rows.withColumn("segment", lit(1))

    dataset = table.rows.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=max_iterations, tol=0.01).fit(
        dataset
    )
    check_convergence(model.summary.numIter, max_iterations)
    sort_keys = [
        (sum(center), index) for index, center in enumerate(model.clusterCenters())
    ]
    cluster_ranks = lit([sorted(sort_keys).index(key) + 1 for key in sort_keys])
    segment = get(cluster_ranks, col("prediction")).alias("segment")
    return model.transform(dataset).select(*utilization.columns, segment)
