"""Contact tracing between patients who had the same attending provider on the same night."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from caremarts.clinical.occupancy import count_daily_movements
from caremarts.operators.graphs import compute_hop_distances
from caremarts.operators.joins import lookup
from caremarts.sources.scratch import cleans_up, materialize

_PROVIDER_COLUMN = "attending_provider_id"


def _build_contact_events(stays: DataFrame) -> DataFrame:
    """Return the patients present at each contact event, numbered per provider as ``meeting``.

    A contact event is a night on which a provider has an admission and more than one active stay.
    Two stays overlap if and only if both are active when the later one begins. Only those nights
    are emitted, so even a very long stay yields no more rows than its provider has admission days.
    """
    overnight_stays = stays.filter(
        f"{_PROVIDER_COLUMN} IS NOT NULL AND admission_date < discharge_date"
    )
    running_window = Window.partitionBy(_PROVIDER_COLUMN).orderBy("day")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_census = materialize(
        count_daily_movements(overnight_stays, _PROVIDER_COLUMN)
        .withColumn(
            "occupied",
            F.sum(col("admissions") - col("discharges")).over(running_window),
        )
        .withColumn(
            "before",
            expr("count_if(admissions > 0 AND occupied > 1)").over(preceding_window),
        )
    )
    for boundary in ("admission", "discharge"):
        event_counts = daily_census.selectExpr(
            _PROVIDER_COLUMN, f"day AS {boundary}_date", f"before AS before_{boundary}"
        )
        overnight_stays = lookup(
            overnight_stays, event_counts, [_PROVIDER_COLUMN, f"{boundary}_date"]
        )
    return overnight_stays.filter("before_admission < before_discharge").selectExpr(
        "patient_id",
        _PROVIDER_COLUMN,
        "explode(sequence(before_admission + 1, before_discharge)) AS meeting",
    )


@cleans_up
def contact_tracing(stays: DataFrame, diagnoses: DataFrame, code: str) -> DataFrame:
    """Return the patients reachable in the contact graph from anyone diagnosed with ``code``.

    ``hops`` is the shortest path length, 0 for diagnosed patients. The chronological order of
    contacts is ignored, so the result may include false positives.
    """
    stays = materialize(
        stays.select(
            "encounter_id",
            "patient_id",
            _PROVIDER_COLUMN,
            "admission_date",
            "discharge_date",
        )
    )
    diagnosed = (
        diagnoses.filter(col("icd10_code") == code).select("encounter_id").distinct()
    )
    sources = stays.join(diagnosed, "encounter_id", "left_semi").selectExpr(
        "patient_id AS node"
    )
    contact_events = _build_contact_events(stays).withColumnRenamed(
        "patient_id", "node"
    )
    return compute_hop_distances(
        sources, contact_events, [_PROVIDER_COLUMN, "meeting"]
    ).toDF("patient_id", "hops")
