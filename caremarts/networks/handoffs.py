"""Provider handoff graph, built from each patient's consecutive stays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from caremarts.functions.money import safe_divide
from caremarts.marts.readmissions import PATIENT_STAY_ORDERING
from caremarts.operators.communities import (
    symmetrize_edges,
    find_communities,
    with_communities,
)
from caremarts.operators.graphs import page_rank
from caremarts.operators.joins import lookup
from caremarts.operators.rows import sum_by_key
from caremarts.sources.scratch import cleans_up, materialize


def build_handoff_edges(stays: DataFrame) -> DataFrame:
    """Return a ``source`` to ``target`` edge for each provider change between a patient's stays.

    Stays without an admission date or a provider are skipped.
    """
    eligible_stays = stays.filter(
        "admission_date IS NOT NULL AND attending_provider_id IS NOT NULL"
    )
    lagged = PATIENT_STAY_ORDERING.with_previous(
        eligible_stays, source="attending_provider_id"
    )
    edges = lagged.selectExpr("patient_id", "source", "attending_provider_id AS target")
    return edges.filter("source != target")


@cleans_up
def provider_handoff_rank(stays: DataFrame) -> DataFrame:
    """Return in/out handoff counts and a PageRank ``score`` for each provider with a handoff."""
    weight = count("*").alias("weight")
    edges = materialize(
        build_handoff_edges(stays).groupBy("source", "target").agg(weight)
    )
    degree_columns = ["handoffs_in", "handoffs_out"]
    endpoints = edges.selectExpr("stack(2, target, weight, 0L, source, 0L, weight)")
    degrees = sum_by_key(
        endpoints.toDF("provider_id", *degree_columns), ["provider_id"], degree_columns
    )
    return degrees.join(page_rank(edges).toDF("provider_id", "score"), "provider_id")


@cleans_up
def provider_communities(
    stays: DataFrame,
    providers: DataFrame,
    patient_weight: float = 50.0,
    max_steps: int = 1000,
) -> DataFrame:
    """Assign each provider to a community, using its lowest provider id as ``community_id``.

    ``inside_share`` is the fraction of the provider's ``handoff_weight`` within the community, and
    ``community_inside_share`` is the same for the whole community. A provider without handoffs
    forms a singleton community with null shares. Providers found only in ``stays`` are included.

    A patient record shared by many people would connect all providers, so each of a patient's n
    handoffs is weighted ``w / (w + n)``, where w is ``patient_weight``. This is close to 1 for most
    patients and caps any one patient's total weight at w.
    """
    handoffs = materialize(build_handoff_edges(stays))
    weight = (patient_weight / (patient_weight + col("count"))).cast("decimal(16,15)")
    handoffs_with_counts = lookup(
        handoffs, handoffs.groupBy("patient_id").count(), ["patient_id"]
    )
    weighted_handoffs = handoffs_with_counts.withColumn("weight", weight)
    edges = materialize(sum_by_key(weighted_handoffs, ["source", "target"], ["weight"]))

    labeled_edges = with_communities(
        symmetrize_edges(edges), find_communities(edges, max_steps=max_steps)
    )
    members = materialize(
        labeled_edges.groupBy(
            col("source").alias("provider_id"), "source_community"
        ).agg(
            expr("sum(weight) AS weight"),
            expr("sum(if(source_community = target_community, weight, 0)) AS inside"),
        )
    )
    community_stats = members.groupBy("source_community").agg(
        F.min("provider_id").alias("community_id"),
        count("*").alias("community_size"),
        safe_divide(F.sum("inside"), F.sum("weight")).alias("community_inside_share"),
    )
    assignments = lookup(members, community_stats, ["source_community"])
    return assignments.join(providers, "provider_id", "full").select(
        "provider_id",
        "specialty",
        "department",
        coalesce("community_id", "provider_id").alias("community_id"),
        coalesce("community_size", lit(1)).alias("community_size"),
        coalesce(col("weight").cast("double"), lit(0.0)).alias("handoff_weight"),
        safe_divide(col("inside"), col("weight")).alias("inside_share"),
        "community_inside_share",
    )
