"""Spending analysis by category, patient, post-discharge period and length of stay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    when,
)

from caremarts.clinical.timelines import (
    filter_completed_stays,
    patient_day_window,
    join_patient_day,
)
from caremarts.functions.money import (
    CLAIM_TOTALS,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from caremarts.marts.coding import claims_with_main_code, stays_with_main_code
from caremarts.marts.lengths import with_length_of_stay
from caremarts.marts.readmissions import STAY_DATE_COLUMNS
from caremarts.operators.joins import lookup
from caremarts.operators.ordering import assign_dense_ids
from caremarts.operators.rows import sum_by_key
from caremarts.sources.scratch import ScratchTable, materialize


def build_cost_cube(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Build a cube of claim totals over payer, status and diagnosis chapter.

    ``rolled_up`` is the grouping ID that distinguishes subtotals from null dimension values. Its
    bits mark aggregated dimensions: 4 for payer, 2 for status and 1 for chapter. The cube is
    computed from totals pre-aggregated at the finest grain rather than from individual claims.
    """
    dimensions = ["insurance_provider", "claim_status", "chapter"]
    chapter = expr("nullif(left(main_code, 1), '')")
    coded_claims = claims_with_main_code(claims, diagnoses)
    claim_facts = coded_claims.withColumns({"chapter": chapter, "claims": lit(1)})
    return (
        sum_by_key(claim_facts, dimensions, ["claims", *CLAIM_TOTALS])
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("claims").alias("claim_count"),
            *(
                total(amount_col).alias(name)
                for amount_col, name in CLAIM_TOTALS.items()
            ),
        )
        .select("rolled_up", *dimensions, "claim_count", *CLAIM_TOTALS.values())
    )


def compute_cost_concentration(claims: DataFrame, num_bands: int = 100) -> DataFrame:
    """Compute payments and cumulative share per equal-sized patient band, highest cost first."""
    patient_costs = ScratchTable(
        claims.groupBy("patient_id").agg(sum_or_zero("paid_amount").alias("cost")),
        patients=count("*"),
    )
    costs_with_sort_key = patient_costs.rows.withColumn("minus_cost", -col("cost"))
    ranked = assign_dense_ids(
        costs_with_sort_key, ["minus_cost", "patient_id"], "position", "patient_id"
    )
    band = expr(
        f"CAST((position - 1) * {num_bands} DIV {patient_costs.metrics['patients']} + 1 AS INT)"
    )
    # Unpartitioned windows are safe here because the input has only one row per band.
    cumulative_paid = F.sum("total_paid").over(Window.orderBy("band"))
    grand_total = F.sum("total_paid").over(Window.partitionBy())
    return (
        ranked.groupBy(band.alias("band"))
        .agg(count("*").alias("patient_count"), total("cost").alias("total_paid"))
        .withColumn("cumulative_share", safe_divide(cumulative_paid, grand_total))
    )


def compute_post_discharge_spending(
    stays: DataFrame, claims: DataFrame, days: int = 90
) -> DataFrame:
    """Sum payments for each completed stay and for admissions 1 to ``days`` days after discharge.

    Follow-up totals use a range window over one row per patient and day to avoid a self-join.
    """
    payments = sum_by_key(claims, ["encounter_id"], ["paid_amount"])
    stay_payments = materialize(
        stays.select(*STAY_DATE_COLUMNS).join(payments, "encounter_id", "left")
    )
    events_expr = """inline(array(
        struct(admission_date AS day, 1 AS stays, paid_amount AS paid),
        struct(discharge_date AS day, 0 AS stays, NULL AS paid)))"""
    events = stay_payments.selectExpr("patient_id", events_expr).filter(
        "day IS NOT NULL"
    )
    followup_window = patient_day_window().rangeBetween(1, days)
    daily_totals = sum_by_key(
        events, ["patient_id", "day"], ["stays", "paid"]
    ).withColumns(
        {
            f"followup_{name}": F.sum(name).over(followup_window)
            for name in ("stays", "paid")
        }
    )
    followup_cols = ["followup_stays", "followup_paid"]
    return join_patient_day(
        filter_completed_stays(stay_payments),
        daily_totals,
        "discharge_date",
        *followup_cols,
    ).select(
        "encounter_id",
        coalesce_zero("paid_amount").alias("stay_paid"),
        coalesce("followup_stays", lit(0)).alias("followup_stays"),
        coalesce_zero("followup_paid").alias("followup_paid"),
    )


def fit_cost_per_day(
    claims: DataFrame, stays: DataFrame, diagnoses: DataFrame, min_claims: int = 10
) -> DataFrame:
    """Fit a least-squares regression of positive billed amounts on length of stay per main code.

    Each code needs at least ``min_claims`` claims and two distinct lengths of stay.
    """
    coded_stays = stays_with_main_code(
        with_length_of_stay(stays).filter("days >= 0"), diagnoses
    )
    stay_lengths = coded_stays.select("encounter_id", "main_code", "days")
    billed = col("billed_amount")
    los_days = col("days")
    r_squared = try_divide(
        regr_sxy(billed, los_days) ** 2,
        regr_sxx(billed, los_days) * regr_syy(billed, los_days),
    )
    return (
        lookup(claims.filter(billed > 0), stay_lengths, ["encounter_id"], "inner")
        .groupBy("main_code")
        .agg(
            count("*").alias("claim_count"),
            regr_intercept(billed, los_days).alias("base_charge"),
            regr_slope(billed, los_days).alias("charge_per_day"),
            when(F.min(billed) < F.max(billed), r_squared).alias("r_squared"),
            (F.min(los_days) < F.max(los_days)).alias("lengths_vary"),
        )
        .filter(col("lengths_vary") & (col("claim_count") >= min_claims))
        .drop("lengths_vary")
    )


def decompose_cost_change(
    claims: DataFrame,
    stays: DataFrame,
    diagnoses: DataFrame,
    base_year: int,
    new_year: int,
) -> DataFrame:
    """Decompose each payer's change in total billed into volume, case mix and price indexes.

    Only positive billed amounts are included. Claims in ``new_year`` are repriced at the payer's
    base-year mean for their main code, falling back to its overall base-year mean for new codes.
    The product of the three indexes equals the ratio of the two yearly totals.
    """
    stays_with_year = stays.withColumn("year", F.year("admission_date"))
    coded_stays = stays_with_main_code(
        stays_with_year.filter(col("year").isin(base_year, new_year)), diagnoses
    )
    stay_attributes = coded_stays.select("encounter_id", "year", "main_code")
    yearly_aggs = {}
    for prefix, year in (("base", base_year), ("new", new_year)):
        billed = when(col("year") == year, col("billed_amount"))
        yearly_aggs |= {
            f"{prefix}_claims": count(billed),
            f"{prefix}_billed": total(billed),
        }
    payer_code_totals = (
        lookup(
            claims.filter("billed_amount > 0"),
            stay_attributes,
            ["encounter_id"],
            "inner",
        )
        .groupBy("insurance_provider", "main_code")
        .agg(*(agg_expr.alias(name) for name, agg_expr in yearly_aggs.items()))
    )
    base_price = safe_divide(col("base_billed"), col("base_claims"))
    payer_totals = payer_code_totals.groupBy("insurance_provider").agg(
        *(F.sum(name).alias(name) for name in ("base_claims", "new_claims")),
        *(total(name).alias(name) for name in ("base_billed", "new_billed")),
        coalesce(F.sum(col("new_claims") * base_price), lit(0.0)).alias("priced"),
        expr("sum(if(base_claims = 0, new_claims, 0)) AS unpriced_claims"),
    )
    repriced_total = col("priced") + col("unpriced_claims") * base_price
    indexes = {
        "volume_index": col("new_claims") / col("base_claims"),
        "mix_index": repriced_total / col("new_claims") / base_price,
        "price_index": safe_divide(col("new_billed"), repriced_total),
    }
    payers_in_both_years = payer_totals.filter("base_claims > 0 AND new_claims > 0")
    return payers_in_both_years.withColumns(indexes).drop("priced", "unpriced_claims")
