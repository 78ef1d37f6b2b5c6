"""Job entry points for the billing reports."""

from pyspark.sql import DataFrame, SparkSession

from caremarts.billing import audits, ledger, payers, receivables, spending
from caremarts.marts.readmissions import readmission_risk
from caremarts.raw import RawTables
from caremarts.sources.parquet import write_and_reload
from caremarts.sources.scratch import resolve_output_dir


def settle_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each claim at its payer's contracted rates and compute the payment shortfall."""
    raw = RawTables(spark, data_dir)
    return payers.settle_claims(raw["claims"], raw["payer_rates"])


def payer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payers by denial rate and collection rate."""
    raw = RawTables(spark, data_dir)
    return payers.compute_payer_performance(raw["claims"], raw["patients"])


def denial_overturns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payer's denial overturn rate to show which denials are worth appealing."""
    raw = RawTables(spark, data_dir)
    return payers.summarize_denial_overturns(raw["claims"], raw["claim_updates"])


def readmission_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed and paid amounts for 30-day readmissions by payer."""
    raw = RawTables(spark, data_dir)
    return payers.compute_readmission_costs(
        raw["claims"], readmission_risk(raw.stays())
    )


def top_diagnoses_by_payer(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank each payer's top diagnoses by total billed amount."""
    raw = RawTables(spark, data_dir)
    return payers.get_top_diagnoses_by_payer(raw["claims"], raw["diagnoses"], count)


def approx_billed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 billed amounts by payer and claim status."""
    return payers.estimate_billed_percentiles(RawTables(spark, data_dir)["claims"])


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims with subtotals by payer, status and diagnosis chapter."""
    raw = RawTables(spark, data_dir)
    return spending.build_cost_cube(raw["claims"], raw["diagnoses"])


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of payments by patient cost percentile, highest cost first."""
    return spending.compute_cost_concentration(RawTables(spark, data_dir)["claims"])


def post_discharge_spending(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Sum payments for each stay and its follow-up stays, for bundled payment analysis."""
    raw = RawTables(spark, data_dir)
    return spending.compute_post_discharge_spending(raw.stays(), raw["claims"], days)


def cost_per_day_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress billed amount on length of stay to estimate base and daily charges per diagnosis."""
    raw = RawTables(spark, data_dir)
    return spending.fit_cost_per_day(raw["claims"], raw.stays(), raw["diagnoses"])


def billing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List discharged stays that are still uncoded or unbilled."""
    raw = RawTables(spark, data_dir)
    return receivables.find_billing_backlog(
        raw.stays(), raw["diagnoses"], raw["claims"], raw.horizon()
    )


def pending_claims_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an aging report of each payer's pending claims by days since discharge."""
    raw = RawTables(spark, data_dir)
    return receivables.compute_pending_claims_aging(
        raw["claims"], raw.stays(), raw.horizon()
    )


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claims with the same encounter, payer and billed amount."""
    return audits.find_duplicate_claims(RawTables(spark, data_dir)["claims"])


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose billed amount is a high outlier for their diagnosis."""
    raw = RawTables(spark, data_dir)
    return audits.find_billing_outliers(raw["claims"], raw["diagnoses"])


def receivables_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a journal of claim changes and a daily ledger of receivable balances per payer."""
    raw = RawTables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    entries = ledger.receivables_journal(raw["claims"], raw["claim_updates"])
    journal = write_and_reload(entries, f"{output_root}/receivables_journal")
    return write_and_reload(
        ledger.build_daily_ledger(journal, raw["claims"]),
        f"{output_root}/receivables_ledger",
    )


def cost_change_drivers(
    spark: SparkSession, data_dir: str, base_year: int = 2024, new_year: int = 2025
) -> DataFrame:
    """Decompose each payer's billed change between two years into volume, case mix and price."""
    raw = RawTables(spark, data_dir)
    return spending.decompose_cost_change(
        raw["claims"], raw.stays(), raw["diagnoses"], base_year, new_year
    )
