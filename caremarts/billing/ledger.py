"""Accounts receivable: a journal of claim changes and a daily ledger per payer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from caremarts.functions.money import coalesce_zero, sum_or_zero
from caremarts.incremental.history import CLAIM_VERSION_ORDERING
from caremarts.incremental.merges import VERSION_COLUMNS, with_initial_version
from caremarts.operators.joins import lookup


def _with_ledger_amounts(versions: DataFrame) -> DataFrame:
    """Return each claim version's payer, receivable (billed amount if pending) and paid amount."""
    receivable = when(col("claim_status") == "Pending", col("billed_amount"))
    amounts = coalesce_zero(receivable).alias("receivable"), coalesce_zero(
        "paid_amount"
    ).alias("paid")
    ledger_value = struct("insurance_provider", *amounts)
    return versions.select("claim_id", *VERSION_COLUMNS, ledger_value.alias("value"))


def receivables_journal(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Build a journal with a booking for each update and a reversal of the prior version, if any.

    Both entries use the update's date, but each is attributed to the payer on its own version.
    """
    versions = _with_ledger_amounts(with_initial_version(claims)).union(
        _with_ledger_amounts(updates).distinct()
    )
    entries_expr = (
        "stack(2, 'booking', value, 'reversal', replaced) AS (entry_type, entry)"
    )
    return (
        CLAIM_VERSION_ORDERING.with_previous(versions, replaced="value")
        .filter("update_id IS NOT NULL")
        .selectExpr(
            "claim_id", "update_id", "date(changed_at) AS ledger_date", entries_expr
        )
        .filter("entry IS NOT NULL")
        .select("claim_id", "update_id", "ledger_date", "entry_type", "entry.*")
    )


def build_daily_ledger(journal: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute each payer's opening and closing receivables for every day with a journal entry."""

    def sum_entries(entry_type: str, amount_col: str):
        return sum_or_zero(when(col("entry_type") == entry_type, col(amount_col)))

    daily_totals = journal.groupBy("insurance_provider", "ledger_date").agg(
        sum_entries("booking", "receivable").alias("added"),
        sum_entries("reversal", "receivable").alias("released"),
        coalesce_zero(
            sum_entries("booking", "paid") - sum_entries("reversal", "paid")
        ).alias("paid_change"),
    )
    pending_by_payer = claims.filter("claim_status = 'Pending'").groupBy(
        "insurance_provider"
    )
    initial_balances = pending_by_payer.agg(
        F.sum("billed_amount").alias("brought_forward")
    )
    # The window input is already aggregated to one row per payer and day.
    net_change = col("added") - col("released")
    cumulative_change = F.sum(net_change).over(
        Window.partitionBy("insurance_provider").orderBy("ledger_date")
    )
    daily_balances = lookup(
        daily_totals, initial_balances, ["insurance_provider"]
    ).withColumn(
        "closing", coalesce_zero(coalesce_zero("brought_forward") + cumulative_change)
    )
    opening_balance = coalesce_zero(col("closing") - net_change).alias("opening")
    return daily_balances.select(
        "insurance_provider",
        "ledger_date",
        opening_balance,
        "added",
        "released",
        "closing",
        "paid_change",
    )
