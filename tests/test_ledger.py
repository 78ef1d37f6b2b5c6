"""Tests for the receivables ledger and journal, using hand-computed expected results."""

from datetime import date

from caremarts.billing.jobs import receivables_ledger
from tests.comparison import assert_rows
from tests.tables import claim, make_claim_update, write_tables


def test_ledger_records_payer_change_followed_by_payment(spark, tmp_path):
    payer_change = make_claim_update(8, 0.5, claim(1, 1, 120, payer="Birch"))
    payment = make_claim_update(7, 1.5, claim(1, 1, 120, 100, 90, "Paid", "Birch"))
    claims = [claim(1, 1, 100), claim(2, 1, 5)]
    data_dir = write_tables(
        tmp_path, claims=claims, claim_updates=[payment, payer_change, payer_change]
    )

    day_1, day_2 = date(2026, 1, 1), date(2026, 1, 2)
    expected_ledger = [
        ("Acorn", day_1, 105, 0, 100, 5, 0),
        ("Birch", day_1, 0, 120, 0, 120, 0),
    ]
    expected_ledger.append(("Birch", day_2, 120, 0, 120, 0, 90))
    assert_rows(receivables_ledger(spark, data_dir, data_dir), expected_ledger)

    expected_journal = [
        (1, 8, day_1, "booking", "Birch", 120, 0),
        (1, 8, day_1, "reversal", "Acorn", 100, 0),
        (1, 7, day_2, "booking", "Birch", 0, 90),
        (1, 7, day_2, "reversal", "Birch", 120, 0),
    ]
    assert_rows(spark.read.parquet(f"{data_dir}/receivables_journal"), expected_journal)
