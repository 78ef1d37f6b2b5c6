"""Tests for patient identity resolution jobs, using hand-computed expected results."""

from caremarts.marts.jobs import readmitted_stays
from caremarts.networks import jobs
from tests.comparison import assert_rows
from tests.tables import claim, patient, stay, write_tables


def test_detects_hidden_readmissions_despite_open_overlapping_and_same_id_stays(
    spark, tmp_path
):
    # Patients n and n + 10 are the same person, discharged on 10 March and readmitted on 20 March.
    intervening_stays = {
        1: stay(12, 1, "2024-03-12", None),
        2: stay(22, 2, "2024-03-12", "2024-04-30"),
        3: stay(32, 13, "2024-01-05", "2024-01-06"),
        4: stay(42, 14, "2024-03-12", "2024-03-13"),
        5: stay(52, 5, "2024-03-12", "2024-03-20"),
    }
    encounters = list(intervening_stays.values())
    for person_id in intervening_stays:
        encounters.append(
            stay(10 * person_id + 1, person_id, "2024-01-01", "2024-03-10")
        )
        encounters.append(stay(10 * person_id + 3, person_id + 10, "2024-03-20", None))
    patients = [
        patient(key + offset, f"name {key}")
        for key in intervening_stays
        for offset in (0, 10)
    ]
    data_dir = write_tables(tmp_path, encounters=encounters, patients=patients)

    readmissions_df = jobs.hidden_readmissions(spark, data_dir)
    expected = [(13, 11, 10), (23, 21, 10), (33, 31, 10), (42, 41, 2), (53, 52, 0)]
    assert_rows(
        readmissions_df[
            "encounter_id", "prev_encounter_id", "days_since_prev_discharge"
        ],
        expected,
    )
    assert readmitted_stays(spark, data_dir).filter("encounter_id = 43").count() == 1


def test_same_day_stays_are_ordered_by_encounter_id(spark, tmp_path):
    stay_dates = {1: "2024-03-01", 2: "2024-03-09", 3: "2024-03-09"}
    encounters = [stay(key, key, day, day) for key, day in stay_dates.items()]
    patients = [patient(key, "Ana") for key in stay_dates]
    data_dir = write_tables(tmp_path, encounters=encounters, patients=patients)
    readmissions_df = jobs.hidden_readmissions(spark, data_dir)
    assert_rows(readmissions_df["encounter_id", "prev_encounter_id"], [(2, 1), (3, 2)])


def test_patient_master_writes_crosswalk_and_records_with_person_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        patients=[
            patient(1, "Ana", address="1 Elm St"),
            patient(2, " ana"),
            patient(3, "Bo"),
        ],
        encounters=[*[stay(7, 2, None, None)] * 2, stay(8, 99, None, None)],
        claims=[claim(5, 7, 10)],
    )
    master_df = jobs.build_patient_master(spark, data_dir, data_dir)
    expected = [(1, " ana", "1 Elm St", 1, 1), (3, "Bo", None, 0, 0)]
    assert_rows(
        master_df["person_id", "first_name", "address", "stay_count", "claim_count"],
        expected,
    )

    for name, key_col, expected_rows in [
        ("crosswalk", "patient_id", [(1, 1), (2, 1), (3, 3)]),
        ("stays", "encounter_id", [(7, 1), (8, None)]),
        ("claims", "claim_id", [(5, 1)]),
    ]:
        assert_rows(
            spark.read.parquet(f"{data_dir}/person_{name}")[key_col, "person_id"],
            expected_rows,
        )
