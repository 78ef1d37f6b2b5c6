"""Patient master table: one golden record per person, merged from all their registrations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from caremarts.functions.text import code_to_string, is_blank
from caremarts.operators.joins import lookup


def with_person_id(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``person_id`` from the crosswalk, or null if the ``patient_id`` has no match."""
    return lookup(records, crosswalk, ["patient_id"])


def patient_master(
    patients: DataFrame, stays: DataFrame, claims: DataFrame
) -> DataFrame:
    """Build one golden record per ``person_id``, a required column in all three inputs.

    Each attribute comes from the latest registration where it is populated. Address fields are
    selected as a unit, so a street is never paired with another registration's city.
    """

    def latest_non_blank(name: str) -> Column:
        return max_by(name, when(~is_blank(name), col("patient_id"))).alias(name)

    address = struct(
        "address", "city", "state", code_to_string(col("zip_code")).alias("zip_code")
    )
    persons = patients.groupBy("person_id").agg(
        count("*").alias("record_count"),
        latest_non_blank("first_name"),
        latest_non_blank("last_name"),
        F.max("date_of_birth").alias("date_of_birth"),
        latest_non_blank("gender"),
        max_by(address, struct(~is_blank("address"), "patient_id")).alias("home"),
        latest_non_blank("insurance_provider"),
    )
    master = persons.select(
        *("home.*" if name == "home" else name for name in persons.columns)
    )
    for name, records in (("stay_count", stays), ("claim_count", claims)):
        counts = records.groupBy("person_id").agg(count("*").alias(name))
        master = master.join(counts, "person_id", "left").fillna(0, [name])
    return master
