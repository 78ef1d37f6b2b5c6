"""Explicit schemas and allowed values for the hospital tables. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

AMOUNT = DecimalType(12, 2)
DERIVED_AMOUNT = DecimalType(16, 2)
TOTAL = DecimalType(22, 2)
RATE = DecimalType(5, 4)

# Valid admission types and claim statuses in the source feeds.
ADMISSION_TYPES = ["Emergency", "Elective", "Urgent", "Newborn"]
PAID_STATUSES = ["Paid", "Partially Paid"]
DECIDED_STATUSES = [*PAID_STATUSES, "Denied"]
CLAIM_STATUSES = [*DECIDED_STATUSES, "Pending"]


def table_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new, nullable columns."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


PATIENTS = table_schema(
    patient_id=BIGINT,
    first_name=STRING,
    last_name=STRING,
    date_of_birth=DATE,
    gender=STRING,
    address=STRING,
    city=STRING,
    state=STRING,
    zip_code=BIGINT,
    insurance_provider=STRING,
)
PROVIDERS = table_schema(
    provider_id=STRING,
    first_name=STRING,
    last_name=STRING,
    specialty=STRING,
    department=STRING,
    npi_number=STRING,
)
ENCOUNTERS = table_schema(
    encounter_id=BIGINT,
    patient_id=BIGINT,
    admission_date=STRING,
    discharge_date=STRING,
    admission_type=STRING,
    discharge_disposition=STRING,
    attending_provider_id=STRING,
)
DIAGNOSES = table_schema(
    diagnosis_id=BIGINT,
    encounter_id=BIGINT,
    icd10_code=STRING,
    description=STRING,
    is_primary=STRING,
)
CLAIMS = table_schema(
    claim_id=BIGINT,
    encounter_id=BIGINT,
    patient_id=BIGINT,
    billed_amount=AMOUNT,
    allowed_amount=AMOUNT,
    paid_amount=AMOUNT,
    claim_status=STRING,
    insurance_provider=STRING,
)
ENCOUNTER_UPDATES = table_schema(
    *table_schema(update_id=BIGINT, changed_at=TIMESTAMP, is_cancelled=BOOLEAN),
    *ENCOUNTERS
)
CLAIM_UPDATES = table_schema(
    *table_schema(update_id=BIGINT, changed_at=TIMESTAMP), *CLAIMS
)
CODING_SHEETS = table_schema(
    sheet_id=BIGINT,
    encounter_id=BIGINT,
    codes=ArrayType(table_schema(icd10_code=STRING, description=STRING)),
)
ENCOUNTER_LINES = table_schema(line_id=BIGINT, file_name=STRING, line_text=STRING)
PAYER_RATES = table_schema(
    insurance_provider=STRING, allowed_rate=RATE, paid_rate=RATE, partial_rate=RATE
)

STAGED_PATIENTS = table_schema(
    *(
        StructField("zip_code", STRING) if field.name == "zip_code" else field
        for field in PATIENTS
    )
)
STAGED_ENCOUNTERS = table_schema(
    *(field for field in ENCOUNTERS if field.name != "admission_date"),
    admission_date=DATE
)
READMISSION_RISK = table_schema(
    encounter_id=BIGINT,
    patient_id=BIGINT,
    admission_date=DATE,
    discharge_date=DATE,
    prev_discharge_date=DATE,
    days_since_prev_discharge=INT,
    is_30_day_readmission=BOOLEAN,
)

SNAPSHOT_TABLES = {
    "patients": PATIENTS,
    "providers": PROVIDERS,
    "encounters": ENCOUNTERS,
    "diagnoses": DIAGNOSES,
    "claims": CLAIMS,
}
RAW_TABLES = {
    **SNAPSHOT_TABLES,
    "encounter_updates": ENCOUNTER_UPDATES,
    "claim_updates": CLAIM_UPDATES,
    "coding_sheets": CODING_SHEETS,
    "encounter_lines": ENCOUNTER_LINES,
    "payer_rates": PAYER_RATES,
}
# ZIP codes in CSV still have their leading zeros, so read them as strings to preserve the zeros.
CSV_TABLES = {**SNAPSHOT_TABLES, "patients": STAGED_PATIENTS}
STAGED_TABLES = {
    **SNAPSHOT_TABLES,
    "patients": STAGED_PATIENTS,
    "encounters": STAGED_ENCOUNTERS,
}
