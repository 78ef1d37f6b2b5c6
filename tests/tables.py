"""Builders for small raw test tables. All patients, payers and records are synthetic."""

import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremarts.schemas import ADMISSION_TYPES, CLAIM_STATUSES, RAW_TABLES

BASE_TIMESTAMP = datetime(2026, 1, 1)


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path | str, **tables) -> str:
    """Append a Parquet file to each given raw table and create any other missing tables empty."""
    for name, schema in RAW_TABLES.items():
        path = Path(data_dir, f"{name}.parquet")
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = _to_arrow_table(tables.get(name, []), schema)
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def patient(
    patient_id, name=None, date_of_birth=date(1980, 1, 1), address=None, state="QA"
):
    """Build a patient row with ``name`` as both the first and last name."""
    return patient_id, name, name, date_of_birth, "F", address, "Town", state, 501, None


def stay(
    encounter_id,
    patient_id,
    admission,
    discharge,
    admission_type="Emergency",
    provider="PROV001",
):
    """Build a raw encounter row."""
    disposition = "Home" if discharge else None
    return (
        encounter_id,
        patient_id,
        admission,
        discharge,
        admission_type,
        disposition,
        provider,
    )


def claim(
    claim_id,
    encounter_id,
    billed,
    allowed=None,
    paid=None,
    status="Pending",
    payer="Acorn",
):
    """Build a claim row for patient 1."""
    amounts = (
        None if value is None else Decimal(str(value))
        for value in (billed, allowed, paid)
    )
    return claim_id, encounter_id, 1, *amounts, status, payer


def make_diagnosis(diagnosis_id, encounter_id, code, is_primary="true"):
    """Build a diagnosis row."""
    return diagnosis_id, encounter_id, code, f"Condition, {code}", is_primary


def make_claim_update(update_id, day_offset, row):
    """Build a claim update timestamped ``day_offset`` days after ``BASE_TIMESTAMP``."""
    return update_id, BASE_TIMESTAMP + timedelta(days=day_offset), *row


def stay_update(update_id, day_offset, row, is_cancelled=False):
    """Build an encounter update timestamped ``day_offset`` days after ``BASE_TIMESTAMP``."""
    return update_id, BASE_TIMESTAMP + timedelta(days=day_offset), is_cancelled, *row


# Synthetic, deliberately malformed strings.
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    'a "quoted", word',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds\n",
    "#hash",
    "tab\t",
    "null",
    "Ünï 漢 😀",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "  ",
    "unknown",
    "2025-2-3",
    "3/4/2025",
    "2025-02-30",
    "13/01/2025",
    "06/07/2025",
    " 2025-06-01 ",
    "2025-06-01\n",
    "2025-06-02 08:15:00",
    "2025-06-03T",
    "2025",
    "2025-8",
    "2025-08 x",
    "+2025-06-01",
    "12025-06-01",
]
_EDGE_CASE_LINES = [
    None,
    "",
    "encounter_id,patient_id",
    "1,2,a,b,c,d,e",
    "1,2,a,b,c,d,e",
    '"007","8","","x,y","say ""hi""",\\, ',
    '3,4,,,,,""""',
    "5,6,a,b,c,d",
    "5,6,a,b,c,d,e,f",
    "5;6;a;b;c;d;e",
    '5,6,a"b,c,d,e,f',
    '5,6,"a"b,c,d,e,f',
    '5,6,a,b,c,d,"open',
    '"5,6,a,b,c,d,e',
    " 5,6,a,b,c,d,e",
    "-5,6,a,b,c,d,e",
    "٥,6,a,b,c,d,e",
    "5,,a,b,c,d,e",
    "5,6,a,b,c,d,e\n",
    "9" * 18 + ",6,a,b,c,d,😀",
    "9" * 19 + ",6,a,b,c,d,e",
    '7,8,a,b,c,"' + 'long "", ' * 20_000 + '",e',
]


class _EdgeCaseGenerator:
    """Generates low-cardinality rows so that ties, duplicates, nulls and hot keys are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.patient_ids = [1, -7, 2**62, *range(10, 60)]
        self.stay_ids = [5, 0, -3, 2**62, *range(100, 340)]
        self.provider_ids = [f"PROV{number:03d}" for number in range(1, 9)]
        self.payers = ["Acorn", "Birch", "Cedar, Ltd.", "ACORN", "Acorn ", "", None]
        self.codes = [
            "C52.3",
            "A10",
            "a10",
            "A10 ",
            "B2.1",
            "D4",
            "😀1",
            "ｚ9",
            "",
            None,
        ]

    def hot(self, values):
        """Return the first value a third of the time, otherwise sample uniformly."""
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def mostly(self, default, edge_cases):
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.15 else default
        )

    def amount(self):
        cents = self.mostly(
            self.random.randint(1, 9) * 1005, [None, 0, -250, 10**12 - 1, 777_777]
        )
        return None if cents is None else Decimal(cents).scaleb(-2)

    def moment(self):
        days = self.random.choice([0, 1, 6, 7, 16, 30])
        micros = self.random.randint(0, 1)
        return BASE_TIMESTAMP + timedelta(days=days, microseconds=-micros)

    def patient(self, patient_id):
        choice = self.random.choice
        birth_dates = [
            date(1900, 1, 1),
            date(1979, 12, 31),
            date(1980, 1, 1),
            date(2090, 5, 5),
            None,
        ]
        return (
            patient_id,
            self.mostly(
                choice(["Ana", "ANA ", "Anna", "Éva", "éva", "Bo", "漢😀"]),
                _EDGE_CASE_STRINGS,
            ),
            self.mostly(
                choice(["Lund", "lund", "Lundt", "Ruiz", "Ruíz"]), _EDGE_CASE_STRINGS
            ),
            self.hot(birth_dates),
            choice(["F", "M", "f", None]),
            choice(_EDGE_CASE_STRINGS),
            _EDGE_CASE_STRINGS[patient_id % len(_EDGE_CASE_STRINGS)],
            choice(["QA", "QB", "qa", None]),
            self.hot([501, 0, 9999, 10000, 123456789, -12, None]),
            choice(self.payers),
        )

    def provider(self, provider_id):
        choice = self.random.choice
        name = choice(_EDGE_CASE_STRINGS)
        specialty = choice(["Heart", "Lung", None])
        return (
            provider_id,
            "Kim",
            name,
            specialty,
            choice(["East", "West", None]),
            "0012",
        )

    def stay(self, encounter_id):
        day_offset = self.mostly(self.random.randint(0, 120), [-365, -364])
        admission = date(2025, 5, 1) + timedelta(day_offset)
        discharge = admission + timedelta(
            self.mostly(self.random.randint(0, 6), [-2, 30, 95])
        )
        return (
            encounter_id,
            self.hot([*self.patient_ids[:40], 999]),
            self.mostly(
                self.mostly(f"{admission}", [f"{admission:%m/%d/%Y}"]), _EDGE_CASE_DATES
            ),
            self.mostly(f"{discharge}", _EDGE_CASE_DATES),
            self.mostly(self.hot(ADMISSION_TYPES), [None, "", "URGENT", "Urgent "]),
            self.mostly(self.hot(["Home", "Rehab", "Expired"]), _EDGE_CASE_STRINGS),
            self.mostly(self.hot(self.provider_ids[:-1]), [None, "", "PROV999"]),
        )

    def stay_update(self, update_id):
        changed_at = self.moment()
        is_cancelled = self.mostly(False, [True])
        return (
            update_id,
            changed_at,
            is_cancelled,
            *self.stay(self.hot(range(300, 380))),
        )

    def sheet(self, sheet_id):
        encounter_id = self.hot(range(330, 350))
        return (
            sheet_id,
            encounter_id,
            self.mostly([self.entry(), None, self.entry()], [None, []]),
        )

    def entry(self):
        code = self.mostly(
            self.hot(self.codes), ["Q59.7", *(f"R{n}" for n in range(30))]
        )
        return {
            "icd10_code": code,
            "description": self.mostly(f"About {code}", _EDGE_CASE_STRINGS),
        }

    def claim(self, claim_id):
        return (
            claim_id,
            self.hot([*self.stay_ids, 998]),
            self.hot([*self.patient_ids, 999]),
            self.amount(),
            self.amount(),
            self.amount(),
            self.mostly(self.random.choice(CLAIM_STATUSES), [None, "PAID", "Denied "]),
            self.hot(self.payers),
        )

    def resent(self, rows):
        """Add duplicates and randomize the order. The first row is about a third of the result."""
        with_duplicates = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all raw tables, satisfying key constraints but violating all other quality rules."""
    generator = _EdgeCaseGenerator(seed)
    choice = generator.random.choice
    claim_ids = list(range(-1, 300))
    primary_flags = ["true", "true", "true", "false", "false", "TRUE", " true", None]
    return {
        "patients": [
            generator.patient(patient_id) for patient_id in generator.patient_ids
        ],
        "providers": [
            generator.provider(provider_id) for provider_id in generator.provider_ids
        ],
        "encounters": generator.resent(
            [generator.stay(stay_id) for stay_id in generator.stay_ids]
        ),
        "diagnoses": [
            (
                key,
                generator.hot([*generator.stay_ids, 997]),
                *generator.entry().values(),
                choice(primary_flags),
            )
            for key in generator.random.sample(range(-5, 5000), 900)
        ],
        "claims": [generator.claim(claim_id) for claim_id in claim_ids],
        "encounter_updates": generator.resent(
            [generator.stay_update(key) for key in range(150)]
        ),
        "claim_updates": generator.resent(
            [
                (
                    key,
                    generator.moment(),
                    *generator.claim(generator.hot(range(250, 340))),
                )
                for key in range(250)
            ]
        ),
        "coding_sheets": [generator.sheet(key) for key in range(60)],
        "encounter_lines": [
            (key, f"{key % 2}.csv", line) for key, line in enumerate(_EDGE_CASE_LINES)
        ],
        "payer_rates": [
            ("Acorn", Decimal("0.5000"), Decimal("0.8333"), Decimal("0.5000")),
            ("Birch", Decimal("9.9999"), None, Decimal("9.9999")),
            ("", None, Decimal("1.0000"), Decimal("0.0000")),
        ],
    }
