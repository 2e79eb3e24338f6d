"""The raw patient-activity tables: names, declared schemas and readers.

One entity table (``patients``) and five activity tables. The schemas are
declared, never inferred, so that codes keep their leading zeros and a
column that happens to be empty in one delivery keeps its type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column types of the six raw tables, in file column order.
RAW_SCHEMAS: dict[str, str] = {
    "patients": (
        "Id string, BirthDate date, DeathDate date, Marital string, Race string, "
        "Ethnicity string, Gender string, Address string, City string, State string, "
        "Zip string, Healthcare_Expenses double, Healthcare_Coverage double"
    ),
    "encounters": (
        "Id string, Start timestamp_ntz, Stop timestamp_ntz, Patient string, "
        "EncounterClass string, Code bigint, Description string, Base_Encounter_Cost double, "
        "Total_Claim_Cost double, Payer_Coverage double, ReasonCode bigint, ReasonDescription string"
    ),
    "claims": (
        "Id string, PatientId string, ProviderId string, AppointmentId string, "
        "ServiceDate timestamp_ntz, Status string, Total double, Outstanding double, "
        "Diagnosis1 bigint, LoadedAt timestamp_ntz"
    ),
    "medications": (
        "Start timestamp_ntz, Stop timestamp_ntz, Patient string, Encounter string, Code bigint, "
        "Description string, Base_Cost double, Payer_Coverage double, Dispenses int, "
        "TotalCost double, ReasonCode bigint, ReasonDescription string"
    ),
    "procedures": (
        "Start timestamp_ntz, Stop timestamp_ntz, Patient string, Encounter string, Code bigint, "
        "Description string, Base_Cost double, ReasonCode bigint, ReasonDescription string"
    ),
    "immunizations": (
        "Date timestamp_ntz, Patient string, Encounter string, Code bigint, "
        "Description string, Base_Cost double"
    ),
}

RAW_TABLES: tuple[str, ...] = ("patients", "encounters", "claims", "medications", "procedures", "immunizations")
FACT_TABLES: tuple[str, ...] = ("claims", "immunizations", "encounters", "medications", "procedures")

# The column of each activity table that points at patients.Id.
PATIENT_KEY: dict[str, str] = {
    "claims": "PatientId",
    "immunizations": "Patient",
    "encounters": "Patient",
    "medications": "Patient",
    "procedures": "Patient",
}

# The column of the other activity tables that points at encounters.Id.
VISIT_KEY: dict[str, str] = {
    "claims": "AppointmentId",
    "immunizations": "Encounter",
    "medications": "Encounter",
    "procedures": "Encounter",
}

# When each activity row happened (and, for claims, when it arrived).
EVENT_TIME: dict[str, tuple[str, ...]] = {
    "claims": ("ServiceDate", "LoadedAt"),
    "immunizations": ("Date",),
    "encounters": ("Start",),
    "medications": ("Start",),
    "procedures": ("Start",),
}


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def read_parquet_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Read ``<folder>/<name>.parquet`` for each name."""
    base = folder.rstrip("/")
    return {n: spark.read.parquet(f"{base}/{n}.parquet") for n in names}
