"""Per-entity count features.

An entity table (one row per key) gets one zero-filled count per activity
table: how many activity rows point at it. Counts are taken per key
*before* joining, so no activity row multiplies another.

Plan shape: all activity tables are projected to ``(key, source)`` and
unioned, then counted by key with one ``count_if`` per source. That is a
single hash aggregate (partial counts map-side, so a key that holds a third
of all rows is reduced to one row per partition before the shuffle) and a
single left join to the entity table, instead of one aggregate and one join
per activity table. Spark chooses broadcast or sort-merge for the join at
run time; the aggregate grows with the number of entities, so nothing is
broadcast by force.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.sources.raw import EVENT_TIME, PATIENT_KEY


@dataclass(frozen=True)
class Fact:
    """An activity table, the column that points at the entity, and the
    name of the count it contributes."""

    df: DataFrame
    key: str
    count_column: str
    name: str = ""
    condition: Column | None = field(default=None, compare=False)


def resolve_column(df: DataFrame, name: str) -> str:
    """The actual column name matching ``name`` case-insensitively."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"column {name} not found; columns are {df.columns}")


def keyed_union(facts: list[Fact], key_alias: str = "_key", source_alias: str = "_src") -> DataFrame:
    """All activity rows with a non-null key, as ``(key, source index)``."""
    parts = []
    for i, fact in enumerate(facts):
        key = F.col(resolve_column(fact.df, fact.key))
        part = fact.df
        if fact.condition is not None:
            part = part.where(fact.condition)
        parts.append(part.where(key.isNotNull()).select(key.alias(key_alias), F.lit(i).alias(source_alias)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def counts_by_key(facts: list[Fact], key_alias: str = "_key") -> DataFrame:
    """One row per key found in any activity table, one count per table."""
    union = keyed_union(facts, key_alias)
    return union.groupBy(key_alias).agg(
        *[F.count_if(F.col("_src") == i).alias(f.count_column) for i, f in enumerate(facts)]
    )


def entity_count_features(
    entity: DataFrame,
    entity_key: str,
    facts: list[Fact],
    attributes: list[str] | None = None,
    output_key: str | None = None,
) -> DataFrame:
    """Entity attributes plus one zero-filled count per activity table.

    Keeps every entity row; activity rows with a null key or a key that
    matches no entity count for nobody. Keys match only when equal as stored.
    """
    key_col = resolve_column(entity, entity_key)
    out_key = output_key or key_col
    attrs = [resolve_column(entity, a) for a in (attributes or [])]
    left = entity.select(F.col(key_col).alias(out_key), *[F.col(a) for a in attrs])
    counts = counts_by_key(facts, "_key")
    joined = left.join(counts, left[out_key] == counts["_key"], "left")
    return joined.select(
        left[out_key],
        *[left[a] for a in attrs],
        *[F.coalesce(counts[f.count_column], F.lit(0).cast("bigint")).alias(f.count_column) for f in facts],
    )


# ---------------------------------------------------------------- patients

PATIENT_ATTRIBUTES = [
    "BirthDate", "DeathDate", "Marital", "Race", "Ethnicity", "Gender", "Zip",
    "Healthcare_Expenses", "Healthcare_Coverage",
]

# Output column of each activity table's count, in the prepared table's order.
PATIENT_COUNTS: dict[str, str] = {
    "claims": "ClaimCount",
    "immunizations": "ImmunizationCount",
    "encounters": "EncounterCount",
    "medications": "MedicationCount",
    "procedures": "ProcedureCount",
}
COUNT_COLUMNS = list(PATIENT_COUNTS.values())


def time_without_zone(moment) -> Column:
    """A moment as written, whatever the time zones of Python and the session."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def patient_facts(tables: dict[str, DataFrame], before=None) -> list[Fact]:
    """The five activity tables as count specifications. With ``before`` (a
    timestamp), only rows whose event times are all earlier count."""
    facts = []
    for name, count in PATIENT_COUNTS.items():
        df = tables[name]
        cond = None
        if before is not None:
            for c in EVENT_TIME[name]:
                term = F.col(c) < time_without_zone(before)
                cond = term if cond is None else (cond & term)
        facts.append(Fact(df, PATIENT_KEY[name], count, name, cond))
    return facts


def patient_count_features(tables: dict[str, DataFrame]) -> DataFrame:
    """The prepared patient table: ``PatientId``, nine patient attributes and
    the five activity counts."""
    return entity_count_features(
        tables["patients"], "Id", patient_facts(tables), PATIENT_ATTRIBUTES, output_key="PatientId"
    )


def patient_features_asof(tables: dict[str, DataFrame], cutoff) -> DataFrame:
    """The prepared patient table as known at ``cutoff``: only activity that
    happened (and, for claims, arrived) strictly before it counts. Every
    patient is kept. Adds ``as_of``."""
    feats = entity_count_features(
        tables["patients"], "Id", patient_facts(tables, before=cutoff), PATIENT_ATTRIBUTES, output_key="PatientId"
    )
    return feats.withColumn("as_of", time_without_zone(cutoff))


def patient_counts_sql(before: str | None = None) -> str:
    """The prepared patient table as a SQL statement over views named after the
    raw tables. With ``before`` (a timestamp as text), only earlier activity
    counts and ``as_of`` is added."""
    rows, sums = [], []
    for table, count in PATIENT_COUNTS.items():
        limits = [f"{c} < TIMESTAMP '{before}'" for c in EVENT_TIME[table]] if before else []
        where = " AND ".join([f"{PATIENT_KEY[table]} IS NOT NULL", *limits])
        rows.append(f"SELECT {PATIENT_KEY[table]} AS patient, '{table}' AS activity FROM {table} WHERE {where}")
        sums.append(f"COUNT(*) FILTER (WHERE activity = '{table}') AS {count}")
    columns = ["Id AS PatientId", *PATIENT_ATTRIBUTES, *(f"COALESCE({c}, 0) AS {c}" for c in COUNT_COLUMNS)]
    if before:
        columns.append(f"TIMESTAMP '{before}' AS as_of")
    return (
        f"WITH activities AS ({' UNION ALL '.join(rows)}), "
        f"totals AS (SELECT patient, {', '.join(sums)} FROM activities GROUP BY patient) "
        f"SELECT {', '.join(columns)} FROM patients LEFT JOIN totals ON patient = Id"
    )


PATIENT_COUNT_FEATURES_SQL = patient_counts_sql()


# ---------------------------------------------------------------- encounters

ENCOUNTER_COUNTS = [
    ("claims", "AppointmentId", "ClaimCount"),
    ("medications", "Encounter", "MedicationCount"),
    ("procedures", "Encounter", "ProcedureCount"),
    ("immunizations", "Encounter", "ImmunizationCount"),
]


def encounter_count_features(tables: dict[str, DataFrame]) -> DataFrame:
    """Count features for visits: one row per distinct encounter Id (repeated
    rows are exact copies and collapse), with its patient, start and class,
    and how many claims, medications, procedures and immunizations point at
    it."""
    visits = tables["encounters"].select("Id", "Patient", "Start", "EncounterClass").dropDuplicates(["Id"])
    facts = [Fact(tables[t], k, c, t) for t, k, c in ENCOUNTER_COUNTS]
    return entity_count_features(visits, "Id", facts, ["Patient", "Start", "EncounterClass"])
