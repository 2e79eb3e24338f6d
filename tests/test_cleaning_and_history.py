"""Cleaned patient counts, the history of patient counts, and damaged CSV files."""

import datetime as dt

import duckdb

from tallyforge.operators import cleaning, history
from tallyforge.operators.features import COUNT_COLUMNS, patient_features_asof
from tallyforge.plans import cleaning_jobs as clj
from tallyforge.plans import history_jobs as hj
from tallyforge.plans.common import raw_tables
from tallyforge.sources.csv import ingest_damaged_csv
from tallyforge.sources.raw import RAW_SCHEMAS, RAW_TABLES


def _expected(folder, sql):
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con.execute(sql).fetchall()


def test_clean_features_equal_reference_sql_and_report_adds_up(spark, data_dir, wh):
    folder = f"{data_dir}/odd"
    got = clj.clean_patient_features(spark, folder, wh).collect()
    assert sorted(map(tuple, got)) == sorted(_expected(folder, clj.CLEAN_PATIENT_FEATURES_SQL))
    report = wh.read(clj.REPORT_TABLE).collect()
    counted = sum(r.delivered - r.copies_removed - r.rows_without_patient for r in report)
    assert len(report) == 5 and counted == sum(r[c] for r in got for c in COUNT_COLUMNS)


def test_keys_find_their_patient_and_repeats_change_nothing(spark):
    at = dt.datetime(2020, 1, 1)
    empty = lambda t: spark.createDataFrame([], RAW_SCHEMAS[t])
    tables = {t: empty(t) for t in RAW_TABLES}
    patients = ["p1", "P1", "p2"]  # the first two are alike without letter case
    tables["patients"] = spark.createDataFrame([(p,) for p in patients], "Id string")
    visit = lambda i, patient: (i, at, None, patient, "x", 1, "", 1.0, 1.0, None, None, None)
    tables["encounters"] = spark.createDataFrame([visit("v1", " P2 "), visit("v2", None), visit("v3", "p1")], RAW_SCHEMAS["encounters"])
    shot = lambda patient, v: (at, patient, v, 1, "", 1.0)
    shots = [shot("p1", None), shot(" p1", None), shot("P2", "v3"), shot(None, "v1"), shot(None, "v2"), shot(None, "v9"), shot(None, None)]

    def counts(rows):
        tables["immunizations"] = spark.createDataFrame(rows, RAW_SCHEMAS["immunizations"])
        keys = cleaning.clean_activity_keys(tables)
        out = cleaning.clean_patient_counts(keys, tables["patients"], tables["encounters"])
        return {r.PatientId: (r.ImmunizationCount, r.EncounterCount, r.repaired_rows) for r in out.collect()}

    assert counts(shots) == {"p1": (1, 1, 0), "P1": (0, 0, 0), "p2": (2, 1, 3)}
    assert counts(shots * 3) == counts(shots)
    assert counts([]) == {"p1": (0, 1, 0), "P1": (0, 0, 0), "p2": (0, 1, 1)}


def test_history_equals_reference_sql_and_single_versions(spark, data_dir, wh):
    folder = f"{data_dir}/odd"
    rows = hj.patient_feature_history(spark, folder, wh)
    assert sorted(map(str, map(tuple, rows.collect()))) == sorted(map(str, _expected(folder, hj.PATIENT_FEATURE_HISTORY_SQL)))
    for moment in (dt.datetime(2013, 1, 1), dt.datetime(2019, 6, 1)):
        then = patient_features_asof(raw_tables(spark, folder), moment).select("PatientId", *COUNT_COLUMNS)
        assert sorted(history.counts_at(rows, moment).collect()) == sorted(then.collect())


def test_damaged_lines_are_kept_aside_with_their_reason(spark, scratch, wh):
    # Made-up lines, most of them damaged on purpose.
    lines = [
        ('1,"a, ""b""",2020-01-31,1.5', None, None),
        ("2,,,", None, None),
        ("x,a,2020-01-31,1.5", "bad_value", "n"),
        ("3,a,2020-02-30,n/a", "bad_value", "day"),
        ('4,"a, b"', "missing_fields", None),
        ('5,"a, b",2020-01-31,1.5,', "extra_fields", None),
    ]
    with open(f"{scratch}/t.csv", "w") as out:
        out.write("\n".join(["n,text,day,size", *(line for line, _, _ in lines)]) + "\n")
    read = ingest_damaged_csv(spark, wh, f"file://{scratch}", "t", "n int, text string, day date, size double")
    assert read.count() == len(lines)
    good = sorted(map(tuple, wh.read("t").collect()))
    assert good == [(1, 'a, "b"', dt.date(2020, 1, 31), 1.5), (2, None, None, None)]
    rejected = {(r.line, r.reason, r.bad_column) for r in wh.read("t_rejected").collect()}
    assert rejected == set(lines[2:])
