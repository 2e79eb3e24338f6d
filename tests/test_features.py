import duckdb

from tallyforge.operators import features as feat
from tallyforge.plans.common import raw_tables
from tallyforge.sources.raw import RAW_TABLES


def _patients(spark, ids):
    rows = [(i, None, None, None, "white", "nonhispanic", "F", "00501", 1.0, 2.0) for i in ids]
    return spark.createDataFrame(rows, "Id string, BirthDate date, DeathDate date, Marital string, Race string, "
                                       "Ethnicity string, Gender string, Zip string, Healthcare_Expenses double, "
                                       "Healthcare_Coverage double")


def _keys(spark, col, values):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def test_counts_before_joining(spark):
    tables = {
        "patients": _patients(spark, ["p1", "p2", "p3"]),
        "claims": _keys(spark, "PatientId", ["p1", "p1", "p2", "ghost", None]),
        "immunizations": _keys(spark, "Patient", ["p2"]),
        "encounters": _keys(spark, "Patient", ["p1", "p1", "p1"]),
        "medications": _keys(spark, "Patient", []),
        "procedures": _keys(spark, "Patient", ["p1", "p2", "p2"]),
    }
    out = {r["PatientId"]: r for r in feat.patient_count_features(tables).collect()}
    assert len(out) == 3
    assert [out["p1"][c] for c in feat.COUNT_COLUMNS] == [2, 0, 3, 0, 1]
    assert [out["p2"][c] for c in feat.COUNT_COLUMNS] == [1, 1, 0, 0, 2]
    assert [out["p3"][c] for c in feat.COUNT_COLUMNS] == [0, 0, 0, 0, 0]
    assert out["p1"]["Zip"] == "00501"


def _duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_matches_reference_sql_on_odd_and_scaled_data(spark, data_dir):
    for folder in (f"{data_dir}/odd", f"{data_dir}/sf0.01"):
        got = sorted(tuple(r) for r in feat.patient_count_features(raw_tables(spark, folder)).collect())
        exp = sorted(tuple(r) for r in _duck(folder).execute(feat.PATIENT_COUNT_FEATURES_SQL).fetchall())
        assert got == exp


def test_count_law_and_plan(spark, data_dir):
    from pyspark.sql import functions as F

    tables = raw_tables(spark, f"{data_dir}/odd")
    df = feat.patient_count_features(tables)
    sums = df.agg(*[F.sum(c).alias(c) for c in feat.COUNT_COLUMNS]).first()
    ids = tables["patients"].select("Id")
    claims = tables["claims"]
    matched = claims.join(ids, claims["PatientId"] == ids["Id"], "left_semi").count()
    assert sums["ClaimCount"] == matched
    assert df.count() == tables["patients"].count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Activity tables are read for their key column only, with no Python in the plan.
    assert "ReadSchema: struct<PatientId:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_asof_law(spark, data_dir):
    import datetime as dt

    tables = raw_tables(spark, f"{data_dir}/odd")
    now = {r["PatientId"]: r for r in feat.patient_count_features(tables).collect()}
    before = {r["PatientId"]: r for r in feat.patient_features_asof(tables, dt.datetime(2024, 1, 1)).collect()}
    far = {r["PatientId"]: r for r in feat.patient_features_asof(tables, dt.datetime(2100, 1, 1)).collect()}
    assert set(before) == set(now)
    for k in now:
        for c in feat.COUNT_COLUMNS:
            assert before[k][c] <= now[k][c]
            assert far[k][c] == now[k][c]
