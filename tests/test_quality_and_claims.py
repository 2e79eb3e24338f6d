import datetime as dt

import duckdb

from tallyforge.operators import claims as cl
from tallyforge.operators import quality as q
from tallyforge.plans import quality_jobs as qj
from tallyforge.plans.common import raw_tables
from tallyforge.sources.raw import RAW_TABLES


def _duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _same(df, con, sql):
    got = sorted(map(repr, (tuple(r) for r in df.collect())))
    exp = sorted(map(repr, con.execute(sql).fetchall()))
    return got == exp


def test_reports_match_reference_sql_on_odd_data(spark, data_dir):
    folder = f"{data_dir}/odd"
    con = _duck(folder)
    assert _same(qj.fact_counts_by_patient(spark, folder), con, qj.FACT_COUNTS_BY_PATIENT_SQL)
    assert _same(q.orphan_fact_rows(raw_tables(spark, folder)), con, qj.ORPHAN_FACT_ROWS_SQL)
    assert _same(qj.repeated_fact_rows(spark, folder), con, qj.REPEATED_FACT_ROWS_SQL)
    assert _same(qj.entity_key_violations(spark, folder), con, qj.ENTITY_KEY_VIOLATIONS_SQL)
    assert _same(qj.near_miss_patient_keys(spark, folder), con, qj.NEAR_MISS_PATIENT_KEYS_SQL)
    assert _same(qj.claims_latest_version(spark, folder), con, qj.CLAIMS_LATEST_VERSION_SQL)


def test_orphan_law(spark, data_dir):
    tables = raw_tables(spark, f"{data_dir}/odd")
    orphans = {r["fact_table"]: 0 for r in q.orphan_fact_rows(tables).collect()}
    for r in q.orphan_fact_rows(tables).collect():
        orphans[r["fact_table"]] += r["row_count"]
    ids = tables["patients"].select("Id")
    claims = tables["claims"]
    matched = claims.join(ids, claims["PatientId"] == ids["Id"], "left_semi").count()
    assert orphans["claims"] + matched == claims.count()


def test_heavy_hitters_and_distinct_within_bounds(spark, data_dir):
    tables = raw_tables(spark, f"{data_dir}/sf0.01")
    con = _duck(f"{data_dir}/sf0.01")
    exact = dict(con.execute("SELECT PatientId, COUNT(*) FROM claims WHERE PatientId IS NOT NULL GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = q.approx_claim_heavy_hitters(tables["claims"]).collect()
    assert len(got) == 10
    for r in got:
        assert abs(r["approx_count"] - exact[r["PatientId"]]) <= 0.001 * total
    distinct = {r["fact_table"]: r["approx_distinct_keys"] for r in q.approx_distinct_patients_per_fact(tables).collect()}
    true = con.execute("SELECT COUNT(DISTINCT PatientId) FROM claims").fetchall()[0][0]
    assert abs(distinct["claims"] - true) <= 0.02 * true


# Made-up claim messages for the tie rules.
def _claims(spark, rows):
    return spark.createDataFrame(rows, "Id string, PatientId string, ProviderId string, AppointmentId string, "
                                       "ServiceDate timestamp_ntz, Status string, Total double, Outstanding double, "
                                       "Diagnosis1 bigint, LoadedAt timestamp_ntz")


def test_latest_version_tie_rules(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("c1", "p", "v", None, t0, "BILLED", 10.0, 5.0, None, t0),
        ("c1", "p", "v", None, t0, "PAID", 10.0, 0.0, None, t1),
        ("c1", "p", "v", None, t0, "BILLED", 10.0, 0.0, None, t1),
        ("c2", "p", "v", None, t0, "PAID", 10.0, 1.0, None, t0),
        ("c2", "p", "v", None, t0, "PAID", 10.0, 1.0, None, t0),
    ]
    out = {r["Id"]: r for r in cl.claims_latest_version(_claims(spark, rows)).collect()}
    assert len(out) == 2
    assert out["c1"]["Status"] == "BILLED" and out["c1"]["LoadedAt"] == t1 and out["c1"]["Outstanding"] == 0.0


def test_late_boundary(spark):
    s = dt.datetime(2024, 1, 1)
    rows = [
        ("a", "p", "v", None, s, "PAID", 1.0, 0.0, None, s + dt.timedelta(days=30)),
        ("b", "p", "v", None, s, "PAID", 1.0, 0.0, None, s + dt.timedelta(days=30, seconds=1)),
        ("c", "p", "v", None, None, "PAID", 1.0, 0.0, None, s),
    ]
    on_time, late = cl.split_late(_claims(spark, rows))
    assert sorted(r["Id"] for r in on_time.collect()) == ["a", "c"]
    assert [r["Id"] for r in late.collect()] == ["b"]
