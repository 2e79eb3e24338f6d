import datetime as dt
import time

from tallyforge.operators.claims import claims_latest_version
from tallyforge.sources.warehouse import Warehouse
from tallyforge.streaming import feeds

SCHEMA = ("Id string, PatientId string, ProviderId string, AppointmentId string, ServiceDate timestamp_ntz, "
          "Status string, Total double, Outstanding double, Diagnosis1 bigint, LoadedAt timestamp_ntz")


def _rows():
    # Made-up claim messages: re-sends, a correction, an old message arriving late, a hot key and nulls.
    t = dt.datetime(2024, 1, 1)
    d = dt.timedelta(days=1)
    return [
        [("c1", "p1", "v", None, t, "BILLED", 10.0, 10.0, None, t), ("c2", "p1", "v", None, t, "BILLED", 5.0, 5.0, 7, t + d)],
        [("c1", "p1", "v", None, t, "PAID", 10.0, 0.0, None, t + 3 * d), ("c3", None, "v", None, t, "CLOSED", 1.0, 0.0, None, t + 40 * d)],
        [("c1", "p1", "v", None, t, "BILLED", 10.0, 10.0, None, t + d), ("c2", "p1", "v", None, t, "BILLED", 5.0, 5.0, 7, t + d)],
        [("c4", "P1 ", "v", None, t, "PAID", 2.0, 0.0, None, t + 31 * d)],
    ]


def _feed(spark, root, chunks):
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/chunk={i:04d}")
        time.sleep(0.05)


def _two_phases(spark, scratch, run):
    chunks = _rows()
    wh = Warehouse(spark, f"{scratch}/wh")
    feed, cp = f"{scratch}/feed", f"{scratch}/cp"
    _feed(spark, feed, chunks[:2])
    run(feeds.read_feed(spark, f"{feed}/*/*.parquet", SCHEMA, 1), wh, cp)
    for i, rows in enumerate(chunks[2:], start=2):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{feed}/chunk={i:04d}")
        time.sleep(0.05)
    run(feeds.read_feed(spark, f"{feed}/*/*.parquet", SCHEMA, 1), wh, cp)
    # Running again with nothing new changes nothing.
    run(feeds.read_feed(spark, f"{feed}/*/*.parquet", SCHEMA, 1), wh, cp)
    return wh, spark.createDataFrame([r for c in chunks for r in c], SCHEMA)


def _rows_of(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_upsert_equals_latest_version_across_restart(spark, scratch):
    wh, everything = _two_phases(spark, scratch, lambda s, w, c: feeds.upsert_current_claims(s, w, c, compact_every=2))
    assert _rows_of(feeds.current_claims(wh)) == _rows_of(claims_latest_version(everything))


def test_late_quarantine_is_a_partition(spark, scratch):
    wh, everything = _two_phases(spark, scratch, feeds.quarantine_late_claims)
    on_time, late = wh.read("on_time_claims"), wh.read("late_claims")
    assert sorted(r["Id"] for r in late.collect()) == ["c3", "c4"]
    assert _rows_of(on_time.unionByName(late)) == _rows_of(everything)


def test_dedup_keeps_one_row_per_visit_across_restart(spark, scratch):
    wh, everything = _two_phases(spark, scratch, feeds.dedup_encounters)
    kept = [r["Id"] for r in wh.read("encounters_dedup").collect()]
    assert sorted(kept) == sorted({r["Id"] for r in everything.collect()})


def test_running_counts(spark, scratch):
    wh, _ = _two_phases(spark, scratch, feeds.count_claims_per_patient)
    got = {r["PatientId"]: (r["claim_rows"], r["distinct_claims"]) for r in feeds.claims_per_patient(wh).collect()}
    assert got == {"p1": (5, 2), "P1 ": (1, 1)}


def test_feature_upsert_counts_and_column_order(spark, scratch):
    # Made-up patients and activity rows, streamed in two parts with a restart.
    patients = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "Id string")
    facts = {
        "claims": ("PatientId", [["p1", "p1", None], ["p2", "ghost", "p1"]]),
        "encounters": ("Patient", [["p2"], ["p2", "P1"]]),
        "medications": ("Patient", [[], ["p1"]]),
        "procedures": ("Patient", [["p3"], []]),
        "immunizations": ("Patient", [[], []]),
    }
    wh = Warehouse(spark, f"{scratch}/wh")
    cp = f"{scratch}/cp"

    def write(part):
        for name, (col, chunks) in facts.items():
            rows = [(k,) for k in chunks[part]]
            spark.createDataFrame(rows, f"{col} string").coalesce(1).write.parquet(f"{scratch}/{name}/chunk={part}")
        time.sleep(0.05)

    def run():
        streams = {n: feeds.read_feed(spark, f"{scratch}/{n}/*/*.parquet", f"{c} string", 1) for n, (c, _) in facts.items()}
        feeds.upsert_patient_features(streams, patients, wh, cp, compact_every=1)

    write(0)
    run()
    write(1)
    patients = patients.union(spark.createDataFrame([("new",)], "Id string"))
    run()
    out = feeds.patient_features(wh)
    assert out.columns == ["ClaimCount", "ImmunizationCount", "EncounterCount", "MedicationCount", "ProcedureCount", "PatientId"]
    got = {r["PatientId"]: tuple(r)[:5] for r in out.collect()}
    assert got == {"p1": (3, 0, 0, 1, 0), "p2": (1, 0, 2, 0, 0), "p3": (0, 0, 0, 0, 1), "new": (0, 0, 0, 0, 0)}
