import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.operators import feature_tables as ft
from tallyforge.operators.registry import Registry, best_runs, latest_versions
from tallyforge.plans.csv_jobs import ingest_undeclared_tables
from tallyforge.sources.csv import infer_csv_types, ingest_csv_tables, read_csv, write_csv
from tallyforge.sources.warehouse import Warehouse


def _broken(spark):
    """Rows whose computation fails part way."""
    return spark.range(1000).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("bigint").alias("id"))


def test_tables_are_replaced_whole_and_appended_rows_are_visible(spark, wh):
    wh.overwrite("t", spark.range(5))
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite("t", _broken(spark))
    assert wh.read("t").count() == 5
    wh.overwrite("t", wh.read("t").where("id < 2"))
    wh.append("t", spark.range(3))
    assert wh.read("t").count() == 5 and spark.table(wh.full_name("t")).count() == 5
    for _ in range(2):
        wh.drop("t")
        assert not wh.exists("t") and not spark.catalog.tableExists(wh.full_name("t"))
    with pytest.raises(LookupError):
        wh.read("t")
    with pytest.raises(ValueError):
        wh.read("bad name; drop")
    assert [r.tableName for r in spark.sql(f"SHOW TABLES IN {wh.database}").collect()] == []


def test_partitions_are_replaced_once_and_at_the_same_time(spark, wh):
    rows = lambda i, n: spark.createDataFrame([(f"r{i}", v) for v in range(n)], "run string, v int")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: wh.replace_partitions("p", rows(i, 3), ["run"]), range(4)))
    wh.replace_partitions("p", rows(2, 5), ["run"])
    assert {r["run"]: r["count"] for r in wh.read("p").groupBy("run").count().collect()} == {"r0": 3, "r1": 3, "r2": 5, "r3": 3}


def test_sql_finds_the_tables_of_a_shared_database_only(spark, scratch):
    shared = Warehouse(spark, f"{scratch}/shared", database="default")
    shared.overwrite("named_rows", spark.range(5))
    shared.append("named_rows", spark.range(1))
    assert spark.sql("select count(*) from named_rows").first()[0] == 6
    shared.overwrite("named_rows", spark.createDataFrame([("a", 1)], "k string, v int"))
    Warehouse(spark, f"{scratch}/other").overwrite("named_rows", spark.range(2))
    assert spark.table("named_rows").collect() == [("a", 1)]
    shared.drop("named_rows")
    assert not spark.catalog.tableExists("named_rows")


def test_undeclared_csv_types(spark, wh, scratch):
    # Made-up rows with a line break, a comma, quotes and blanks inside text.
    rows = [(1, 'two\nlines, "quoted" ', None), (2, " x", 2.5), (2, None, 2.5)]
    write_csv(spark.createDataFrame(rows, "n int, said string, x double"), f"{scratch}/notes.csv")
    found = {r.column_name: r for r in ingest_undeclared_tables(spark, scratch, ["notes"], wh).collect()}
    assert sorted(map(tuple, wh.read("notes").collect()), key=str) == sorted(rows, key=str)
    assert [found[c].column_type for c in ("n", "said", "x")] == ["int", "string", "double"]
    assert [(r.position, r.row_count, r.filled_rows, r.distinct_values) for r in (found["n"], found["x"])] == [(0, 3, 3, 2), (2, 3, 2, 1)]
    with pytest.raises(RuntimeError):
        ingest_undeclared_tables(spark, f"{scratch}/missing", ["notes"], wh)
    assert wh.read("notes").count() == 3


def test_feature_table_refusals_keep_old_rows(spark, wh):
    schema = StructType.fromDDL("ClaimCount bigint, PatientId string")
    ft.create_feature_table(wh, "feats", ["PatientId"], schema, "patient features")
    ft.create_feature_table(wh, "feats", ["PatientId"], schema, "patient features")
    with pytest.raises(ft.FeatureTableError):
        ft.create_feature_table(wh, "feats", ["PatientId"], schema, "other")
    ft.write_feature_table(wh, "feats", spark.createDataFrame([(1, "p1"), (2, "p2")], schema))
    for bad in ([(1, "p1"), (2, "p1")], [(1, None)]):
        with pytest.raises(ft.FeatureTableError):
            ft.write_feature_table(wh, "feats", spark.createDataFrame(bad, schema))
    with pytest.raises(ft.FeatureTableError):
        ft.write_feature_table(wh, "feats", spark.createDataFrame([(1.0, "p1")], "ClaimCount double, PatientId string"))
    assert sorted(r["PatientId"] for r in wh.read("feats").collect()) == ["p1", "p2"]
    labels = spark.createDataFrame([("p1", 5.0), ("p4", None)], "PatientId string, Healthcare_Coverage double")
    got = {r["PatientId"]: r["claimcount"] for r in
           ft.lookup_features(labels, wh, ft.FeatureLookup("feats", "PatientId", ["claimcount"]))
           .withColumnRenamed("ClaimCount", "claimcount").collect()}
    assert got == {"p1": 1, "p4": None}
    with pytest.raises(ft.FeatureTableError):
        ft.lookup_features(labels, wh, ft.FeatureLookup("feats", "PatientId", ["Nope"]))
    ts = ft.create_training_set(labels, wh, [ft.FeatureLookup("feats", "PatientId")], "Healthcare_Coverage")
    assert ts.dropped_null_labels == 1 and ts.df.count() == 1


def test_run_selection_and_versions(spark, wh):
    reg = Registry(wh)
    nan = float("nan")
    runs = [("e", "s", r, i, "ok", 10, 3, None, 1, 0.0) for i, r in enumerate("abcde")]
    reg.append("runs", runs)
    vals = {"a": (1.0, 3.0), "b": (2.0, 2.0), "c": (3.0, 9.0), "d": (1.0, 4.0), "e": (nan, None)}
    metrics = [("e", r, s, "root_mean_squared_error", None, v) for r, (va, te) in vals.items()
               for s, v in (("val", va), ("test", te))]
    reg.append("run_metrics", metrics)
    pick = lambda **kw: best_runs(reg.table("runs"), reg.table("run_metrics"), "e", **kw).first()["run_id"]
    assert pick() == "a"
    assert pick(split="test") == "b"
    assert pick(split="test", ascending=False) == "c"
    for v in (1, 2, 9, 10):
        reg.register_version("m", v, f"r{v}")
    assert latest_versions(reg.table("model_versions")).first()["version"] == 10
    assert reg.register("m", "r11").first()["version"] == 11


def test_csv_round_trip_and_inference(spark, scratch, wh):
    # Made-up rows with quotes, commas, leading zeros, blanks and accents.
    rows = [("a", 'say "hi", ok', "00501", 1, None), ("b", "Zoë Ståhl ", "12345 ", 2, 3.5)]
    df = spark.createDataFrame(rows, "k string, txt string, zip string, n int, x double")
    write_csv(df, f"{scratch}/t.csv")
    back = read_csv(spark, f"{scratch}/t.csv", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    types = {r["column_name"]: r["inferred_type"] for r in infer_csv_types(spark, {"t.csv": f"{scratch}/t.csv"}).collect()}
    assert types == {"k": "string", "txt": "string", "zip": "string", "n": "int", "x": "double"}
    ingest_csv_tables(spark, wh, scratch, ["t"], {"t": df.schema})
    with pytest.raises(RuntimeError):
        ingest_csv_tables(spark, wh, scratch + "/missing", ["t"], {"t": df.schema})
    assert wh.read("t").count() == 2


def test_plain_tables_take_the_new_shape_on_overwrite(spark, wh):
    wh.overwrite("preds", spark.createDataFrame([(1, 2.0)], "a bigint, prediction double"))
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite("preds", _broken(spark))
    assert wh.read("preds").columns == ["a", "prediction"]
    wh.overwrite("preds", spark.createDataFrame([("p", 1, 2.0)], "k string, a bigint, prediction double"))
    assert wh.read("preds").columns == ["k", "a", "prediction"] and wh.read("preds").count() == 1


def test_raw_tables_round_trip_through_csv(spark, data_dir, scratch, wh):
    from tallyforge.plans.common import raw_tables
    from tallyforge.sources.raw import RAW_SCHEMAS, RAW_TABLES

    tables = raw_tables(spark, f"{data_dir}/odd")
    for name in RAW_TABLES:
        write_csv(tables[name], f"{scratch}/{name}.csv")
    counts = {r["table_name"]: r["row_count"] for r in
              ingest_csv_tables(spark, wh, scratch, list(RAW_TABLES), RAW_SCHEMAS).collect()}
    for name in RAW_TABLES:
        assert counts[name] == tables[name].count()
        back = wh.read(name)
        assert back.schema.simpleString() == tables[name].schema.simpleString()
        assert back.exceptAll(tables[name]).count() == 0 and tables[name].exceptAll(back).count() == 0


def test_vacuum_removes_only_own_superseded_folders(spark, wh):
    other = Warehouse(spark, wh.root)
    other.overwrite("v", spark.range(3))
    wh.overwrite("v", wh.read("v").union(spark.range(1)))
    wh.overwrite("v", wh.read("v").union(spark.range(1)))
    left = wh.vacuum("v")
    assert len(left) == 1 and len(os.listdir(f"{wh.root}/v")) == 2 and wh.read("v").count() == 5
    assert other.vacuum("v") == [] and len(os.listdir(f"{wh.root}/v")) == 1


def test_lookups_need_not_move_the_feature_table(spark, wh):
    schema = StructType.fromDDL("ClaimCount bigint, PatientId string")
    ft.create_feature_table(wh, "feats", ["PatientId"], schema, "it's described")
    ft.write_feature_table(wh, "feats", spark.range(50).selectExpr("id AS ClaimCount", "concat('p', id) AS PatientId"))
    assert (wh.described("feats")["Comment"], wh.primary_keys("feats")) == ("it's described", ["PatientId"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labels = spark.range(90).selectExpr("concat('p', id) AS PatientId")
        found = ft.lookup_features(labels, wh, ft.FeatureLookup("feats", "PatientId"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and found.where("ClaimCount IS NOT NULL").count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_versions_registered_at_once_get_their_own_numbers(spark, wh):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: Registry(wh).register("a model/é", f"run{i}"), range(4)))
    rows = Registry(wh).table("model_versions").collect()
    assert sorted(r["version"] for r in rows) == [1, 2, 3, 4] and len({r["run_id"] for r in rows}) == 4
    with pytest.raises(ValueError):
        Registry(wh).register_version("a model/é", 2, "other")


def test_best_runs_reads_one_experiment(spark, wh):
    registry = Registry(wh)
    registry.append("runs", [(e, "s", f"{e}{i}", i, "ok", 10, 3, None, 1, 0.0) for e in "xy" for i in range(2)])
    registry.append("run_metrics", [(e, f"{e}{i}", "val", "root_mean_squared_error", None, 1.0 + i) for e in "xy" for i in range(2)])
    best = best_runs(registry.table("runs"), registry.table("run_metrics"), "y")
    assert best.first()["run_id"] == "y0"
    scans = [line for line in best._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line]
    assert len(scans) >= 2 and all("= y)" in line.split("PartitionFilters")[1] for line in scans)
