"""Erasing patients from all tables, and testing a model on later years."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyforge.functions.trees import TreeModel
from tallyforge.operators.registry import Registry
from tallyforge.plans import erasure_jobs as ej
from tallyforge.plans import history_jobs as hj
from tallyforge.plans import patient_model as pm
from tallyforge.plans import scoring_jobs as sj
from tallyforge.plans.common import raw_tables
from tallyforge.sources.raw import RAW_TABLES


@pytest.fixture()
def loaded(spark, data_dir, wh):
    folder = f"{data_dir}/sf0.001"
    for name, rows in raw_tables(spark, folder, (*RAW_TABLES, ej.LABELS_TABLE)).items():
        wh.overwrite(name, rows)
    pm.publish_features(wh, pm.build_prepared(spark, {n: wh.read(n) for n in RAW_TABLES}, wh))
    registry = Registry(wh)
    registry.save_models([("mean", TreeModel(1.0, pm.FEATURES, []), pm.LABEL, "{}", "[]")])
    registry.register(pm.MODEL_NAME, "mean")
    sj.score_latest_model(wh)
    return wh


def test_erased_patients_leave_every_table(spark, data_dir, loaded):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for name in (*RAW_TABLES, ej.LABELS_TABLE):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    died = spark.read.parquet(f"{folder}/patients.parquet").where("DeathDate < DATE '2020-01-01'")
    padded = died.select(F.concat(F.lit(" "), F.upper("Id"), F.lit("\t")).alias("key"))
    first = {tuple(r) for r in ej.erase_patients(loaded, padded).collect()}
    assert first == set(con.execute(ej.ERASE_PATIENTS_SQL).fetchall())
    assert sum(removed for _, removed, _ in first) > 0
    again = {tuple(r) for r in ej.erase_patients(loaded, padded).collect()}
    assert again == {(name, 0, left) for name, _, left in first}


@pytest.mark.parametrize("limit", [ej.BROADCAST_KEYS, 0])
def test_rows_stay_in_place_unless_too_many_are_erased(spark, loaded, monkeypatch, limit):
    died = spark.createDataFrame(loaded.read("patients").where("DeathDate < DATE '2020-01-01'").select("Id").toPandas())
    visits = loaded.read("encounters").join(died, F.col("Patient") == died["Id"], "left_semi").select("Id").toPandas()["Id"].tolist()
    claims = loaded.read("claims").toPandas()
    listed = set(died.toPandas()["Id"])
    gone = claims["PatientId"].isin(listed) | (claims["PatientId"].isna() & claims["AppointmentId"].isin(visits))
    plans, write = {}, loaded.overwrite

    def look(name, rows):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        write(name, rows)

    monkeypatch.setattr(loaded, "overwrite", look)
    monkeypatch.setattr(ej, "BROADCAST_KEYS", limit)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ej.erase_patients(loaded, died)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    joins = re.findall(r"\w+Join", plans["claims"])
    assert joins[0] == ("BroadcastHashJoin" if limit else "SortMergeJoin")
    assert sorted(loaded.read("claims").toPandas()["Id"]) == sorted(claims["Id"][~gone])


def test_stopped_erasure_ends_the_same_when_run_again(spark, data_dir, loaded, monkeypatch):
    died = loaded.read("patients").where("DeathDate < DATE '2020-01-01'").select("Id").toPandas()
    keys, write = spark.createDataFrame(died), loaded.overwrite

    def stop_at_visits(name, rows):
        if name == "encounters":
            raise RuntimeError("stopped")
        return write(name, rows)

    whole = {name: loaded.read(name).count() for name in RAW_TABLES}
    monkeypatch.setattr(loaded, "overwrite", stop_at_visits)
    with pytest.raises(RuntimeError):
        ej.erase_patients(loaded, keys)
    monkeypatch.undo()
    left = {r.table_name: r.rows_left for r in ej.erase_patients(loaded, keys).collect()}
    assert ej.erase_patients(loaded, keys).agg(F.sum("rows_removed")).first()[0] == 0
    assert all(left[name] < whole[name] for name in ("claims", "encounters"))


def test_backtest_learns_from_earlier_years_only(spark, data_dir, wh):
    folder = f"{data_dir}/sf0.001"
    got = hj.backtest_by_year(spark, folder, wh, first_year=2022).orderBy("test_year").collect()
    labels = spark.read.parquet(f"{folder}/coverage_labels.parquet").where("Healthcare_Coverage is not null").toPandas()
    year = labels.LabelledAt.dt.year
    assert [r.test_year for r in got] == sorted(y for y in set(year) if y >= 2022)
    for r in got:
        earlier, tested = labels.Healthcare_Coverage[year < r.test_year], labels.Healthcare_Coverage[year == r.test_year]
        assert (r.earlier_rows, r.tested_rows) == (len(earlier), len(tested))
        assert r.baseline_rmse == pytest.approx(((tested - earlier.mean()) ** 2).mean() ** 0.5)
        assert r.model_rmse > 0
