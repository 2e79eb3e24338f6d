"""Jobs that prepare and profile training data, against their reference SQL."""

import duckdb
import pytest

from tallyforge.plans import feature_jobs as fj
from tallyforge.plans import training_jobs as tj
from tallyforge.sources.raw import RAW_TABLES

JOBS = [
    (fj.encounter_count_features, fj.ENCOUNTER_COUNT_FEATURES_SQL),
    (tj.label_quality_report, tj.LABEL_QUALITY_REPORT_SQL),
    (tj.training_set_from_feature_table, tj.TRAINING_SET_FROM_FEATURE_TABLE_SQL),
    (tj.model_input_example, tj.MODEL_INPUT_EXAMPLE_SQL),
    (tj.model_signature, tj.MODEL_SIGNATURE_SQL),
]


def _plain(rows):
    return sorted(str(tuple(round(x, 3) if isinstance(x, float) else x for x in r)) for r in rows)


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_equals_reference_sql(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    expected = con.execute(sql).fetchall()
    assert expected and _plain(job(spark, folder).collect()) == _plain(expected)


def test_approximate_label_quantiles_lie_near_the_exact_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    labels = tj.split_hash(spark, folder).join(tj.patient_label_frame(spark, folder), "PatientId").toPandas()
    for row in tj.approx_label_quantiles(spark, folder).collect():
        own = labels.Healthcare_Coverage[labels.split == row.split]
        for guess, share in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert (own < guess).mean() <= share <= (own <= guess).mean()
