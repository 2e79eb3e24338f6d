"""The patient cost model's data preparation, shared by the jobs:
prepared table, published feature table, label frame and training set.

Names and defaults of the patient configuration live here; the operators
underneath are entity-agnostic.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import feature_tables as ft
from tallyforge.operators import features as feat
from tallyforge.operators.split import assign_split_exact, assign_split_hash
from tallyforge.plans.common import raw_tables, warehouse_for
from tallyforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREPARED_TABLE = "prepared_patient_data"
FEATURE_TABLE = "prepared_patient_data_features"
FEATURE_DESCRIPTION = "patient features"
KEY = "PatientId"
LABEL = "Healthcare_Coverage"
FEATURES = list(feat.COUNT_COLUMNS)
EXPERIMENT = "patient-cost-model"
MODEL_NAME = "patient-cost-model"
SEED = 42


def build_prepared(spark: SparkSession, tables: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Write ``prepared_patient_data`` from the raw tables; return it as stored."""
    wh.overwrite(PREPARED_TABLE, feat.patient_count_features(tables))
    return wh.read(PREPARED_TABLE)


def publish_features(wh: Warehouse, prepared: DataFrame | None = None) -> DataFrame:
    """Declare (if absent) and overwrite the keyed patient feature table from
    the prepared table; return the published rows."""
    prepared = prepared if prepared is not None else wh.read(PREPARED_TABLE)
    rows = prepared.select(*FEATURES, KEY)
    ft.create_feature_table(wh, FEATURE_TABLE, [KEY], rows.schema, FEATURE_DESCRIPTION)
    ft.write_feature_table(wh, FEATURE_TABLE, rows)
    return wh.read(FEATURE_TABLE)


def prepare_and_publish(spark: SparkSession, source_dir: str, warehouse=None) -> Warehouse:
    """Run the feature job on a folder of raw Parquet tables."""
    wh = warehouse_for(spark, warehouse)
    prepared = build_prepared(spark, raw_tables(spark, source_dir), wh)
    publish_features(wh, prepared)
    return wh


def patient_labels(patients: DataFrame) -> DataFrame:
    return ft.label_frame(patients, "Id", LABEL, KEY)


def training_set(patients: DataFrame, wh: Warehouse, feature_table: str = FEATURE_TABLE) -> ft.TrainingSet:
    """Label rows (null labels dropped and counted) with all features of the
    feature table looked up by key."""
    ts = ft.create_training_set(patient_labels(patients), wh, [ft.FeatureLookup(feature_table, KEY)], LABEL)
    log.info("training set: dropped %d label rows with a null label", ts.dropped_null_labels)
    return ts


def with_hash_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    return assign_split_hash(df, KEY, seed)


def with_exact_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    return assign_split_exact(df, KEY, seed)


def prepared_training_rows(prepared: DataFrame, seed: int = SEED) -> DataFrame:
    """Prepared rows with a label, the five counts and the hash split."""
    rows = prepared.where(F.col(LABEL).isNotNull()).select(KEY, *FEATURES, LABEL)
    return with_hash_split(rows, seed)
