"""Predefined matching queries on the raw extract. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.matching import admissions, hospitals, patients
from wardhouse.sources.inputs import read_raw_admissions


def stable_admission_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a key per admission that, unlike a sequential id, is stable across re-exports and parallel loads."""
    return admissions.stable_keys(read_raw_admissions(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of rows with the same patient, date, doctor and hospital, and the fields in which they differ."""
    return admissions.find_duplicate_visits(read_raw_admissions(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster records that were entered multiple times with different data entry errors."""
    return admissions.find_duplicate_clusters(read_raw_admissions(spark, data_dir))


def hospital_master_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hospital spellings to the most frequent variant, ignoring punctuation, word order and a deleted letter."""
    return hospitals.build_master_list(read_raw_admissions(spark, data_dir))


def link_patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a patient id to every row by record linkage on noisy names, age, gender, blood type and hospital."""
    return patients.resolve_patient_ids(read_raw_admissions(spark, data_dir))
