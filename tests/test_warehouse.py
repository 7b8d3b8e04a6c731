"""Test crash recovery and idempotency of warehouse loads, and the downstream copies and summaries."""

from dataclasses import replace
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col, desc, explode, lit, sequence

from tests.builders import frame, staged
from tests.support import (
    SimulatedCrash,
    as_tuples,
    assert_same_rows,
    read_report,
    crash_at_commit,
)
from wardhouse.analytics import views
from wardhouse.schema import (
    AUDIT_TABLE,
    CONDITION,
    EXPORT_SCHEMA,
    FACT_TABLE,
    STAR_SCHEMAS,
)
from wardhouse.sources.inputs import read_staged_admissions
from wardhouse.sources.jdbc import Database, open_database
from wardhouse.warehouse import facts, integrity, monthly
from wardhouse.warehouse.load import Load
from wardhouse.warehouse.queries import refresh_monthly_summary
from wardhouse.warehouse.star import Star, Warehouse


@pytest.fixture(scope="module")
def export(spark):
    rows = [
        staged(1, 10),
        staged(2, 10, name="Later Repeat"),
        staged(3, 11, age=None, medical_condition="Anemia"),
        staged(
            4,
            11,
            medical_condition="Úlcera",
            discharge_date=date(2020, 4, 1),
            is_long_stay=None,
        ),
    ]
    return frame(spark, rows, EXPORT_SCHEMA)


@pytest.fixture(scope="module")
def undisturbed(spark, export, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    Load(warehouse, export, "export.csv").run()
    return warehouse


@pytest.fixture
def star(spark, awkward_dir) -> Star:
    return Star.of_folder(spark, awkward_dir)


def test_load_keeps_first_valid_row_per_id_and_rejected_rows_populate_dimensions(
    undisturbed,
):
    snapshot = undisturbed.snapshot()
    assert as_tuples(snapshot.table(CONDITION.table)) == [
        (1, "Anemia"),
        (2, "Asthma"),
        (3, "Úlcera"),
    ]
    assert as_tuples(
        snapshot.fact, "admission_id", "patient_name", "condition_id", "is_long_stay"
    ) == [
        (10, "Ada Vesk", 2, False),
        (11, "Ada Vesk", 3, False),
    ]
    assert {row.status for row in integrity.count_orphan_keys(snapshot).collect()} == {
        "PASS"
    }


def test_audit_log_records_source_file_and_single_load_timestamp(undisturbed):
    audit_df = undisturbed.table(AUDIT_TABLE).read()
    expected = zip(range(1, 8), STAR_SCHEMAS, [31, 3, 1, 1, 1, 1, 3])
    assert as_tuples(audit_df, "load_id", "table_name", "rows_loaded") == list(expected)
    ((source_file, loaded_at),) = set(as_tuples(audit_df, "source_file", "loaded_at"))
    assert source_file == "export.csv"
    assert loaded_at is not None


def test_load_retried_after_crash_at_each_step_matches_uninterrupted_load(
    spark, tmp_path, export, undisturbed
):
    warehouse = Warehouse(spark, str(tmp_path))
    for table_name, expected_fact_count in [
        (CONDITION.table, 0),
        (FACT_TABLE, 0),
        (AUDIT_TABLE, 2),
    ]:
        with crash_at_commit(table_name):
            Load(warehouse, export, "export.csv").run()
        assert warehouse.table(FACT_TABLE).read().count() == expected_fact_count
        assert not warehouse.table(AUDIT_TABLE).commits()

    Load(warehouse, export, "export.csv").run()
    for name in STAR_SCHEMAS:
        assert_same_rows(warehouse.table(name).read(), undisturbed.table(name).read())
        assert len(warehouse.table(name).commits()) == 1
    assert warehouse.table(AUDIT_TABLE).read().count() == 7


def test_load_rejects_duplicated_export_that_would_violate_primary_key(
    spark, tmp_path, export
):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(ValueError, match="repeat their admission_id"):
        Load(warehouse, export.union(export), "export.csv").run()
    assert not warehouse.table(FACT_TABLE).commits()


def test_unresolved_rows_are_written_with_all_columns_and_counted(
    spark, star, export, outputs
):
    resolved_df = facts.resolve_keys(
        export.union(frame(spark, [staged(5, 12, discharge_date=None)], EXPORT_SCHEMA)),
        star,
    )
    assert as_tuples(facts.write_unresolved_rows(resolved_df, outputs)) == [
        ("Missing date", 1),
        ("Unmapped foreign key", 2),
    ]
    assert set(EXPORT_SCHEMA.names) < set(
        spark.read.parquet(outputs.path_of("rejected_records")).columns
    )


def test_unreadable_view_fails_only_its_own_check(star, outputs):
    with mock.patch.dict(
        views.PUBLISHED_VIEWS,
        vw_abnormal_rate=lambda star: star.fact.select("no_such_column"),
    ):
        report = integrity.validate_warehouse(star, outputs)
    assert [name for name in report.failed if name.startswith("V6")] == [
        "V6_VW_ABNORMAL_RATE"
    ]
    assert len(read_report(outputs, "post_load_checks")) == 16


def test_registered_views_and_later_loads_are_visible_to_other_sessions(
    spark, star, export, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "ward's house"))
    reader_session = spark.newSession()
    warehouse.register("served")
    assert (
        reader_session.table("served.vw_top_hospitals").count()
        == reader_session.table("served.fact_admissions").count()
        == 0
    )

    next_export_df = export.withColumn("admission_id", col("admission_id") + 10_000)
    Load(
        Warehouse(spark.newSession(), warehouse.path).copy_from(star),
        next_export_df,
        "export.csv",
    ).run()
    assert (
        reader_session.table("served.fact_admissions").count() == star.fact.count() + 2
    )
    for name, build_view in views.PUBLISHED_VIEWS.items():
        assert_same_rows(
            reader_session.table(f"served.{name}"), build_view(warehouse.snapshot())
        )
    top_hospitals = reader_session.sql(
        "SELECT * FROM served.vw_top_hospitals LIMIT 5"
    ).collect()
    assert top_hospitals == views.summarize_hospitals(warehouse.snapshot()).orderBy(
        desc("admission_count"), "hospital_name"
    ).take(5)
    with pytest.raises(ValueError, match="ward's house"):
        Warehouse(spark, str(tmp_path / "other")).register("served")


def test_date_filter_enables_data_skipping_on_fact_table(spark, star, tmp_path):
    large_fact_df = star.fact.limit(1).withColumn(
        "admission_id", explode(sequence(lit(0), lit(199_999)))
    )
    table = Warehouse(spark, str(tmp_path)).table(FACT_TABLE)
    table.append(
        large_fact_df.withColumn(
            "admission_date_id", 20200101 + col("admission_id") % 20
        ),
        "mixed",
    )
    single_day_df = (
        table.read().filter("admission_date_id = 20200107").select("admission_id")
    )
    assert len(single_day_df.collect()) == 10_000
    scan = single_day_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_monthly_partitions_support_pruning_and_single_partition_overwrite(
    star, outputs
):
    partitioned_df = monthly.write_monthly_partitions(star, outputs)
    assert_same_rows(partitioned_df.drop("year_month"), star.fact)
    all_files = set(partitioned_df.inputFiles())
    march_files = {file for file in all_files if "year_month=2020-03" in file}
    scan = (
        partitioned_df.filter("year_month = '2020-03'")
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
    )
    assert scan.selectedPartitions().totalNumberOfFiles() == len(march_files)

    rewritten_df = monthly.write_monthly_partitions(star, outputs, "2020-03")
    assert all_files - set(rewritten_df.inputFiles()) == march_files
    assert_same_rows(rewritten_df.drop("year_month"), star.fact)


def test_monthly_summary_is_consistent_after_partial_crashed_and_repeated_refreshes(
    spark, star, awkward_dir, tmp_path
):
    summary = monthly.MonthlySummary(spark, str(tmp_path))
    full_export_df = read_staged_admissions(spark, awkward_dir)
    with crash_at_commit("months", skip=1):
        summary.refresh(star, full_export_df.filter(col("admission_id") < 2**62 + 100))
    summary.refresh(star, full_export_df)
    summary.refresh(star, full_export_df)
    assert_same_rows(
        summary.read().withColumn("total_billing", col("total_billing").cast("double")),
        refresh_monthly_summary(spark, awkward_dir),
    )


@pytest.fixture
def database(spark):
    with open_database(spark) as embedded_db:
        yield embedded_db


def test_interrupted_insert_keeps_committed_ranges_and_resumes_without_duplicates(
    star, database
):
    database = replace(database, connections=2, rows_per_commit=100)
    original_send = Database._send_missing

    def failing_send(self, table: str, *args) -> None:
        if self.row_count(table):
            raise SimulatedCrash
        original_send(self, table, *args)

    with mock.patch.object(Database, "_send_missing", failing_send), pytest.raises(
        SimulatedCrash
    ):
        database.insert_new(FACT_TABLE, star.fact)
    assert database.row_count(FACT_TABLE) == 200
    assert database.insert_new(FACT_TABLE, star.fact) == 399
    assert_same_rows(database.read(FACT_TABLE, "admission_id"), star.fact)


def test_insert_retry_skips_already_committed_rows(spark, database):
    database.insert_new("numbers", spark.range(5))
    stale_then_fresh_reads = [spark.range(0), database.read("numbers", "id", (0, 9))]
    with mock.patch.object(Database, "read", side_effect=stale_then_fresh_reads):
        assert (
            replace(database, connections=1).insert_new("numbers", spark.range(10)) == 5
        )
    assert database.row_count("numbers") == 10


@pytest.mark.parametrize("code", ["NULL", "7"])
def test_database_enforces_not_null_and_unique_constraints(spark, database, code):
    df = spark.range(2).selectExpr("id", f"int({code}) AS code")
    with pytest.raises(Exception, match="NULL value|duplicate key"):
        replace(database, connections=1, attempts=1).insert_new(
            "codes", df, required=["code"], unique=["code"]
        )
