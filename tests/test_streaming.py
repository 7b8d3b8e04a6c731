"""Test that streaming jobs process data exactly once across crashes, restarts and late-arriving files."""

import re
from datetime import date

import pytest

from tests.builders import frame, make_feed_message, staged, write_parquet
from tests.support import as_tuples, crash_at_commit
from wardhouse.cli import main
from wardhouse.schema import AUDIT_TABLE, EXPORT_SCHEMA, FACT_TABLE, FEED_SCHEMA
from wardhouse.sources.inputs import FEED_TABLE, table_path
from wardhouse.streaming.feed import read_feed, replay_feed
from wardhouse.streaming.intake import Deduplicator, DimensionValidator, WarehouseLoader
from wardhouse.streaming.monitors import AmendmentMonitor, MonthlyKpis, QualityMonitor
from wardhouse.warehouse import integrity
from wardhouse.warehouse.load import Load
from wardhouse.warehouse.star import Star, Warehouse

OLD_STAY_DATES = {"date_of_admission": "2019-01-10", "discharge_date": "2019-01-20"}

# The second batch duplicates a message and resends its record; the third has a late amendment that predates both.
FEED_BATCHES = [
    [
        make_feed_message(10),
        make_feed_message(10),
        make_feed_message(11, name="Bo Tarn", insurance_provider="Newco"),
    ],
    [
        make_feed_message(10),
        make_feed_message(20, 2),
        make_feed_message(21, 2, name="Cy Dorn", age=None),
    ],
    [
        make_feed_message(5, 3, billing_amount=-50.0, test_results=None),
        make_feed_message(30, 3),
        make_feed_message(31, 3, **OLD_STAY_DATES),
    ],
]


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Run a job over the feed batches, crashing it just before and then just after its first commit to a table."""
    feed_dir = tmp_path / "feed"

    def write_batch(index: int) -> None:
        write_parquet(feed_dir / f"{index}.parquet", FEED_BATCHES[index], FEED_SCHEMA)

    def run(job_factory, table_name: str):
        write_batch(0)
        with crash_at_commit(table_name):
            job_factory().catch_up(
                read_feed(spark, str(feed_dir), files_per_increment=1)
            )
        write_batch(1)
        with crash_at_commit(table_name, after=True):
            job_factory().catch_up(
                read_feed(spark, str(feed_dir), files_per_increment=1)
            )
        write_batch(2)
        job = job_factory()
        job.catch_up(read_feed(spark, str(feed_dir), files_per_increment=1))
        return job

    return run


def test_deduplicator_emits_each_record_exactly_once(spark, tmp_path, run_with_stops):
    job = run_with_stops(lambda: Deduplicator(spark, str(tmp_path / "job")), "records")
    assert job.records.read().count() == job.records.read().distinct().count() == 5
    assert len(job.records.commits()) == 3


def test_each_message_is_accepted_or_rejected_exactly_once(
    spark, tmp_path, awkward_dir, run_with_stops
):
    star = Star.of_folder(spark, awkward_dir)
    job = run_with_stops(
        lambda: DimensionValidator(spark, str(tmp_path / "job"), star), "rejected"
    )
    assert as_tuples(job.accepted.read(), "source_row", "insurance_id") == [
        (source_row, 3) for source_row in (10, 20, 21, 30, 31)
    ]
    rejected_rows = as_tuples(job.rejected.read(), "source_row", "unmapped_fields")
    assert rejected_rows == [(5, "test_results"), (11, "insurance_provider")]


def test_late_rows_update_kpis_for_past_months(spark, tmp_path, run_with_stops):
    job = run_with_stops(lambda: MonthlyKpis(spark, str(tmp_path / "job")), "figures")
    assert as_tuples(job.current()) == [
        ("2019-01", 1, 0, 20000.0, 10.0),
        ("2020-03", 4, 0, 60000.0, 3.0),
    ]


def test_daily_quality_metrics_count_each_message_once(spark, tmp_path, run_with_stops):
    job = run_with_stops(
        lambda: QualityMonitor(spark, str(tmp_path / "job")), "figures"
    )
    assert as_tuples(
        job.current(), "received_date", "row_count", "null_cells", "null_severity"
    ) == [
        (date(2020, 4, 1), 2, 0, "OBSERVATION"),
        (date(2020, 4, 2), 2, 1, "HIGH"),
        (date(2020, 4, 3), 3, 1, "HIGH"),
    ]


def test_out_of_order_version_is_recorded_as_first_not_latest(
    spark, tmp_path, run_with_stops
):
    job = run_with_stops(
        lambda: AmendmentMonitor(spark, str(tmp_path / "job")), "figures"
    )
    assert [row[4:] for row in job.current().collect()] == [
        (5, 30, 2, 4, -50.0, 20000.0, "Normal")
    ]


def test_each_admission_is_loaded_exactly_once(spark, tmp_path, run_with_stops):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    Load(
        warehouse,
        frame(spark, [staged(1, 700, billing_amount=10.0)], EXPORT_SCHEMA),
        "first load",
    ).run()
    existing_facts = warehouse.snapshot().fact.collect()

    job = run_with_stops(
        lambda: WarehouseLoader(spark, str(tmp_path / "job"), warehouse), FACT_TABLE
    )
    star = warehouse.snapshot()
    new_facts = star.fact.filter("admission_id > 700").collect()
    assert star.fact.filter("admission_id <= 700").collect() == existing_facts
    assert len({fact.admission_id for fact in new_facts}) == len(new_facts)
    assert sorted(
        (fact.patient_name, fact.billing_range, fact.is_long_stay) for fact in new_facts
    ) == [
        ("Ada Vesk", "Very High", False),
        ("Ada Vesk", "Very High", True),
        ("Bo Tarn", "Very High", False),
    ]
    assert {row.status for row in integrity.count_orphan_keys(star).collect()} == {
        "PASS"
    }
    assert as_tuples(job.quarantine.read(), "name", "reject_reason") == [
        ("Ada Vesk", "not_null_test_results"),
        ("Cy Dorn", "not_null_age,not_null_age_group"),
    ]
    assert as_tuples(star.table(AUDIT_TABLE), "load_id") == [
        (load_id,) for load_id in range(1, 4 * 7 + 1)
    ]


def test_stream_does_not_consume_feed_until_warehouse_has_facts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    write_parquet(tmp_path / "feed/1.parquet", [make_feed_message(1)], FEED_SCHEMA)
    command = ["stream", str(tmp_path / "feed"), warehouse.path, str(tmp_path / "job")]
    assert main(command) == 1
    assert not (tmp_path / "job/checkpoint").exists()
    Load(warehouse, frame(spark, [staged(1, 700)], EXPORT_SCHEMA), "first load").run()
    assert main(command) == 0
    assert as_tuples(warehouse.snapshot().fact, "admission_id") == [(700,), (701,)]


def test_monthly_kpis_sum_extreme_billing_amounts(spark, tmp_path):
    messages = [
        make_feed_message(1, billing_amount=1e40),
        make_feed_message(2, billing_amount=9e35),
        make_feed_message(3, **OLD_STAY_DATES),
    ]
    write_parquet(tmp_path / "feed/1.parquet", messages, FEED_SCHEMA)
    job = MonthlyKpis(spark, str(tmp_path / "job"))
    job.catch_up(read_feed(spark, str(tmp_path / "feed")))
    assert as_tuples(job.current(), "year_month", "total_billing") == [
        ("2019-01", 20000.0),
        ("2020-03", 1e40 + 9e35),
    ]


def test_job_tolerates_partition_count_change_and_uses_no_python_udfs(spark, tmp_path):
    for index, num_partitions in enumerate([1, 13]):
        session = spark.newSession()
        messages = [*FEED_BATCHES[index], make_feed_message(40, date_of_admission=None)]
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        write_parquet(tmp_path / f"feed/{index}.parquet", messages, FEED_SCHEMA)
        job = Deduplicator(session, str(tmp_path / "job"))
        query = job.start(read_feed(session, str(tmp_path / "feed")))
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        assert not re.search("Python|Arrow", query._jsq.explainInternal(False))
    assert job.records.read().count() == 4


def test_replay_runs_multiple_micro_batches_and_preserves_session_conf(
    spark, tmp_path, awkward_dir
):
    job = Deduplicator(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    job.catch_up(replay_feed(spark, table_path(awkward_dir, FEED_TABLE)))
    assert len(job.records.commits()) == 3
    assert spark.conf.getAll == original_conf


def test_multi_file_feed_is_replayed_in_place(spark, tmp_path):
    for index, batch in enumerate(FEED_BATCHES):
        write_parquet(tmp_path / f"feed/{index}.parquet", batch, FEED_SCHEMA)
    query = Deduplicator(spark, str(tmp_path / "job")).start(
        replay_feed(spark, str(tmp_path / "feed"))
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [3, 3, 3]
    assert str(tmp_path / "feed") in query.lastProgress.sources[0].description
