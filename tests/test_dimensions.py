"""Tests that new dimension members are assigned surrogate keys in name order, regardless of cardinality."""

from pyspark.sql.functions import explode, format_string, lit, sequence

from tests.builders import frame, staged
from tests.support import as_tuples
from wardhouse.schema import EXPORT_SCHEMA
from wardhouse.warehouse.dimensions import extend_categories
from wardhouse.warehouse.star import Warehouse


def test_new_member_ids_continue_from_max_id_across_partitions(spark, tmp_path):
    session = spark.newSession()
    names = [f"drug {n:04d}" for n in range(3000)]
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = Warehouse(session, str(tmp_path)).create()
    table = warehouse.table("dim_medication")
    table.append(
        frame(
            session,
            [{"medication_id": 2**40, "medication_name": names.pop(1500)}],
            table.schema,
        ),
        "stored",
    )
    df = frame(session, [staged(1, 1)], EXPORT_SCHEMA).withColumn(
        "n", explode(sequence(lit(2999), lit(0)))
    )

    load_results = extend_categories(
        warehouse, df.withColumn("medication", format_string("drug %04d", "n"))
    )
    assert ("dim_medication", 3000, 0, 2999, "") in load_results
    assert as_tuples(table.read()) == list(enumerate(["drug 1500", *names], 2**40))
    assert len(table.read().inputFiles()) > 4
