"""Patient care analytics: doctor rankings, readmissions and bed occupancy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    inline,
    lag,
    max_by,
    nullif,
    row_number,
    sequence,
    zeroifnull,
)

from wardhouse.analytics.totals import (
    measure_as_double,
    report,
    totals,
    join_stay_dates,
)
from wardhouse.operators.groups import join_groups
from wardhouse.operators.summaries import record
from wardhouse.sources.storage import materialize
from wardhouse.warehouse.star import Star

# There is no patient ID, so readmissions are matched on patient name, doctor and hospital.
_READMISSION_KEY_COLUMNS = ("patient_name", "doctor_name", "hospital_name")


def rank_top_doctors(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` doctors per hospital by admission count.

    Spark applies the top-``k`` limit in each task before the shuffle, so a very large hospital does not cause skew.
    ``collect_set`` stays small because the distinct titles are only spelling variants of a few credentials.
    """
    titles = nullif(array_sort(collect_set("doctor_title")), array())
    rank_window = Window.partitionBy("hospital_name").orderBy(
        desc("admissions"), "doctor_name"
    )
    return report(
        totals(star, "hospital_name", "doctor_name", titles=titles),
        "hospital_name",
        position=row_number().over(rank_window),
        doctor_name="doctor_name",
        doctor_titles=array_join("titles", ","),
        admission_count="admissions",
        total_billing=zeroifnull(measure_as_double("revenue")),
    ).filter(col("position") <= k)


def find_readmissions(star: Star) -> DataFrame:
    """Return admissions that follow an earlier one with the same patient name, doctor and hospital.

    The window runs over daily aggregates rather than fact rows. Each window partition is therefore bounded
    by the number of calendar days, even for a placeholder name shared by many patients.
    """
    stays_df = join_stay_dates(star.fact, star).select(
        "admission_id", *_READMISSION_KEY_COLUMNS, "admission_date", "discharge_date"
    )
    daily_keys = (*_READMISSION_KEY_COLUMNS, "admission_date")
    daily_df = stays_df.groupBy(*daily_keys).agg(
        count("*").alias("group_size"),
        F.max("admission_id").alias("last_id"),
        max_by("discharge_date", "admission_id").alias("last_discharge"),
    )
    history_window = Window.partitionBy(*_READMISSION_KEY_COLUMNS).orderBy(
        "admission_date"
    )
    history_df = report(
        daily_df,
        *daily_keys,
        "group_size",
        previous_admission_id=lag("last_id").over(history_window),
        earlier_admissions=F.sum("group_size").over(history_window) - col("group_size"),
        days_since_discharge=datediff(
            "admission_date", lag("last_discharge").over(history_window)
        ),
    )
    return join_groups(
        stays_df,
        history_df,
        daily_keys,
        "admission_id",
        only=col("earlier_admissions") > 0,
    ).select(
        "admission_id",
        "admission_date",
        "previous_admission_id",
        "earlier_admissions",
        "days_since_discharge",
    )


def _aggregate_daily_bed_changes(star: Star) -> DataFrame:
    """Aggregate admissions, discharges and net change in occupied beds per condition and day with activity."""
    stays_df = join_stay_dates(
        totals(star, "condition_name", "admission_date_id", "discharge_date_id"), star
    )
    occupies_bed = (col("discharge_date") > col("admission_date")).cast("int")

    def build_bed_event(date_column: str, sign: int) -> Column:
        return record(
            full_date=col(date_column),
            arrivals=col("admissions") * int(sign > 0),
            departures=col("admissions") * int(sign < 0),
            beds=col("admissions") * occupies_bed * sign,
            long_stay_beds=col("long_stays") * occupies_bed * sign,
        )

    stay_events = array(
        build_bed_event("admission_date", 1), build_bed_event("discharge_date", -1)
    )
    events_df = stays_df.select("condition_name", inline(stay_events))
    sum_exprs = [
        F.sum(name).alias(name)
        for name in events_df.drop("condition_name", "full_date").columns
    ]
    return events_df.groupBy("condition_name", "full_date").agg(*sum_exprs)


def compute_bed_census(star: Star) -> DataFrame:
    """Return admissions, discharges and occupied beds per condition for every calendar day.

    Each stay produces an admission event and a discharge event, and occupancy is their running sum,
    so the cost does not grow with length of stay.
    """
    daily_changes_df = materialize(_aggregate_daily_bed_changes(star), "movements")
    calendar_dates = star.calendar.agg(
        sequence(F.min("full_date"), F.max("full_date"))
    ).scalar()
    date_spine_df = (
        daily_changes_df.select("condition_name")
        .distinct()
        .withColumn("days", calendar_dates)
        .select("condition_name", explode("days").alias("full_date"))
        .join(star.calendar.select("full_date", "is_weekend"), "full_date")
    )
    cumulative_window = Window.partitionBy("condition_name").orderBy("full_date")
    return report(
        date_spine_df.join(
            daily_changes_df, ["condition_name", "full_date"], "left"
        ).fillna(0),
        "condition_name",
        "full_date",
        "is_weekend",
        admissions="arrivals",
        discharges="departures",
        occupied_beds=F.sum("beds").over(cumulative_window),
        long_stay_beds=F.sum("long_stay_beds").over(cumulative_window),
    )
