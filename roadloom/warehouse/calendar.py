"""The date and time-of-day dimensions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadloom.functions import times
from roadloom.functions.common import first_match
from roadloom.warehouse.constraints import conform_to_schema
from roadloom.warehouse.model import DIM_DATE, DIM_TIME

# Arabic month names (starting with January) and weekday names (starting with Monday).
MONTHS_AR = (
    "يناير فبراير مارس أبريل مايو يونيو يوليو أغسطس سبتمبر أكتوبر نوفمبر ديسمبر".split()
)
WEEKDAYS_AR = "الاثنين الثلاثاء الأربعاء الخميس الجمعة السبت الأحد".split()

# First and last month of each season; all other months are winter.
SEASONS = {"Spring": (3, 5), "Summer": (6, 8), "Autumn": (9, 11)}

# Maps each supported period kind to its flag column.
PERIOD_FLAGS = {
    "holiday": "is_public_holiday",
    "ramadan": "is_ramadan",
    "school_term": "is_school_term",
}


@dataclass(frozen=True)
class Calendar:
    """The warehouse's date range. Facts dated outside it are rejected, so extend it before it ends."""

    first_day: date = date(2024, 1, 1)
    last_day: date = date(2026, 12, 31)
    weekend_days: tuple[int, ...] = times.WEEKEND_DAYS

    def days(self, spark: SparkSession) -> DataFrame:
        """Return `full_date` and `date_key` for every day in the range."""
        offsets = spark.range(
            0, (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        days = offsets.select(
            F.date_add(F.lit(self.first_day), F.col("id").cast("int")).alias(
                "full_date"
            )
        )
        return days.withColumn("date_key", times.date_key("full_date"))

    def covers(self, day: Column) -> Column:
        """Return whether a date falls within the calendar's range."""
        return day.between(self.first_day, self.last_day)


def build_dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row for each of the 96 15-minute slots, with time band flags."""
    hour = F.floor(F.col("time_key") / times.SLOTS_PER_HOUR)
    minute = F.col("time_key") % times.SLOTS_PER_HOUR * times.SLOT_MINUTES
    band = times.time_band(hour)
    columns = {
        "hour": hour,
        "minute": minute,
        "period_label": F.format_string("%02d:%02d", hour, minute),
    }
    columns |= {
        f"is_{name}": band == name for name in (*times.TIME_BANDS, times.OFF_PEAK)
    }
    return conform_to_schema(
        spark.range(0, times.SLOTS_PER_DAY, numPartitions=1)
        .toDF("time_key")
        .withColumns(columns),
        DIM_TIME,
    )


def build_dim_date(periods: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Build the bilingual date dimension with weekends, seasons and the public holidays in `periods`."""
    day = F.col("full_date")
    month = F.month(day)
    weekday = times.iso_weekday(day)
    date_attributes = {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": month,
        "month_name_en": F.date_format(day, "MMMM"),
        "month_name_ar": F.element_at(F.lit(MONTHS_AR), month),
        "week_of_year": F.weekofyear(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_week": weekday,
        "day_name_en": F.date_format(day, "EEEE"),
        "day_name_ar": F.element_at(F.lit(WEEKDAYS_AR), weekday),
        "is_weekend": times.is_weekend(day, calendar.weekend_days),
        "season": first_match(
            {season: month.between(*months) for season, months in SEASONS.items()},
            "Winter",
        ),
    }
    days = calendar.days(periods.sparkSession).withColumns(date_attributes)
    return conform_to_schema(
        with_periods(days, periods.filter(F.col("period_kind") == "holiday")), DIM_DATE
    )


def overlay_periods(dim_date: DataFrame, periods: DataFrame) -> DataFrame:
    """Recompute period flags and day types from the full list of periods, preserving existing holiday names."""
    base_df = dim_date.drop(*PERIOD_FLAGS.values(), "day_type").withColumnRenamed(
        "holiday_name", "stored_name"
    )
    updated_df = with_periods(base_df, periods).withColumn(
        "holiday_name", F.coalesce("stored_name", "holiday_name")
    )
    return conform_to_schema(updated_df, DIM_DATE)


def with_periods(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the period flags, `holiday_name` and `day_type` to distinct rows that have `full_date` and `is_weekend`.

    Periods are exploded by year so the range join runs as an equi-join. Overlapping periods do not duplicate rows.
    """
    first_date = F.col("first_date")
    last_date = F.col("last_date")
    kind = F.col("period_kind")
    periods_by_year = periods.filter(first_date <= last_date).withColumn(
        "period_year", F.explode(F.sequence(F.year(first_date), F.year(last_date)))
    )
    join_condition = (F.year("full_date") == F.col("period_year")) & F.col(
        "full_date"
    ).between(first_date, last_date)
    day_types = {
        "Holiday": F.col("is_public_holiday"),
        "Weekend": F.col("is_weekend"),
        "Ramadan": F.col("is_ramadan"),
    }
    return (
        days.join(periods_by_year, join_condition, "left")
        .groupBy(*days.columns)
        .agg(
            *(
                F.bool_or(kind.eqNullSafe(name)).alias(flag)
                for name, flag in PERIOD_FLAGS.items()
            ),
            F.min(F.when(kind == "holiday", F.col("period_name"))).alias(
                "holiday_name"
            ),
        )
        .withColumn("day_type", first_match(day_types, "Weekday"))
    )
