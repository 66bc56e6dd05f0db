"""A week-ahead forecast of daily review counts per brand.

The model multiplies a level by a day-of-week factor. Both use medians, so that recent spikes from sales or
launches do not carry over into the forecast. The factor is fitted on the full history, weighted by recency.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtally.folders import checkpointed, new_work_dir
from reviewtally.functions.brands import BRANDS
from reviewtally.functions.clock import DAY
from reviewtally.operators.history import daily_brand_counts
from reviewtally.operators.ranking import outer_join_counts
from reviewtally.sinks.tables import save
from reviewtally.sources.tables import stored_reviews

_DAYS_PER_WEEK = 7
# The maximum recency weight. Weights are integers, with a minimum of 1 even for the oldest day.
_WEIGHT_SCALE = 2**40
# Pseudocount added to a weekday factor's numerator and denominator, shrinking it towards 1 for low-volume brands.
_DAMPING = 5


def forecast_week(
    reviews: DataFrame, start_date: date, half_life_days: float = 4 * _DAYS_PER_WEEK
) -> DataFrame:
    """Forecast seven days from `start_date` using earlier data, alongside the actual and previous week's counts."""
    day_offset = F.datediff("review_day", F.lit(start_date))
    end_timestamp = ((start_date - date(1970, 1, 1)).days + _DAYS_PER_WEEK) * DAY
    counts = checkpointed(
        daily_brand_counts(reviews.filter(F.col("time_stamp") < end_timestamp))
    )
    # 32-bit review timestamps span fewer than 50,000 days, which bounds the row count per brand.
    history_start = F.least(
        F.min("review_day"), F.date_sub(F.lit(start_date), _DAYS_PER_WEEK)
    )
    days = counts.agg(
        F.sequence(
            history_start, F.date_add(F.lit(start_date), _DAYS_PER_WEEK - 1)
        ).alias("days")
    )
    date_spine = days.select(F.explode("days").alias("review_day")).withColumn(
        "brand", F.explode(F.lit(BRANDS))
    )

    brand_window = Window.partitionBy("brand")
    weekday_window = Window.partitionBy("brand", F.dayofweek("review_day"))
    historical_count = F.when(day_offset < 0, F.col("n"))
    recency_weight = F.greatest(
        F.ceil(_WEIGHT_SCALE * F.pow(2.0, day_offset / half_life_days)), F.lit(1)
    )
    weight = F.when(day_offset < 0, recency_weight).otherwise(0)
    weighted_mean = F.sum(historical_count * weight.cast("double")).over(
        brand_window
    ) / F.sum(weight).over(brand_window)
    weekday_factor = (
        F.percentile(historical_count, 0.5, weight).over(weekday_window) + _DAMPING
    ) / (weighted_mean + _DAMPING)
    level = F.median(
        F.when(day_offset >= -_DAYS_PER_WEEK, historical_count / F.col("factor"))
    ).over(brand_window)
    return (
        outer_join_counts(["brand", "review_day"], date_spine, counts)
        .withColumn("factor", weekday_factor)
        .select(
            "brand",
            "review_day",
            F.col("n").alias("actual_n"),
            F.lag("n", _DAYS_PER_WEEK)
            .over(brand_window.orderBy("review_day"))
            .alias("naive_n"),
            (level * F.col("factor")).alias("predicted_n"),
        )
        .filter(day_offset >= 0)
    )


def compute_mean_absolute_errors(forecast: DataFrame) -> tuple[float, float]:
    """Return the mean absolute errors of the model and the seasonal naive baseline (the previous week's counts)."""
    errors = [
        F.avg(F.abs(F.col("actual_n") - F.col(column)))
        for column in ("predicted_n", "naive_n")
    ]
    return tuple(forecast.agg(*errors).first())


def forecast_brand_volume(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 6, 24)
) -> DataFrame:
    """Backtest the forecast on a stored week and print the errors of the model and the naive baseline."""
    forecast = forecast_week(stored_reviews(spark, data_dir), start_date)
    saved = save(forecast, new_work_dir(spark, "forecast"), "brand_volume")
    print(
        "mean absolute error: {:.2f} for the forecast, {:.2f} for last week's counts".format(
            *compute_mean_absolute_errors(saved)
        )
    )
    return saved
