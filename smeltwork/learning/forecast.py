"""Daily row count forecasts for bronze tables, used as a baseline for record count validation.

Each table's log row count is modeled as a linear trend plus a level for each weekday. An initial
median-based fit detects outlier days, such as when a load dropped sharply or doubled, and a least squares
fit on the remaining days produces the forecast. Checks are first aggregated to one value per table and
day, so the window functions operate on each table's daily rows and share one shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltwork.layers import BRONZE
from smeltwork.operators.checks import OK

# An outlier must exceed both this multiple of the median absolute residual and a change of about 10%.
_OUTLIER_RESIDUALS = 6
_OUTLIER_FLOOR = 0.1

# Shrink each weekday's level toward the pooled workday or weekend mean, weighted as this many extra days.
_POOLED_DAYS = 3
_SATURDAY = 5

# Log of the largest 64-bit count, used as a cap to keep extrapolated forecasts finite.
_MAX_LOG_SIZE = 43.6


def get_daily_row_counts(validation_log: DataFrame) -> DataFrame:
    """Return each bronze table's row count (`size`) from the latest passing check of each `day`."""
    checks = validation_log.filter(
        (F.col("status") == OK) & F.col("table_name").endswith(f".{BRONZE}")
    )
    day = F.col("check_timestamp").cast("date").alias("day")
    return checks.groupBy("table_name", day).agg(
        F.max_by("record_count", "check_timestamp").alias("size")
    )


def forecast_record_counts(
    validation_log: DataFrame,
    start_date: date,
    horizon_days: int = 7,
    min_training_days: int = 14,
) -> DataFrame:
    """Forecast `horizon_days` days from `start_date` for tables with at least `min_training_days` of history.

    The output includes `predicted_count`, the last count before the forecast, and `actual_count` if logged.
    """
    daily_counts = get_daily_row_counts(validation_log)
    history = _mask_outliers(daily_counts.filter(F.col("day") < start_date), start_date)
    models = _fit_least_squares(history).filter(
        F.col("training_days") >= min_training_days
    )
    forecast_date = F.date_add(F.lit(start_date), F.col("t"))
    level = F.coalesce(
        F.try_element_at("weekday_levels", F.weekday(forecast_date)), F.col("level")
    )
    predicted = F.expm1(
        F.greatest(
            F.least(level + F.col("slope") * F.col("t"), F.lit(_MAX_LOG_SIZE)),
            F.lit(0.0),
        )
    )
    forecasts = models.withColumn(
        "t", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    ).withColumn("day", forecast_date)
    return forecasts.join(
        daily_counts.filter(F.col("day") >= start_date), ["table_name", "day"], "left"
    ).select(
        "table_name",
        F.col("day").alias("forecast_date"),
        "training_days",
        "last_count",
        F.col("size").alias("actual_count"),
        predicted.alias("predicted_count"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the forecast and a naive last-value baseline."""
    actual = F.col("actual_count")
    error_exprs = [
        F.percentile_approx(F.abs(F.col(prediction_col) - actual) / actual, 0.5).alias(
            name
        )
        for name, prediction_col in {
            "forecast_error": "predicted_count",
            "last_count_error": "last_count",
        }.items()
    ]
    return forecasts.filter(actual > 0).agg(F.count("*").alias("days"), *error_exprs)


def _mask_outliers(history: DataFrame, origin: date) -> DataFrame:
    """Add `t` (days since `origin`), `weekday` and `y` (log row count, set to null for outliers)."""
    table_window = Window.partitionBy("table_name")
    weekday_window = Window.partitionBy("table_name", "weekday")
    t, y = F.col("t"), F.col("y")
    weekly_slope = (y - F.lag(y).over(weekday_window.orderBy(t))) / (
        t - F.lag(t).over(weekday_window.orderBy(t))
    )
    tolerance = F.greatest(
        _OUTLIER_RESIDUALS * F.median("residual").over(table_window),
        F.lit(_OUTLIER_FLOOR),
    )
    return (
        history.repartition("table_name")
        .withColumns(
            {"t": F.date_diff("day", F.lit(origin)), "weekday": F.weekday("day")}
        )
        .withColumn("y", F.log1p(F.greatest("size", F.lit(0))))
        .withColumn("weekly_slope", weekly_slope)
        .withColumn(
            "detrended",
            y - t * F.coalesce(F.median("weekly_slope").over(table_window), F.lit(0)),
        )
        .withColumn(
            "residual",
            F.abs(F.col("detrended") - F.median("detrended").over(weekday_window)),
        )
        .withColumn("y", F.when(F.col("residual") <= tolerance, y))
    )


def _fit_least_squares(history: DataFrame) -> DataFrame:
    """Fit each table's daily trend `slope` and its overall and per-weekday levels at `t = 0`."""
    weekday_stats = history.groupBy("table_name", "weekday").agg(
        F.count("*").alias("days"),
        F.max(F.struct("day", "size")).alias("last"),
        F.count("y").alias("n"),
        F.sum("y").alias("sum_y"),
        F.sum(F.when(F.isnotnull("y"), F.col("t"))).alias("sum_t"),
        F.regr_sxy("y", "t").alias("sxy"),
        F.regr_sxx("y", "t").alias("sxx"),
    )
    table_window = Window.partitionBy("table_name")
    day_type_window = Window.partitionBy("table_name", F.col("weekday") >= _SATURDAY)
    slope = F.coalesce(
        F.try_divide(F.sum("sxy").over(table_window), F.sum("sxx").over(table_window)),
        F.lit(0.0),
    )
    pooled_level = F.try_divide(
        F.sum("detrended").over(day_type_window), F.sum("n").over(day_type_window)
    )
    return (
        weekday_stats.withColumn("slope", slope)
        .withColumn(
            "detrended",
            F.coalesce(F.col("sum_y") - F.col("slope") * F.col("sum_t"), F.lit(0.0)),
        )
        .withColumn(
            "level",
            (F.col("detrended") + _POOLED_DAYS * pooled_level)
            / (F.col("n") + _POOLED_DAYS),
        )
        .groupBy("table_name")
        .agg(
            F.sum("days").alias("training_days"),
            F.max("last")["size"].alias("last_count"),
            F.max("slope").alias("slope"),
            F.try_divide(F.sum("detrended"), F.sum("n")).alias("level"),
            F.map_from_entries(F.collect_list(F.struct("weekday", "level"))).alias(
                "weekday_levels"
            ),
        )
    )
