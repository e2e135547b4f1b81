"""Forecast each station's hourly PM2.5 for the next 24 hours.

The history is split into 24-hour days aligned to the latest hour. Each station-day yields 24 examples, one per horizon,
labelled with the next day's values. A single linear model for all stations is fitted in one pass.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.timestamps import (
    HOUR,
    calendar_features,
    period_start_from_number,
)
from hazeline.operators.hourly import hourly_means
from hazeline.scratch import materialize

# Each run forecasts from the end of the day at this offset. Day 0 ends with the latest hour that has data.
_RUN_DAY_OFFSETS = {"live": 0, "test": -1}

_FEATURES = {
    "level": "level",
    "last_day": "day_mean",
    "fading_last_value": "(last_value - level) / horizon",
    "day_before": "coalesce(baseline, level)",
    "week_before": "coalesce(week_before[horizon - 1], usual, level)",
    "usual_for_the_hour": "coalesce(usual, level)",
    "rush_hour": "level * is_peak_hour",
    "weekend": "if(day_of_week > 5, level, 0)",
    "temperature": "temp_c",
    "humidity": "humidity",
    "wind_speed": "coalesce(speed_ms, 0)",
    "lacks_wind": "double(speed_ms IS NULL)",
}


def forecast_day_ahead(readings: DataFrame, wind: DataFrame) -> DataFrame:
    """Return a ``live`` forecast from the latest hour and a ``test`` forecast using only data up to a day earlier.

    ``baseline`` is the station's latest value at least a day before the target. It is used as the fallback prediction
    when there are no training examples.
    """
    hourly = materialize(
        hourly_means(readings, ["pm25", "temp_c", "humidity"]), "hourly"
    )
    latest_hour = hourly.agg(F.max("hour_no")).first()[0] or 0
    examples = materialize(
        _examples(hourly.join(wind, ["station_id", "hour_no"], "left"), latest_hour),
        "day-ahead",
    )
    live, test = (
        _fit_and_predict(
            examples.filter(f"day < {day} AND actual IS NOT NULL"),
            examples.filter(f"day = {day}"),
        ).selectExpr(
            f"'{run}' AS run",
            "station_id",
            "horizon",
            "target_hour",
            "actual",
            "baseline",
            "prediction",
        )
        for run, day in _RUN_DAY_OFFSETS.items()
    )
    return live.union(test)


def _examples(hourly: DataFrame, latest_hour: int) -> DataFrame:
    daily = hourly.groupBy(
        "station_id", F.expr(f"ceil((hour_no - {latest_hour}) / 24) AS day")
    ).agg(
        F.expr(
            f"map_from_entries(collect_list(struct(int(pmod(hour_no - {latest_hour} - 1, 24)), pm25))) AS by_slot"
        ),
        F.avg("pm25").alias("day_mean"),
        F.max_by("pm25", "hour_no").alias("last_value"),
        *(F.avg(name).alias(name) for name in ("temp_c", "humidity", "speed_ms")),
    )
    station_window = Window.partitionBy("station_id").orderBy("day")
    window_columns = {
        "level": F.avg("day_mean").over(station_window),
        "earlier_value": F.lag("last_value").over(station_window),
        "last_week": F.collect_list("hourly").over(station_window.rangeBetween(-6, 0)),
        "week_before": F.first("hourly").over(station_window.rangeBetween(-6, -6)),
        "day_after": F.first("hourly").over(station_window.rangeBetween(1, 1)),
    }
    horizon_columns = {
        "target_hour": period_start_from_number(
            f"{latest_hour} + 24 * day + horizon", HOUR
        ),
        "actual": F.expr("day_after[horizon - 1]"),
        "baseline": F.expr(
            "coalesce(try_element_at(array_compact(slice(hourly, 1, horizon)), -1), earlier_value)"
        ),
        "same_hours": F.expr(
            "array_compact(transform(last_week, values -> values[horizon - 1]))"
        ),
    }
    return (
        daily.withColumn(
            "hourly",
            F.expr("transform(sequence(0, 23), slot -> try_element_at(by_slot, slot))"),
        )
        .withColumns(window_columns)
        .withColumn("horizon", F.expr("explode(sequence(1, 24))"))
        .withColumns(horizon_columns)
        .withColumn(
            "usual",
            F.expr(
                "try_divide(aggregate(same_hours, 0D, (sum, it) -> sum + it), size(same_hours))"
            ),
        )
        .withColumns(calendar_features("target_hour"))
        .selectExpr(
            *("station_id", "day", "horizon", "target_hour", "actual", "baseline"),
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )


def _fit_and_predict(train: DataFrame, inputs: DataFrame) -> DataFrame:
    """Fit on ``train`` and add a ``prediction`` to ``inputs``, clipped to the range of the training labels."""
    min_label, max_label = train.agg(F.min("actual"), F.max("actual")).first()
    if min_label is None:
        return inputs.withColumn("prediction", F.col("baseline"))
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    model = LinearRegression(labelCol="actual", regParam=0.01, solver="normal").fit(
        assembler.transform(train)
    )
    clipped = F.greatest(F.least("prediction", F.lit(max_label)), F.lit(min_label))
    return model.transform(assembler.transform(inputs)).withColumn(
        "prediction", clipped
    )
