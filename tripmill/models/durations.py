"""Predict trip duration from features available at pickup time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, hour, least, lit, weekday

from tripmill.functions.times import DatetimeLike, in_window, seconds_between
from tripmill.sources.dataset import read_raw_trips
from tripmill.workspace import checkpoint, materialize

# Records outside these bounds are treated as meter or clock errors.
MAX_MILES = 100
MIN_MINUTES, MAX_MINUTES = 1.0, 180.0

# Smoothing priors: added to both the actual and the expected minutes to shrink each factor towards 1.
HOUR_PRIOR_MINUTES = 100.0
ROUTE_PRIOR_MINUTES = 1000.0

_ROUTE_KEYS = ["pulocationid", "dolocationid"]
_HOUR_KEYS = ["weekend", "hour"]


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Add the duration as `minutes` and keep the raw trips whose distance and duration are within bounds."""
    with_duration = trips.withColumn(
        "minutes", seconds_between(col("pickup_datetime"), col("dropoff_datetime")) / 60
    )
    miles = col("trip_distance")
    return with_duration.filter(
        (miles > 0)
        & (miles < MAX_MILES)
        & col("minutes").between(MIN_MINUTES, MAX_MINUTES)
    )


@dataclass(frozen=True)
class DurationModel:
    """Trip duration model: `(fixed_minutes + minutes_per_mile * distance) * hour_factor * route_factor`."""

    fixed_minutes: float
    minutes_per_mile: float
    hour_factors: DataFrame
    route_factors: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit on the output of `filter_plausible_trips` in two column-pruned scans: by hour, then by route."""
        trips = _with_hour_features(trips)
        miles = col("trip_distance")
        minutes = col("minutes")
        terms = {
            "n": lit(1.0),
            "x": miles,
            "y": minutes,
            "xx": miles * miles,
            "xy": miles * minutes,
        }
        hourly_sums = checkpoint(
            trips.groupBy(*_HOUR_KEYS).agg(
                *(F.sum(term).alias(name) for name, term in terms.items())
            )
        )
        intercept, slope = _fit_nonnegative_line(
            *hourly_sums.agg(*map(F.sum, terms)).first()
        )
        hour_factor = _smoothed_ratio(
            col("y"), intercept * col("n") + slope * col("x"), HOUR_PRIOR_MINUTES
        )
        hour_factors = materialize(
            hourly_sums.select(*_HOUR_KEYS, hour_factor.alias("hour_factor"))
        )
        expected = (intercept + slope * miles) * col("hour_factor")
        route_factor = _smoothed_ratio(
            F.sum(minutes), F.sum(expected), ROUTE_PRIOR_MINUTES
        )
        route_factors = materialize(
            trips.join(hour_factors, _HOUR_KEYS)
            .groupBy(*_ROUTE_KEYS)
            .agg(route_factor.alias("route_factor"))
        )
        return cls(intercept, slope, hour_factors, route_factors)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_minutes`. Hours and routes not seen in training default to a factor of 1."""
        with_factors = (
            _with_hour_features(trips)
            .join(self.hour_factors, _HOUR_KEYS, "left")
            .join(self.route_factors, _ROUTE_KEYS, "left")
            .fillna(1.0, ["hour_factor", "route_factor"])
        )
        base_minutes = self.fixed_minutes + self.minutes_per_mile * col("trip_distance")
        minutes = base_minutes * col("hour_factor") * col("route_factor")
        clamped = least(greatest(minutes, lit(MIN_MINUTES)), lit(MAX_MINUTES))
        return with_factors.select(*trips.columns, clamped.alias("predicted_minutes"))


def trip_duration_model(
    spark: SparkSession, data_dir: str, *, cutoff: DatetimeLike = "2025-11-01"
) -> DataFrame:
    """Train on yellow taxi trips before `cutoff` and predict the durations of the remaining trips."""
    trips = filter_plausible_trips(read_raw_trips(spark, data_dir, "yellow"))
    model = DurationModel.fit(trips.filter(in_window("pickup_datetime", None, cutoff)))
    holdout = trips.filter(
        in_window("pickup_datetime", cutoff, None)
    ).withColumnRenamed("minutes", "actual_minutes")
    return model.predict(
        holdout.select(
            "pickup_datetime", *_ROUTE_KEYS, "trip_distance", "actual_minutes"
        )
    )


def _with_hour_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"weekend": weekday("pickup_datetime") >= 5, "hour": hour("pickup_datetime")}
    )


def _smoothed_ratio(
    actual_minutes: Column, expected_minutes: Column, prior_minutes: float
) -> Column:
    return (actual_minutes + prior_minutes) / (expected_minutes + prior_minutes)


def _fit_nonnegative_line(
    n: float | None, x: float, y: float, xx: float, xy: float
) -> tuple[float, float]:
    """Compute the least-squares intercept and slope from sums, clamped so that neither is negative."""
    if not n:
        return MIN_MINUTES, 0.0
    centred_xx = xx - x * x / n
    slope = (
        min(max((xy - x * y / n) / centred_xx, 0.0), y / x) if centred_xx > 0 else 0.0
    )
    return (y - slope * x) / n, slope
