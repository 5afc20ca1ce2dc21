"""Estimate the metered tariff from trip data by least-squares regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, covar_pop, lit, sqrt, substring, when

from tripmill.models.durations import filter_plausible_trips
from tripmill.operators.columns import union_all
from tripmill.sources.dataset import read_taxi_tables, normalize_datetime_columns

METERED_RATE_CODE = 1
MIN_TRAINING_ROWS = 30

# Relative tolerances below which a variance or the covariance determinant is treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-11


def fit_tariffs(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Fit `fare_amount = base_fare + per_mile * trip_distance + per_minute * minutes` within each group.

    The normal equations are solved in closed form from centred moments, so all groups are fitted in a
    single aggregation. The coefficients and `rmse` are null where the solution is not unique.
    """
    variables = {"d": "trip_distance", "m": "minutes", "f": "fare_amount"}
    moments = trips.groupBy(*group_cols).agg(
        count("*").alias("training_rows"),
        *(avg(column).alias(name) for name, column in variables.items()),
        *(
            covar_pop(variables[a], variables[b]).alias(a + b)
            for a, b in ("dd", "mm", "ff", "dm", "df", "mf")
        ),
    )
    mean_d, mean_m, mean_f, var_d, var_m, var_f, cov_dm, cov_df, cov_mf = map(
        col, ("d", "m", "f", "dd", "mm", "ff", "dm", "df", "mf")
    )
    determinant = var_d * var_m - cov_dm * cov_dm
    is_full_rank = (
        (var_d > _ZERO_VARIANCE_TOLERANCE * mean_d * mean_d)
        & (var_m > _ZERO_VARIANCE_TOLERANCE * mean_m * mean_m)
        & (determinant > _COLLINEARITY_TOLERANCE * var_d * var_m)
    )
    slope_numerators = {
        "per_mile": var_m * cov_df - cov_dm * cov_mf,
        "per_minute": var_d * cov_mf - cov_dm * cov_df,
    }
    fitted = moments.withColumns(
        {
            name: when(is_full_rank, numerator / determinant)
            for name, numerator in slope_numerators.items()
        }
    )
    per_mile, per_minute = map(col, slope_numerators)
    mse = var_f - per_mile * cov_df - per_minute * cov_mf
    return fitted.select(
        *group_cols,
        "training_rows",
        (mean_f - per_mile * mean_d - per_minute * mean_m).alias("base_fare"),
        per_mile,
        per_minute,
        when(mse < 0, 0.0).otherwise(sqrt(mse)).alias("rmse"),
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare and the per-mile and per-minute rates for each service and source file year."""
    trips = union_all(
        filter_plausible_trips(normalize_datetime_columns(raw_df))
        .filter((col("ratecodeid") == METERED_RATE_CODE) & (col("fare_amount") > 0))
        .select(
            lit(service).alias("service_type"),
            substring("file_month", 1, 4).cast("int").alias("file_year"),
            "trip_distance",
            "minutes",
            "fare_amount",
        )
        for service, raw_df in read_taxi_tables(spark, data_dir).items()
    )
    return fit_tariffs(trips, "service_type", "file_year").filter(
        col("training_rows") >= MIN_TRAINING_ROWS
    )
