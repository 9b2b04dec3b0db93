"""Fit each temperature sensor's daily cycle and count outlier readings.

The model is ``a + b sin x + c cos x``, where x runs from 0 to 2 pi over each UTC day. The least
squares fit needs only means and covariances, which Spark aggregates partially in each task, so a
sensor's readings never have to be collected into one partition.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    covar_pop,
    expr,
    greatest,
    hypot,
    lit,
    pmod,
    sin,
    sqrt,
    unix_micros,
    var_pop,
)

from tallyhouse.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div
from tallyhouse.functions.parsing import is_finite, read_number
from tallyhouse.operators.frames import compute_once, project, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize, materialize_as_table

# A sensor needs readings in this many distinct hours of the day for a well-determined fit.
MIN_HOURS_COVERED = 12

# An outlier's absolute residual exceeds both this multiple of the RMSE and the minimum in degrees.
OUTLIER_RMSE_MULTIPLIER = 3
MIN_OUTLIER_THRESHOLD = 0.001


def fit_daily_cycle(reports: DataFrame) -> DataFrame:
    """Return each sensor's fitted ``baseline``, ``amplitude``, RMSE and outlier count."""
    readings = materialize(_extract_readings(reports))
    residual = expr("value - a - b * sin - c * cos")
    threshold = greatest(
        OUTLIER_RMSE_MULTIPLIER * col("error"), lit(MIN_OUTLIER_THRESHOLD)
    )
    return aggregate_by(
        lookup(
            readings, materialize_as_table(_fit_coefficients(readings)), ["entity_id"]
        ),
        ["entity_id"],
        reading_count=count("*"),
        baseline=F.max("a"),
        amplitude=hypot(F.max("b"), F.max("c")),
        rmse=sqrt(avg(residual * residual)),
        outlier_count=count_if(F.abs(residual) > threshold),
    )


def _extract_readings(reports: DataFrame) -> DataFrame:
    temperatures = reports.filter(col("entity_id").endswith("_temperature"))
    time_of_day = pmod(unix_micros("at"), lit(MICROS_PER_DAY))
    angle = time_of_day / MICROS_PER_DAY * math.tau
    return project(
        compute_once(temperatures, value=read_number("state")).filter(
            is_finite("value")
        ),
        "entity_id",
        "value",
        hour=floor_div(time_of_day, MICROS_PER_HOUR).cast("int"),
        sin=sin(angle),
        cos=cos(angle),
    )


def _fit_coefficients(readings: DataFrame) -> DataFrame:
    """Solve for the coefficients by Cramer's rule; derive ``error`` from the residual variance."""
    moments = aggregate_by(
        readings,
        ["entity_id"],
        hours=expr("bit_count(bit_or(shiftleft(1, hour)))"),
        mean_s=avg("sin"),
        mean_c=avg("cos"),
        mean_v=avg("value"),
        ss=var_pop("sin"),
        cc=var_pop("cos"),
        vv=var_pop("value"),
        sc=covar_pop("sin", "cos"),
        sv=covar_pop("sin", "value"),
        cv=covar_pop("cos", "value"),
    )
    return moments.filter(col("hours") >= MIN_HOURS_COVERED).selectExpr(
        "entity_id",
        "(sv * cc - cv * sc) / (ss * cc - sc * sc) AS b",
        "(cv * ss - sv * sc) / (ss * cc - sc * sc) AS c",
        "mean_v - b * mean_s - c * mean_c AS a",
        "sqrt(greatest(vv - b * sv - c * cv, 0)) AS error",
    )
