"""Derived weather indices, bands and rounding, all as native Column expressions.

T, R, V and P below are a day's mean temperature (deg C), relative humidity
(%), wind speed (km/h) and precipitation (mm).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Exact decimal type for measurements: every reading carries at most a few
# decimals, so casting to this type and averaging gives the exact mean. 28
# digits in front of the point hold any broken reading too; what even they
# don't hold counts as missing.
EXACT = "decimal(34,6)"


def exact(col: Column) -> Column:
    return col.try_cast(EXACT)


def round_half_up(col: Column, places: int) -> Column:
    """Round a decimal half away from zero, then return a double."""
    return F.round(col, places).cast("double")


def round_half_even(col: Column, places: int) -> Column:
    """Round a decimal half to even, then return a double."""
    return F.bround(col, places).cast("double")


def exact_mean(col: Column) -> Column:
    """Mean of the non-null values of a measurement, computed in decimal.

    Inputs carry at most six decimals, so the sum is exact; Spark keeps ten
    decimals of the quotient, which decides rounding to 1 or 2 places
    correctly for any group under 20,000 values (a day holds at most 24
    hourly readings, a city history a few thousand days).
    """
    return F.avg(exact(col))


def numpy_round(col: Column, places: int) -> Column:
    """Round a float the way NumPy does: half to even on the scaled double."""
    scale = float(10 ** places)
    return F.rint(col * scale) / scale


def temp_range(max_t: Column, min_t: Column) -> Column:
    """Daily temperature range, exact, rounded half to even to 2 places."""
    return F.bround(exact(max_t) - exact(min_t), 2).cast("double")


# Coefficients of the nine-term heat-index polynomial in T (deg C) and R (%):
# constant, T, R, T*R, T^2, R^2, T^2*R, T*R^2, T^2*R^2.
HEAT_INDEX_COEFFICIENTS = (
    -8.78469475556, 1.61139411, 2.33854883889, -0.14611605,
    -0.012308094, -0.016424828, 0.002211732, 0.00072546, -0.000003582,
)


def heat_index(t: Column, r: Column) -> Column:
    """Heat index (deg C) from the nine-term polynomial, 1 place, half to even.

    The polynomial is applied at every temperature, with no validity range:
    7.1 deg C at 73% gives 44.1. NULL when T or R is NULL, or so far off that
    the value has over 18 digits.
    """
    c = HEAT_INDEX_COEFFICIENTS
    value = (F.lit(c[0]) + c[1] * t + c[2] * r + c[3] * t * r + c[4] * t * t + c[5] * r * r
             + c[6] * t * t * r + c[7] * t * r * r + c[8] * t * t * r * r)
    return F.bround(value.try_cast("decimal(30,12)"), 1).cast("double")


def _clip_0_100(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0).cast(EXACT)), F.lit(100).cast(EXACT))


def comfort_score(t: Column, r: Column, v: Column) -> Column:
    """Mean of three clipped comfort terms, exact, 1 place half to even.

    Terms: 100-4|T-22|, 100-2|R-50| and 100-3|V-10|, each clipped to
    [0, 100]. ``least``/``greatest`` skip NULLs, so a missing input is
    guarded explicitly: any NULL input gives a NULL score.
    """
    tt = _clip_0_100(F.lit(100) - F.lit(4) * F.abs(exact(t) - 22))
    rr = _clip_0_100(F.lit(100) - F.lit(2) * F.abs(exact(r) - 50))
    vv = _clip_0_100(F.lit(100) - F.lit(3) * F.abs(exact(v) - 10))
    score = F.bround((tt + rr + vv) / 3, 1).cast("double")
    return F.when(t.isNull() | r.isNull() | v.isNull(), F.lit(None).cast("double")).otherwise(score)


def weather_severity(p: Column, v: Column) -> Column:
    """Severity level 0-4; the first matching rule wins and NULLs match none."""
    return (F.when((p > 20) & (v > 60), 4)
            .when(v > 50, 3)
            .when(p > 15, 2)
            .when(p > 5, 1)
            .otherwise(0)).cast("int")


SEVERITY_LABELS = ["Normal", "Light", "Moderate", "Severe", "Extreme"]


def severity_label(level: Column) -> Column:
    return F.get(F.array(*[F.lit(s) for s in SEVERITY_LABELS]), level)


def band(value: Column, bounds: list[float]) -> Column:
    """How many of ``bounds`` the value reaches (lower bounds inclusive).

    NULL in gives NULL out.
    """
    total = None
    for b in bounds:
        step = F.when(value >= b, 1).otherwise(0)
        total = step if total is None else total + step
    return F.when(value.isNull(), F.lit(None)).otherwise(total).cast("int")


# Band edges the dashboard colours by.
CURRENT_TEMP_BANDS = [10, 20, 32, 38]
DAILY_TEMP_BANDS = [18, 28, 35]
COMFORT_BANDS = [40, 70]
HEAT_INDEX_BANDS = [32, 40]


def error_band(abs_error: Column) -> Column:
    """0 when the absolute error is at most 1 degree, 1 when at most 2, else 2."""
    return (F.when(abs_error.isNull(), F.lit(None))
            .when(abs_error <= 1, 0).when(abs_error <= 2, 1).otherwise(2)).cast("int")


def prediction_errors(pred: Column, actual: Column) -> dict[str, Column]:
    """Rounded error and the within-1 and within-2 degree flags.

    The flags are judged on the rounded error, so an error of 1.004 counts as
    within one degree.
    """
    error = numpy_round(pred - actual, 2)
    abs_error = F.abs(error)
    return {
        "error": error,
        "abs_error": abs_error,
        "within_1deg": (abs_error <= 1).cast("int"),
        "within_2deg": (abs_error <= 2).cast("int"),
    }
