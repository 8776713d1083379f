"""Text fragments shared by the reference SQL of the queries.

The reference SQL states, in plain DuckDB SQL over the raw tables, what a
query returns; the tests compare each query with it. DuckDB divides
decimals in floating point, so exact means are rounded here with integer
arithmetic on values scaled by 10^6.
"""

from __future__ import annotations


def scaled_sum(col: str) -> str:
    return f"sum(CAST(round({col} * 1000000) AS HUGEINT))"


def mean_half_up(col: str, places: int) -> str:
    """Exact mean of ``col`` rounded half away from zero, as a double."""
    s = scaled_sum(col)
    d = f"(count({col}) * {10 ** (6 - places)})"
    return (f"CASE WHEN count({col}) = 0 THEN NULL ELSE "
            f"sign({s}) * ((2 * abs({s}) + {d}) // (2 * {d})) / {10 ** places}.0 END")


def half_even_of(scaled: str, divisor: str, places: int) -> str:
    """Round scaled/divisor (integers) half to even at ``places``, as a double."""
    q = f"(abs({scaled}) // {divisor})"
    r = f"(abs({scaled}) % {divisor})"
    return (f"sign({scaled}) * ({q} + CASE WHEN 2 * {r} > {divisor} THEN 1 "
            f"WHEN 2 * {r} = {divisor} THEN {q} % 2 ELSE 0 END) / {10 ** places}.0")


def mean_half_even(col: str, places: int) -> str:
    """Exact mean of ``col`` rounded half to even, as a double."""
    s = scaled_sum(col)
    d = f"(count({col}) * {10 ** (6 - places)})"
    return f"CASE WHEN count({col}) = 0 THEN NULL ELSE {half_even_of(s, d, places)} END"


# Typed, complete readings: the silver columns before hourly dedup.
TYPED_SELECT = """
    SELECT city, country, latitude, longitude, timezone, temperature_c, feels_like_c,
           temp_min_c, temp_max_c, CAST(humidity AS INTEGER) AS humidity, pressure_hpa,
           CAST(cloud_cover_pct AS INTEGER) AS cloud_cover_pct,
           CAST(visibility_m AS INTEGER) AS visibility_m, precipitation_mm, rain_mm,
           precip_sum_mm, wind_speed_kmh, CAST(wind_direction_deg AS INTEGER) AS wind_direction_deg,
           wind_gusts_kmh, wind_max_kmh, CAST(weather_code AS INTEGER) AS weather_code,
           weather_desc, uv_index, uv_index_max, sunrise, sunset,
           TRY_CAST(crawled_at AS TIMESTAMP) AS crawled_at, ingested_at,
           CAST(TRY_CAST(crawled_at AS TIMESTAMP) AS DATE) AS date,
           CAST(hour(TRY_CAST(crawled_at AS TIMESTAMP)) AS INTEGER) AS hour
    FROM readings
    WHERE city IS NOT NULL AND temperature_c IS NOT NULL
"""

SILVER_COLUMN_LIST = """city, country, latitude, longitude, timezone, temperature_c, feels_like_c,
       temp_min_c, temp_max_c, humidity, pressure_hpa, cloud_cover_pct, visibility_m,
       precipitation_mm, rain_mm, precip_sum_mm, wind_speed_kmh, wind_direction_deg,
       wind_gusts_kmh, wind_max_kmh, weather_code, weather_desc, uv_index, uv_index_max,
       sunrise, sunset, crawled_at, ingested_at, date, hour"""


def _tie_break(columns: list[str], descending: bool) -> str:
    """Order by every remaining column, as Spark orders structs (NULL lowest)."""
    suffix = "DESC NULLS LAST" if descending else "ASC NULLS FIRST"
    return ", ".join(f"{c} {suffix}" for c in columns)


_SILVER_NAMES = [c.strip() for c in SILVER_COLUMN_LIST.replace("\n", " ").split(",")]
_SILVER_REST = [c for c in _SILVER_NAMES if c not in ("city", "date", "hour", "crawled_at", "ingested_at")]

# Silver: the earliest reading of each city and UTC clock hour; rows tied on
# both clocks are told apart by their remaining columns.
SILVER_CTE = f"""
typed AS ({TYPED_SELECT}),
silver AS (
    SELECT {SILVER_COLUMN_LIST} FROM typed
    QUALIFY row_number() OVER (PARTITION BY city, date, hour
                               ORDER BY crawled_at, ingested_at, {_tie_break(_SILVER_REST, False)}) = 1
)"""

# The newest silver row of each city.
LATEST_ORDER = f"crawled_at DESC, ingested_at DESC, {_tie_break(_SILVER_REST + ['date', 'hour'], True)}"

DAILY_COLUMN_LIST = """city, country, date, avg_temp_c, max_temp_c, min_temp_c, avg_feels_like_c,
       avg_humidity, avg_pressure_hpa, avg_wind_speed_kmh, max_wind_speed_kmh, avg_cloud_pct,
       avg_precipitation_mm, avg_uv_index, sample_count"""

# Fresh daily summaries from silver.
DAILY_CTE = SILVER_CTE + f""",
daily AS (
    SELECT city, country, date,
           {mean_half_up('temperature_c', 2)} AS avg_temp_c,
           round(max(temperature_c), 2) AS max_temp_c,
           round(min(temperature_c), 2) AS min_temp_c,
           {mean_half_up('feels_like_c', 2)} AS avg_feels_like_c,
           {mean_half_up('humidity', 1)} AS avg_humidity,
           {mean_half_up('pressure_hpa', 1)} AS avg_pressure_hpa,
           {mean_half_up('wind_speed_kmh', 2)} AS avg_wind_speed_kmh,
           round(max(wind_speed_kmh), 2) AS max_wind_speed_kmh,
           {mean_half_up('cloud_cover_pct', 1)} AS avg_cloud_pct,
           {mean_half_up('precipitation_mm', 2)} AS avg_precipitation_mm,
           {mean_half_up('uv_index', 1)} AS avg_uv_index,
           count(*) AS sample_count
    FROM silver GROUP BY city, country, date
)"""

_DAILY_NAMES = [c.strip() for c in DAILY_COLUMN_LIST.replace("\n", " ").split(",")]
# Order choosing the fullest row of a city-day; remaining ties by the other columns.
FULLEST_ORDER = _tie_break([c for c in _DAILY_NAMES if c not in ("city", "date", "sample_count")], True)

# Stored daily table accumulated with fresh days: fullest count wins, fresh wins ties.
HISTORY_CTE = DAILY_CTE + f""",
history AS (
    SELECT {DAILY_COLUMN_LIST} FROM (
        SELECT *, 1 AS fresh FROM daily
        UNION ALL BY NAME
        SELECT *, 0 AS fresh FROM day_archive
    )
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY sample_count DESC, fresh DESC,
                               {FULLEST_ORDER}) = 1
)"""


def comfort_sql(t: str, r: str, v: str) -> str:
    """Comfort score: mean of three clipped terms in exact decimals, 1 place half to even."""
    def term(x: str, weight: int, centre: int) -> str:
        return f"greatest(0, least(100, 100 - {weight} * abs(CAST({x} AS DECIMAL(18,6)) - {centre})))"
    total = f"({term(t, 4, 22)} + {term(r, 2, 50)} + {term(v, 3, 10)})"
    return (f"CASE WHEN {t} IS NULL OR {r} IS NULL OR {v} IS NULL THEN NULL "
            f"ELSE CAST(round_even({total} * 10 / 3, 0) / 10 AS DOUBLE) END")


def heat_index_sql(t: str, r: str) -> str:
    return (f"round_even((-8.78469475556 + 1.61139411 * {t} + 2.33854883889 * {r} - 0.14611605 * {t} * {r}"
            f" - 0.012308094 * {t} * {t} - 0.016424828 * {r} * {r} + 0.002211732 * {t} * {t} * {r}"
            f" + 0.00072546 * {t} * {r} * {r} - 0.000003582 * {t} * {t} * {r} * {r}) * 10, 0) / 10")


def severity_sql(p: str, v: str) -> str:
    return (f"CAST(CASE WHEN {p} > 20 AND {v} > 60 THEN 4 WHEN {v} > 50 THEN 3 WHEN {p} > 15 THEN 2 "
            f"WHEN {p} > 5 THEN 1 ELSE 0 END AS INTEGER)")


CITY_ORDER = "OVER (PARTITION BY city ORDER BY date, country NULLS FIRST)"


def _frame(n: int) -> str:
    return f"OVER (PARTITION BY city ORDER BY date, country NULLS FIRST ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


def features_cte(source: str) -> str:
    """``feat``: the 44-column feature table over the daily table ``source``."""
    return f""",
feat AS (
    SELECT {DAILY_COLUMN_LIST},
           CAST(month(date) AS INTEGER) AS month, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
           CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
           CAST(quarter(date) AS INTEGER) AS quarter, CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
           sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
           sin(2 * pi() * dayofyear(date) / 365) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365) AS doy_cos,
           lag(avg_temp_c, 1) {CITY_ORDER} AS temp_lag1, lag(avg_temp_c, 2) {CITY_ORDER} AS temp_lag2,
           lag(avg_temp_c, 3) {CITY_ORDER} AS temp_lag3, lag(avg_temp_c, 7) {CITY_ORDER} AS temp_lag7,
           lag(avg_humidity, 1) {CITY_ORDER} AS humidity_lag1, lag(avg_humidity, 2) {CITY_ORDER} AS humidity_lag2,
           lag(avg_humidity, 3) {CITY_ORDER} AS humidity_lag3, lag(avg_humidity, 7) {CITY_ORDER} AS humidity_lag7,
           avg(avg_temp_c) {_frame(3)} AS temp_roll_mean_3d, avg(avg_temp_c) {_frame(7)} AS temp_roll_mean_7d,
           coalesce(stddev_samp(avg_temp_c) {_frame(3)}, 0.0) AS temp_roll_std_3d,
           coalesce(stddev_samp(avg_temp_c) {_frame(7)}, 0.0) AS temp_roll_std_7d,
           sum(avg_precipitation_mm) {_frame(3)} AS precip_roll_sum_3d,
           sum(avg_precipitation_mm) {_frame(7)} AS precip_roll_sum_7d,
           CAST(round_even(CAST(max_temp_c AS DECIMAL(18,6)) - CAST(min_temp_c AS DECIMAL(18,6)), 2) AS DOUBLE)
               AS temp_range,
           {heat_index_sql('avg_temp_c', 'avg_humidity')} AS heat_index,
           {comfort_sql('avg_temp_c', 'avg_humidity', 'avg_wind_speed_kmh')} AS comfort_score,
           {severity_sql('avg_precipitation_mm', 'avg_wind_speed_kmh')} AS weather_severity,
           lead(avg_temp_c, 1) {CITY_ORDER} AS target_next_temp
    FROM {source}
)"""


MODEL_INPUT_LIST = """avg_temp_c, avg_feels_like_c, avg_humidity, avg_pressure_hpa, avg_wind_speed_kmh,
       max_wind_speed_kmh, avg_cloud_pct, avg_precipitation_mm, avg_uv_index, temp_range, heat_index,
       comfort_score, weather_severity, month_sin, month_cos, doy_sin, doy_cos, day_of_week, is_weekend,
       quarter, temp_lag1, temp_lag2, temp_lag3, temp_lag7, humidity_lag1, humidity_lag3,
       temp_roll_mean_3d, temp_roll_mean_7d, temp_roll_std_3d, temp_roll_std_7d, precip_roll_sum_3d,
       precip_roll_sum_7d"""

# Labelled rows of the fresh feature table, and their train/test split:
# the date at row quantile 0.8 unless that leaves no test row, then the
# last fifth of rows in (city, date) order.
MATRIX_CTE = DAILY_CTE + features_cte("daily") + f""",
tm AS (SELECT city, country, date, {MODEL_INPUT_LIST}, target_next_temp FROM feat
       WHERE target_next_temp IS NOT NULL),
tm_n AS (SELECT count(*) AS n FROM tm),
tm_ordered AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i FROM tm),
tm_cut AS (SELECT date AS cutoff FROM tm_ordered
           WHERE i = (SELECT CAST(round_even(0.8 * (n - 1), 0) AS BIGINT) FROM tm_n)),
tm_main AS (SELECT *, CASE WHEN date <= (SELECT cutoff FROM tm_cut) THEN 'train' ELSE 'test' END AS split
            FROM tm),
tm_fallback AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY city, date, country NULLS FIRST)
                                    > (SELECT n - greatest(1, floor(0.2 * n)) FROM tm_n)
                               THEN 'test' ELSE 'train' END AS split FROM tm),
tm_split AS (SELECT * FROM tm_main WHERE (SELECT count(*) FROM tm_main WHERE split = 'test') > 0
             UNION ALL
             SELECT * FROM tm_fallback WHERE (SELECT count(*) FROM tm_main WHERE split = 'test') = 0)"""
