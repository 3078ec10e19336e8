"""Per-date linear regression of the daily maximum temperature on elevation and latitude."""

from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, pandas_udf, struct

from stationlake.analytics.temperature import filter_plausible_maxima
from stationlake.functions.numbers import to_hundredths

_FIT_COLUMNS = ("intercept_c", "c_per_km", "c_per_degree_lat", "r_squared")
# The fit uses scaled integers: (e)levation in centimetres, (l)atitude in millionths of a degree and
# (t)emperature in hundredths of a degree.
_PER_KM = 100_000
_PER_DEGREE = 1_000_000
_PER_CELSIUS = 100


def fit_lapse_rates(
    days: DataFrame, municipalities: DataFrame, min_places: int = 5
) -> DataFrame:
    """Fit maximum temperature on elevation and latitude by least squares per date. Singular fits are null.

    Spark aggregates each date into ten exact sums. Solving the normal equations in rational arithmetic
    distinguishes a singular system from an ill-conditioned one, which no floating-point tolerance can do.
    """
    points_df = (
        filter_plausible_maxima(days)
        .where(isnotnull("elevation_m"))
        .join(municipalities.select("municipality_id", "lat"), "municipality_id")
        .select(
            "weather_date",
            to_hundredths(col("elevation_m")).alias("e"),
            (col("lat") * _PER_DEGREE).cast("bigint").alias("l"),
            to_hundredths(col("temperature_max_c")).alias("t"),
        )
    )
    terms = {name: col(name) for name in "elt"}
    terms |= {
        a + b: col(a) * col(b) for a, b in combinations_with_replacement("elt", 2)
    }
    sums = struct(
        count("*").alias("n"),
        *(
            F.sum(term.cast("decimal(28,0)")).alias(name)
            for name, term in terms.items()
        ),
    )

    @pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def solve_udf(sums_pdf: pd.DataFrame) -> pd.DataFrame:
        fits = [
            _solve_least_squares({name: int(total) for name, total in row.items()})
            for row in sums_pdf.to_dict("records")
        ]
        return pd.DataFrame(fits, columns=_FIT_COLUMNS, dtype=float)

    return (
        points_df.groupBy("weather_date")
        .agg(sums.alias("sums"))
        .where(col("sums.n") >= min_places)
        .select(
            "weather_date",
            col("sums.n").alias("places"),
            solve_udf("sums").alias("fit"),
        )
        .select("weather_date", "places", "fit.*")
    )


def _solve_least_squares(sums: dict[str, int]) -> tuple[Fraction | None, ...]:
    ee, el, ll, et, lt, tt = (
        sums["n"] * sums[a + b] - sums[a] * sums[b]
        for a, b in "ee el ll et lt tt".split()
    )
    determinant = ee * ll - el * el
    if determinant == 0:
        return None, None, None, None
    elevation_coef = Fraction(et * ll - lt * el, determinant)
    latitude_coef = Fraction(lt * ee - et * el, determinant)
    intercept = (
        sums["t"] - elevation_coef * sums["e"] - latitude_coef * sums["l"]
    ) / sums["n"]
    return (
        intercept / _PER_CELSIUS,
        elevation_coef * _PER_KM / _PER_CELSIUS,
        latitude_coef * _PER_DEGREE / _PER_CELSIUS,
        (elevation_coef * et + latitude_coef * lt) / tt if tt else None,
    )
