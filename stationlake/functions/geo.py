"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    conv,
    cos,
    floor,
    lit,
    pmod,
    radians,
    shiftleft,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")

_BITS_PER_AXIS = 20


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any input is null."""
    lat_a, lon_a, lat_b, lon_b = map(radians, (lat_a, lon_a, lat_b, lon_b))
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_M * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def to_ecef(lat: Column, lon: Column) -> Column:
    """Convert to an ECEF struct (x, y, z) in metres, which is continuous at the poles and the antimeridian."""
    lat, lon = radians(lat), radians(lon)
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return struct(
        *(
            (EARTH_RADIUS_M * component).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        )
    )


def chord_distance_m(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two ECEF positions. It is monotonic in great-circle distance."""
    return sqrt(sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES))


def z_order_key(position: Column, cell_m: float) -> Column:
    """Return the Z-order (Morton) key of a position's grid cell. The grid wraps every 2^20 cells per axis."""

    def spread_bits(axis: str) -> Column:
        cell = pmod(floor(position[axis] / cell_m), lit(1 << _BITS_PER_AXIS))
        # Parsing the binary digits as octal spaces them three bits apart, ready for interleaving.
        return conv(F.bin(cell), 8, 10).cast("bigint")

    return sum(shiftleft(spread_bits(axis), shift) for shift, axis in enumerate(AXES))
