"""Distance and bearing between two points given in degrees.

Results are null if a coordinate is null or not finite. Coordinates are not range-checked.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371

# The eight compass sectors, clockwise from north.
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


class Point(NamedTuple):
    """A position in degrees, as two column names or SQL expressions."""

    latitude: str
    longitude: str


def trip_endpoint(prefix: str) -> Point:
    """Return the coordinate columns of a trip's ``pickup`` or ``dropoff`` point."""
    return Point(f"{prefix}_latitude", f"{prefix}_longitude")


PICKUP = trip_endpoint("pickup")
DROPOFF = trip_endpoint("dropoff")


def has_finite_coordinates(*points: Point) -> Column:
    """Return true if all coordinates are finite, otherwise false or null."""
    checks = [
        f"abs({coordinate}) < double('inf')" for point in points for coordinate in point
    ]
    return F.expr(" AND ".join(checks))


def haversine_km(start: Point = PICKUP, end: Point = DROPOFF) -> Column:
    """Compute the great-circle distance in kilometres."""
    return F.when(has_finite_coordinates(start, end), _great_circle_km(start, end))


def manhattan_km(start: Point = PICKUP, end: Point = DROPOFF) -> Column:
    """Compute the Manhattan distance: a north-south plus an east-west leg, both from ``start``.

    The east-west leg uses the start latitude, so swapping the endpoints can change the result.
    """
    north_south = _great_circle_km(start, Point(end.latitude, start.longitude))
    east_west = _great_circle_km(start, Point(start.latitude, end.longitude))
    return F.when(has_finite_coordinates(start, end), north_south + east_west)


def bearing(start: Point = PICKUP, end: Point = DROPOFF) -> Column:
    """Compute the initial bearing in degrees.

    North is 0, east 90, south 180 and west -90. Identical points give 0.
    """
    lat1, lat2, delta_lon = _to_radians(start, end)
    east = f"sin({delta_lon}) * cos({lat2})"
    north = f"cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_lon})"
    return F.when(
        has_finite_coordinates(start, end), F.expr(f"degrees(atan2({east}, {north}))")
    )


def compass_sector(heading: Column) -> Column:
    """Bucket a heading into a 45-degree compass sector; boundaries go to the next one clockwise."""
    index = F.pmod(F.floor((heading + 22.5) / 45), F.lit(len(COMPASS_SECTORS)))
    return F.get(F.lit(list(COMPASS_SECTORS)), index.cast("int"))


def _to_radians(start: Point, end: Point) -> tuple[str, str, str]:
    """Return SQL expressions for both latitudes and the longitude difference, in radians."""
    delta_lon = f"(radians({end.longitude}) - radians({start.longitude}))"
    return f"radians({start.latitude})", f"radians({end.latitude})", delta_lon


def _great_circle_km(start: Point, end: Point) -> Column:
    lat1, lat2, delta_lon = _to_radians(start, end)
    lat_term = f"pow(sin(({lat2} - {lat1}) / 2), 2)"
    lon_term = f"cos({lat1}) * cos({lat2}) * pow(sin({delta_lon} / 2), 2)"
    # Rounding error can push the sum just outside [0, 1], where sqrt or asin returns NaN.
    clamped = f"least(greatest({lat_term} + {lon_term}, 0), 1)"
    return F.expr(f"{2 * EARTH_RADIUS_KM} * asin(sqrt({clamped}))")
