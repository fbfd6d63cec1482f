"""Coordinates and distances on a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from lotline.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def unit_vector(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Return x, y and z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    lat = radians(latitude)
    lng = radians(longitude)
    return cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance: exactly 0 for equal coordinates, null if any is null."""

    def haversine(a: ColumnOrName, b: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(b) - as_column(a)) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_angle = haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(hav_angle)), sqrt(F.abs(1 - hav_angle)))
    )
