"""Geospatial expressions for coordinates in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

EARTH_RADIUS_MILES = 3958.8


class Point(NamedTuple):
    """The latitude and longitude column names of a point."""

    latitude: str
    longitude: str

    def in_range(self) -> Column:
        """Check that latitude and longitude are within their valid ranges."""
        return col(self.latitude).between(-90, 90) & col(self.longitude).between(
            -180, 180
        )

    def is_valid(self) -> Column:
        """Check that the coordinates are in range and not (0, 0), which devices send without a GPS fix."""
        return self.in_range() & (
            (col(self.latitude) != 0) | (col(self.longitude) != 0)
        )

    def miles_to(self, other: "Point") -> Column:
        """Return the haversine distance to another point, in miles."""
        lat1 = radians(self.latitude)
        lat2 = radians(other.latitude)
        sin_half_dlat = sin((lat2 - lat1) / 2)
        sin_half_dlon = sin((radians(other.longitude) - radians(self.longitude)) / 2)
        haversine = (
            sin_half_dlat * sin_half_dlat
            + cos(lat1) * cos(lat2) * sin_half_dlon * sin_half_dlon
        )
        return (
            2
            * EARTH_RADIUS_MILES
            * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
        )


PICKUP = Point("pickup_latitude", "pickup_longitude")
DROPOFF = Point("dropoff_latitude", "dropoff_longitude")
