"""Column -> Column functions: trip time, calendar keys, points and areas."""

from routelake.functions.spatial import (grid_index, in_box, parse_point, parse_ring,
                                         point_in_ring, valid_point)
from routelake.functions.temporal import (calendar_year, hour_of_day, iso_week, iso_year,
                                          minute_of_day, normalize_time_of_day, parse_trip_time,
                                          to_minute, time_of_day, trip_date, utc_date, week_start)
from routelake.functions.text import normalize_label

__all__ = [
    "calendar_year", "grid_index", "hour_of_day", "in_box", "iso_week", "iso_year",
    "minute_of_day", "normalize_label", "normalize_time_of_day", "parse_point", "parse_ring",
    "parse_trip_time", "point_in_ring", "time_of_day", "to_minute", "trip_date", "utc_date",
    "valid_point", "week_start",
]
