"""Schemas of the landing feed and of the bronze, silver and gold layers."""

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

# Trip fields as a delivered CSV file carries them: all text.
TRIP_CSV = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("origin_coord", T.StringType()),
    T.StructField("destination_coord", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("datasource", T.StringType()),
])

TRIP_FIELDS = [f.name for f in TRIP_CSV.fields]

# One row per delivered line: the CSV fields plus the file and its arrival.
LANDING = T.StructType(TRIP_CSV.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

LANDING_FIELDS = [f.name for f in LANDING.fields]

BRONZE = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("origin_coord", T.StringType()),
    T.StructField("destination_coord", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("datasource", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

SILVER_TRIPS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("origin_coord", T.StringType()),
    T.StructField("destination_coord", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("datasource", T.StringType()),
    T.StructField("origin", POINT),
    T.StructField("destination", POINT),
    T.StructField("week_start", T.DateType()),
])

ROUTE_COUNTS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("origin_coord", T.StringType()),
    T.StructField("destination_coord", T.StringType()),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("trips", T.LongType()),
])

# The typed route table (gold).
ROUTES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("origin", POINT),
    T.StructField("destination", POINT),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("trips", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("batch_id", T.StringType()),
])

ROUTE_FIELDS = [f.name for f in ROUTES.fields]

STAGING = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("origin_coord", T.StringType()),
    T.StructField("destination_coord", T.StringType()),
    T.StructField("time_of_day", T.StringType()),
    T.StructField("trips", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("staged_at", T.TimestampType()),
])
