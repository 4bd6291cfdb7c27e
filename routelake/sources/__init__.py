"""Readers and writers: landing files, Parquet layers, JSON export, JDBC."""

from routelake.sources.landing import first_deliveries, load_trips, read_landing, read_landing_csv, table_path
from routelake.sources.layers import (export_json, read_evolving, read_layer, register_views,
                                      write_clustered, write_layer, write_routes)

__all__ = [
    "export_json", "first_deliveries", "load_trips", "read_evolving", "read_landing",
    "read_landing_csv", "read_layer", "register_views", "table_path", "write_clustered",
    "write_layer", "write_routes",
]
