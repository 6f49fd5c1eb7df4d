"""Typed readers and writers: trip logs, zone-hour exports, weather, tables, CSV, JDBC."""
