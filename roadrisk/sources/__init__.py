"""Readers and writers: paginated JSON, CSV snapshots, published tables, reports and JDBC."""
