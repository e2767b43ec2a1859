"""Row-level helpers that take and return Spark SQL expression strings.

The tables are wide, and SQL strings need one JVM call per column whereas `Column` objects need one
per operator. Escape names with `sql.quote_identifier` and values with `sql.literal`.
"""
