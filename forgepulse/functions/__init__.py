"""Column expressions that need no shuffle or Python UDF and are independent of the session time zone."""
