"""Column-level functions: each takes and returns a :class:`pyspark.sql.Column`."""
