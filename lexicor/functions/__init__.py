"""Column expressions: decoding, paths, tokens and number formatting.

Each function takes and returns a :class:`pyspark.sql.Column`, so the work runs
inside the JVM and inside whole-stage code generation where Spark supports it.
"""
