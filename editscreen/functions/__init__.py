"""Column expressions that take column names, run in the JVM and support both batch and streaming queries."""
