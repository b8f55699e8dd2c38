"""Column expressions shared by operators; all stay inside Spark's JVM expression engine."""
