"""Column expressions. All are built-in Spark functions, so they run in generated JVM code."""
