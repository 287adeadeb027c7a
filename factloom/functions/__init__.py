"""Column expressions for ids, datetimes, strings, JSON and typed values. All of them run natively in the JVM."""
