"""Column expressions that use only Spark built-in functions, so evaluation stays in the JVM."""
