"""Column expressions composed of Spark built-in functions, so evaluation stays in the JVM."""
