"""Column expressions that work on any table and stay inside generated JVM code."""
