"""Column expressions for catalogue data. All use built-in Spark functions and run in the JVM."""
