"""Column expressions. All are built-ins, so they run in the JVM under any time zone."""
