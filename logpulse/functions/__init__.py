"""Column expressions for access-log fields. All of them run in the JVM."""
