"""Column expressions that take and return Columns and are evaluated in the JVM."""
