"""Column expressions. Each runs in the JVM and documents its null handling."""
