"""Column expressions. Each function takes column names or SQL expressions and runs in the JVM."""
