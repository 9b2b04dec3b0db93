"""Column expressions for safe casting, JSON, money and time. All run inside the JVM."""
