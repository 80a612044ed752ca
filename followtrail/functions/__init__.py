"""Column expressions for JSON, text and time. All of them run inside the JVM."""
