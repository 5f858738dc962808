"""Column expressions for JSON, timestamps, money, text and coordinates. All of them run in the JVM."""
