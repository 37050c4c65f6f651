"""Column expressions for text, times, JSON and archive paths, all evaluated in the JVM."""
