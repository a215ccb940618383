"""Column expressions for text, money, dates and display. All of them run inside the JVM."""
