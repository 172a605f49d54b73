"""Column expressions for the string formats in racing data. All run natively in the JVM."""
