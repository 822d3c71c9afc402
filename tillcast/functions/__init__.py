"""Column expressions. Everything here runs in the JVM and triggers no job."""
