"""Column expressions shared by the scans, sinks and jobs (all JVM-side built-ins)."""
