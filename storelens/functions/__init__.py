"""Column expressions shared by many jobs; all of them run inside the JVM."""
