"""Column expressions shared by the readers and operators; all run inside the JVM."""
