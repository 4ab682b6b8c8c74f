"""Column expressions shared by the operators and jobs; all run inside the JVM."""
