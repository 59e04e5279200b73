"""Column expressions that decode raw text records; all run inside the JVM."""
