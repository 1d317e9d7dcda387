"""Column expressions shared by all operators. They are built-ins only and run in the JVM."""
