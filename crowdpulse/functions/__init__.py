"""Column expressions applied to whole tables; none of them leaves the JVM."""
