"""Column expressions that run inside Spark's JVM (no Python per row), plus the small
HTML helper used by the page extraction jobs."""
