"""Data quality: checks that return failing rows, check suites and table profiling."""
