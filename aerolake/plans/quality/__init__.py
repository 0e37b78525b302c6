"""Data quality checks, quarantine and profiling."""
