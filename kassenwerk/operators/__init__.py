"""Table jobs: landing, cleansing, staging, dimensions, serving, profiling, checks."""
