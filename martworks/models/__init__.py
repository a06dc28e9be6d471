"""The shop's warehouse models as pure DataFrame functions: staging, marts, history and data quality checks."""
