"""Data quality checks and reports on the inputs: missing values, dropped rows and drop reasons."""
