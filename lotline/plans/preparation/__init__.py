"""End-to-end jobs that transform the three raw tables into scaled training and test files."""
