"""Reading result tables, landed CSV lines and CSV files; writing result tables."""
