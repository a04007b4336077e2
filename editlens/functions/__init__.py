"""Column expressions shared by load jobs and reports."""
