"""Data quality checks that report findings as rows and never fail a load."""
