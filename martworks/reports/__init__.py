"""Read-only reports on sales, customers, data quality and past runs."""
