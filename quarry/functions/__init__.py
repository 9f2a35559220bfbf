"""Column expressions: text, dates, numbers and arrays, all native Spark functions."""
