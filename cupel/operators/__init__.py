"""DataFrame operators for columns, rows, nested data, history tracking and data skew."""
