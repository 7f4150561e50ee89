"""Jobs that clean one aspect of a table and return the result without writing it."""
