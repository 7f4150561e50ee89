"""Entity resolution jobs for customers and merchants that have multiple IDs or names."""
