"""Business reporting jobs built on the silver tables."""
