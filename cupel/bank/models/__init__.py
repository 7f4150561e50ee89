"""Machine learning jobs built on the silver tables."""
