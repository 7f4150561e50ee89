"""Entity resolution: matching and merging records that refer to the same person."""
