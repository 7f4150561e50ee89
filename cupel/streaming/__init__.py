"""Streaming versions of the batch loads, which resume after a restart without losing or duplicating rows."""
