"""Hash keys derived from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, to_json

# Preserve null fields, and serialize timestamps at full precision regardless of the session time zone.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def hash_key(*values: Column) -> Column:
    """Return a deterministic 64-character hex key that identifies the combination of ``values``.

    The key is the SHA-256 of the JSON object ``{"1": first, "2": second, ...}``. Column names are
    ignored, null differs from the empty string, and ``(ab, c)`` differs from ``(a, bc)``.
    """
    positional_cols = [
        value.alias(str(position)) for position, value in enumerate(values, start=1)
    ]
    return sha2(to_json(struct(*positional_cols), _LOSSLESS_JSON_OPTIONS), 256)
