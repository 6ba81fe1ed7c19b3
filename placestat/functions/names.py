"""Repairing names that were decoded wrongly or padded on their way."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Any character that doesn't stand for a single byte.
WIDE = r"[^\x{00}-\x{FF}]"


def clean_name(name: Column) -> Column:
    """A name as it was meant.

    UTF-8 text read in a one-byte encoding shows each byte as a character.  Where
    all characters of a name stand for bytes and these are valid UTF-8, the name
    becomes the text that they encode, once only.  Blanks at both ends go.
    """
    as_bytes = F.encode(F.regexp_replace(name, WIDE, "?"), "ISO-8859-1")
    meant = F.when(~name.rlike(WIDE), F.try_validate_utf8(as_bytes.cast("string")))
    return F.trim(F.coalesce(meant, name))
