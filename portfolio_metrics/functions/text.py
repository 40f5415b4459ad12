"""Text cleaning for lookup keys and indicator codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word that stands in for a missing level in the joined lookup key.
MISSING_LEVEL_WORD = "default_value"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_level(c: Column | str) -> Column:
    """Lower-cased, trimmed of spaces at both ends; NULL stays NULL."""
    return F.trim(F.lower(_col(c)))


def clean_key_part(c: Column | str, default: str = MISSING_LEVEL_WORD) -> Column:
    """Normalized value, with NULL replaced by a default word; '' stays ''."""
    return F.coalesce(normalize_level(_col(c).cast("string")), F.lit(default))


def composite_key(cols: Sequence[Column | str], sep: str = "|", default: str = MISSING_LEVEL_WORD) -> Column:
    """One text key joining the cleaned parts with a separator."""
    return F.concat_ws(sep, *[clean_key_part(c, default) for c in cols])


def yes_no_flag(c: Column | str) -> Column:
    """Y/N indicator to 1/0, ignoring case and outer spaces; anything else is NULL."""
    v = F.upper(F.trim(_col(c)))
    return F.when(v == "Y", F.lit(1)).when(v == "N", F.lit(0)).cast("int")


def normalize_text(c: Column | str, default: str = MISSING_LEVEL_WORD) -> Column:
    """Lower-cased and trimmed text with NULL replaced by a default word (a joined-key part)."""
    return clean_key_part(c, default)
