"""Text normalization of location and condition names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def _normalize(text: str | None) -> str | None:
    if text is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", text).strip()).lower()


@F.pandas_udf(StringType())
def normalize_name(texts: pd.Series) -> pd.Series:
    """Unicode NFC, trimmed, runs of white space made one space, lower-cased.

    Spark has no Unicode normalization function, so this runs in Python on
    Arrow batches; callers apply it to distinct names, not to every record.
    """
    return texts.map(_normalize, na_action="ignore")


def squeeze_lower(text: Column) -> Column:
    """Trimmed, runs of white space made one space, lower-cased (no Unicode normalization)."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def trim_lower(text: Column) -> Column:
    """Trimmed of surrounding white space and lower-cased; inner spaces stay."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
