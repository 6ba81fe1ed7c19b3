"""Name folding for gazetteer matching.

Spark SQL has no Unicode normalisation function, so the fold runs as an
Arrow-batched pandas UDF.  Jobs apply it to *distinct* names only, which
keeps the Python work proportional to the vocabulary, not to the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_name(text: str | None) -> str | None:
    """NFKD-decompose, drop combining marks, lower-case, trim both ends."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.lower().strip()


@F.pandas_udf(T.StringType())
def fold_name_udf(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")
