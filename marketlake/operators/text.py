"""Text normalisation for review messages and city names.

Spark has no Unicode normalisation function, so the normalisation itself is a vectorised pandas
UDF (one Arrow batch at a time, Python's ``unicodedata``); splitting, counting and ranking stay in
Spark's own functions.

The UDF bodies are defined inside the functions that build them. That makes Spark ship their code
to the Python workers by value, so executors need only the standard library and pandas, not this
package.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Everything that is not a letter or a digit separates terms.
TERM_SEPARATOR = r"[^\p{L}\p{N}]+"


def nfkc_lower(text: Column) -> Column:
    """Unicode NFKC form, lower-cased: composed and decomposed accents become equal."""

    def normalise(texts: pd.Series) -> pd.Series:
        import unicodedata

        return texts.map(lambda t: unicodedata.normalize("NFKC", t).lower(), na_action="ignore")

    return F.pandas_udf(normalise, T.StringType())(text)


def folded_name(text: Column) -> Column:
    """A spelling-insensitive key: accents removed, lower case, single spaces, trimmed."""

    def fold(texts: pd.Series) -> pd.Series:
        import unicodedata

        def one(t: str) -> str:
            decomposed = unicodedata.normalize("NFKD", t)
            stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return " ".join(stripped.lower().split())

        return texts.map(one, na_action="ignore")

    return F.pandas_udf(fold, T.StringType())(text)


def terms(text: Column, min_length: int = 2) -> Column:
    """Distinct terms of a normalised text: split at non-letters and non-digits, short ones
    dropped."""
    parts = F.split(text, TERM_SEPARATOR)
    return F.array_distinct(F.filter(parts, lambda t: F.length(t) >= min_length))
