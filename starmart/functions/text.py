"""Text normalization for comparisons that ignore case, accents and extra spaces.

Spark has no Unicode normalization function, so that step uses a pandas UDF. The UDFs are nested
functions so that executors can run them without the library installed.
"""

from collections.abc import Callable
from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from starmart.functions import ColumnOrName


def _strip_accents(text: ColumnOrName, fold_case: Callable[[str], str]) -> Column:
    """Apply NFD normalization and ``fold_case``, then remove all non-spacing marks."""

    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: fold_case(normalize("NFD", value)), na_action="ignore"
        )

    return regexp_replace(decompose(text), r"\p{Mn}+", "")


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, strip its accents and collapse repeated spaces."""
    return regexp_replace(trim(_strip_accents(name, str.lower)), " {2,}", " ")


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into case-folded, accent-free alphanumeric tokens, preserving order."""
    # Uppercasing first also folds letters such as the dotless i.
    folded = _strip_accents(text, lambda value: value.upper().casefold())
    return regexp_extract_all(folded, lit(r"[\p{L}\p{N}]+"), 0)
