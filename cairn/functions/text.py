"""Text folding for spotting spelling variants of the same name.

Spark has no Unicode normalisation function, so folding is a vectorised (Arrow-batched) Pandas
UDF.  Callers apply it to *distinct* texts after aggregating, never to every row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions with the job, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(text: str | None) -> str | None:
    """Composed form, surrounding blanks removed, lower case, combining marks removed."""
    if text is None:
        return None
    composed = unicodedata.normalize("NFC", text).strip().lower()
    decomposed = unicodedata.normalize("NFD", composed)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text` over a column of text."""
    return texts.map(fold_text, na_action="ignore")
