"""Name normalisation for matching athlete names written different ways."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text(s: str | None) -> str | None:
    """NFC, full lower-casing, each white-space run to one space, trimmed."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


@pandas_udf(StringType())
def _normalize(names: pd.Series) -> pd.Series:
    return names.map(lambda s: normalize_text(s) if isinstance(s, str) else None)


def normalize_name(c: Column | str) -> Column:
    """Normalised form of a name (see :func:`normalize_text`).

    Spark SQL has no Unicode normalisation, so this is an Arrow-batched
    helper; apply it to distinct names, not to every raw row.
    """
    return _normalize(F.col(c) if isinstance(c, str) else c)


# White space as :func:`normalize_text` knows it.
_SPACE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def normalize_written(c: Column) -> Column:
    """Normalised form of any text (see :func:`normalize_text`), without Python workers.

    For columns of whole texts, of which few repeat. Composing characters is
    left to the ICU library that Spark itself brings along."""
    composed = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(c, F.lit("")), F.lit(False))
    return F.when(c.isNotNull(), F.trim(F.regexp_replace(F.lower(composed), _SPACE, " ")))
