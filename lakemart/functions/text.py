"""Title normal form.

Spark has no Unicode normalisation expression, so the NFC step runs as an
Arrow-batched pandas UDF: a per-value helper inside ordinary Spark tasks.
The UDF is built inside a function so that it is shipped to Python workers
by value and needs no installed copy of this package there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _title_normalizers():
    import re
    import unicodedata

    spaces = re.compile(r"\s+")

    def normal_form(title: str | None) -> str | None:
        """NFC form, lower-cased, trimmed, inner white-space runs made one space."""
        if title is None:
            return None
        return spaces.sub(" ", unicodedata.normalize("NFC", title).lower()).strip()

    @pandas_udf(T.StringType())
    def normalize(titles: pd.Series) -> pd.Series:
        return titles.map(normal_form, na_action="ignore")

    return normal_form, normalize


title_normal_form, _normalize_titles = _title_normalizers()


def normalize_title(c: str | Column) -> Column:
    return _normalize_titles(F.col(c) if isinstance(c, str) else c)
