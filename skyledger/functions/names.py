"""Name normalization for matching regardless of case or Unicode form."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def casefold_key(name: Column | str) -> Column:
    """Build a match key that ignores only case and Unicode normalization form (canonical caseless matching).

    Spark's collations are too loose: they also equate digits from different scripts, for example.
    Deduplicate the names before applying this UDF.
    """

    @arrow_udf("string")
    def fold(names: pa.Array) -> pa.Array:
        keys = (
            value and normalize("NFD", normalize("NFD", value).casefold())
            for value in names.tolist()
        )
        return pa.array(keys, pa.string())

    return fold(name)
