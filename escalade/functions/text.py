"""Text helpers used by the reports and the salting recipes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unsalt_key(c: Column | str, dtype: str | None = None) -> Column:
    """Recover a key from ``key_salt`` text by removing only the last ``_digits``."""
    key = F.regexp_replace(_col(c), r"_\d+$", "")
    return key if dtype is None else key.try_cast(dtype)


def decimal_number(c: Column | str) -> Column:
    """Read plain decimal text such as ``12`` or ``12.0`` as a double; else NULL."""
    text = _col(c)
    return F.when(text.rlike(r"\A[+-]?\d+(\.\d+)?\z"), text.try_cast("double"))


def json_object(text: Column, fields: StructType) -> Column:
    """The fields of a text that holds one JSON object and nothing else; NULL for any other text.

    The text is read as the first element of an array whose second is a mark made from the text's
    hash.  Whatever else the text holds, a bracket that closes the array early included, moves the mark or leaves it out.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    marked = StructType([*fields.fields, StructField("__end", StringType())])
    mark = F.xxhash64(text).cast("string")
    found = F.from_json(F.concat(F.lit("["), text, F.lit(',{"__end":"'), mark, F.lit('"}]')), ArrayType(marked), strict)
    return F.when((F.size(found) == 2) & (F.get(found, 1)["__end"] == mark), F.get(found, 0))
