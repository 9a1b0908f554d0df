"""Versioned records: latest rows per key, enrichment, recoding and defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escalade.functions.timestamps import parse_month_first_date
from escalade.operators.skew import replicate_dimension

#: Tasks over which the rows of one key are spread.
SALT_BUCKETS = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def recode(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """CASE recoding on exact text: listed values map, all others (NULL too) get ``default``."""
    expr = None
    for source, target in mapping.items():
        cond = _col(c) == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def recode_status(c: Column | str = "Status") -> Column:
    """The report's status: ``Closed`` only for the exact text ``Closed``, else ``Opened``."""
    return recode(c, {"Closed": "Closed"}, "Opened")


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL by a default per column; empty and other values stay."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(v)) for name, v in defaults.items()})


def parse_constant_spec(spec: str) -> list[tuple[str, str]]:
    """Parse ``name|value,name|value``; the value ``''`` means the empty string."""
    pairs = []
    for item in spec.split(","):
        if not item.strip():
            continue
        if "|" not in item:
            raise ValueError(f"constant column spec item {item!r} has no '|'")
        name, value = item.split("|", 1)
        name = name.strip()
        if not name:
            raise ValueError(f"constant column spec item {item!r} has no name")
        pairs.append((name, "" if value == "''" else value))
    return pairs


def add_constant_columns(df: DataFrame, spec: str) -> DataFrame:
    """Add one literal text column per ``name|value`` pair of ``spec``."""
    return df.withColumns({name: F.lit(value) for name, value in parse_constant_spec(spec)})


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    version: Column | str,
    buckets: int = SALT_BUCKETS,
    salt_col: str | None = None,
) -> DataFrame:
    """Keep every row at its key's greatest version, ties and repeated rows included.

    Rows with a NULL key or NULL version are dropped first.  ``version`` is
    compared as given: raw text compares as text, so malformed text that
    sorts highest wins.

    Rows are ranked within key and salt, where the salt follows the input
    partition.  The rank limit already runs before the shuffle, so a key with
    many versions ships a handful of rows, and a key with many tied latest
    rows spreads over ``buckets`` tasks.  What is left is compared with the
    key's maximum, which comes from a pass over key and version only.

    ``salt_col`` keeps the salt under that name, for a next join on the same key.
    """
    key_cols = _keys(keys)
    salt = salt_col or "__salt"
    rows = df.withColumn("__version", _col(version)).dropna(subset=[*key_cols, "__version"])
    best = rows.groupBy(*key_cols).agg(F.max("__version").alias("__best"))
    salted = rows.withColumn(salt, F.pmod(F.spark_partition_id(), F.lit(buckets)))
    window = Window.partitionBy(*key_cols, salt).orderBy(F.col("__version").desc())
    leading = salted.withColumn("__rank", F.rank().over(window)).where("__rank = 1")
    latest = leading.join(replicate_dimension(best, buckets, salt), [*key_cols, salt]).where("__version >= __best")
    return latest.select(*df.columns, *([salt_col] if salt_col else []))


def left_enrich(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    cols: Sequence[str],
) -> DataFrame:
    """Attach chosen lookup columns by an exact-key left join.

    Unmatched rows stay with NULL lookup columns; a key repeated in the
    lookup repeats the row.
    """
    key_cols = _keys(keys)
    return df.join(lookup.select(*key_cols, *cols), key_cols, "left")


def group_max(df: DataFrame, keys: str | Sequence[str], c: str, alias: str | None = None) -> DataFrame:
    """Maximum of the raw column per key; text compares as text."""
    return df.groupBy(*_keys(keys)).agg(F.max(c).alias(alias or c))


def group_max_date(
    df: DataFrame, keys: str | Sequence[str], c: str, parse=parse_month_first_date, alias: str | None = None
) -> DataFrame:
    """Latest date per key after parsing the text, so the maximum is chronological."""
    return df.groupBy(*_keys(keys)).agg(F.max(parse(F.col(c))).alias(alias or c))
