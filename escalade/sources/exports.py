"""Facts encoded in export file paths.

Export files are laid out as
``<root>/support.escalation_report/<yyyyMMdd>/EscalationExport_pNN_<stamp>_<suffix>[.avro]``
where the root is a plain folder or an ``hdfs://host`` URI and the stamp is
``yyyyMMddHHmmssSSS``.  These functions read the day, the suffix and the
file time back from the path column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from escalade.functions.timestamps import parse_compact_millis, parse_date

EXPORT_FOLDER = "support.escalation_report"
# File-name suffixes of the exports: the main export and the early partial one.
FINAL_SUFFIX = "_XFR_FINAL"
PARTIAL_SUFFIX = "_XFR"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def export_day_text(path: Column | str, folder: str = EXPORT_FOLDER) -> Column:
    """The eight-digit folder name after ``<folder>/``, as text (NULL if absent)."""
    pattern = "/" + folder.replace(".", r"\.") + r"/(\d{8})/"
    extracted = F.regexp_extract(_col(path), pattern, 1)
    return F.when(extracted != "", extracted)


def export_day(path: Column | str, folder: str = EXPORT_FOLDER) -> Column:
    """The export day read as a date."""
    return parse_date(export_day_text(path, folder), "yyyyMMdd")


def file_name(path: Column | str) -> Column:
    """The last path segment."""
    return F.substring_index(_col(path), "/", -1)


def export_suffix(path: Column | str) -> Column:
    """``_XFR_FINAL`` or ``_XFR`` from the file name, ignoring a final ``.avro``."""
    stem = F.regexp_replace(file_name(path), r"\.avro$", "")
    return (
        F.when(stem.endswith(F.lit(FINAL_SUFFIX)), F.lit(FINAL_SUFFIX))
        .when(stem.endswith(F.lit(PARTIAL_SUFFIX)), F.lit(PARTIAL_SUFFIX))
    )


def file_stamp_time(path: Column | str) -> Column:
    """The run of exactly 17 digits in the file name, read as UTC ``yyyyMMddHHmmssSSS``."""
    stamp = F.regexp_extract(file_name(path), r"(?<!\d)(\d{17})(?!\d)", 1)
    return parse_compact_millis(stamp)
