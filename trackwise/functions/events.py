"""Predicates on the event columns of a log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_event(col: Column, name: str) -> Column:
    """True when the event code or name equals ``name`` exactly.

    Case, spaces and Unicode count: ``Page_View`` and ``page_view `` are other events. The
    comparison is a plain equality, so it is pushed into the Parquet scan.
    """
    return col == F.lit(name)
