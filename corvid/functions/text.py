"""String expressions for file names and label values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def clean_label(c: Column | str) -> Column:
    """A label as a comparable class name: surrounding white space removed, lower case."""
    return F.lower(strip_ws(c))


def basename(c: Column | str) -> Column:
    return F.substring_index(col_(c), "/", -1)


def drop_extension(c: Column | str) -> Column:
    """File name without its final extension (the last '.' and after)."""
    return F.regexp_replace(col_(c), r"\.[^.]*$", "")


def batch_split(batch: Column | str) -> Column:
    """'train' for data_batch_* files, 'test' for test_batch, else null."""
    b = col_(batch)
    return (F.when(b.startswith("data_batch_"), F.lit("train"))
            .when(b == F.lit("test_batch"), F.lit("test")))


def non_empty(c: Column | str) -> Column:
    x = col_(c)
    return x.isNotNull() & (x != F.lit(""))
