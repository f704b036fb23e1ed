"""Text keys, e-mail keys and flag tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: Column | str) -> Column:
    """Compare form of declared text keys: upper-cased, trailing blanks removed.

    No collation is declared for the tables, so case is ignored on purpose;
    leading blanks still count.
    """
    return F.upper(F.rtrim(_col(c)))


def norm_email(c: Column | str) -> Column:
    """E-mail match key: surrounding blanks removed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def is_set(c: Column | str) -> Column:
    """A flag is set when it is non-null and non-zero (an amount or a 2 counts).

    Never null: a null flag is simply not set.
    """
    c = _col(c)
    return F.coalesce(c != F.lit(0), F.lit(False))
