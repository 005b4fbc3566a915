"""Column expressions used across operators; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def seconds_of_day(c: str | Column) -> Column:
    """Seconds since midnight of a zero-padded ``HH:MM:SS`` text time."""
    t = _col(c)
    return (F.substring(t, 1, 2).cast("int") * 3600
            + F.substring(t, 4, 2).cast("int") * 60
            + F.substring(t, 7, 2).cast("int"))


def task_block(c: str | Column) -> Column:
    """The block of a task title: the shortest non-empty prefix directly followed
    by a digit (``CPP3_x`` gives ``CPP``, ``C10_y`` gives ``C``); null if none."""
    return F.nullif(F.regexp_extract(_col(c), r"(?s)^(.+?)[0-9]", 1), F.lit(""))


def percent_half_up(k: str | Column, n: str | Column) -> Column:
    """``k`` of ``n`` as a whole percent rounded half up, in integers:
    ``(200k + n) div (2n)``; null when ``n`` is 0."""
    k, n = _col(k).cast("long"), _col(n).cast("long")
    num = k * 200 + n
    den = n * 2
    # Both operands are non-negative, so floor division is exact integer division.
    return F.when(n > 0, ((num - num % den) / den).cast("int"))


def percent_truncated(k: str | Column, n: str | Column) -> Column:
    """``100k div n`` with integer division; null when ``n`` is 0."""
    k, n = _col(k).cast("long"), _col(n).cast("long")
    num = k * 100
    return F.when(n > 0, ((num - num % n) / n).cast("int"))


def fraction(k: str | Column, n: str | Column) -> Column:
    """``k / n`` as a double; null when ``n`` is 0."""
    k, n = _col(k), _col(n)
    return F.when(n > 0, k.cast("double") / n.cast("double"))


def as_text(c: str | Column) -> Column:
    """A key value as decimal or plain text."""
    return _col(c).cast("string")
