"""Readable sizes and fixed-width report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE_UNITS = ["B", "KB", "MB", "GB", "TB"]


def size_text(size: Column) -> Column:
    """'N/A' for NULL; else divide by 1024 while strictly above 1024 (at most four times), one decimal and a unit.

    The quotients are exact binary fractions, so rounding ties are exactly .x5 values; `bround`
    rounds those half-to-even as C's printf does, and `%.1f` then prints the rounded value.
    """
    s = size.cast("double")
    level = (
        F.when(s <= 1024, 0)
        .when(s / 1024 <= 1024, 1)
        .when(s / F.lit(1024.0 ** 2) <= 1024, 2)
        .when(s / F.lit(1024.0 ** 3) <= 1024, 3)
        .otherwise(4)
    )
    value = s / F.pow(F.lit(1024.0), level)
    unit = F.element_at(F.array(*[F.lit(u) for u in SIZE_UNITS]), level + 1)
    return F.when(size.isNull(), F.lit("N/A")).otherwise(F.format_string("%.1f %s", F.bround(value, 1), unit))


def short_size(size: Column) -> Column:
    """Compact size style: bytes as an integer below 1024, else one decimal with K, M, G or T."""
    s = size.cast("double")
    level = (
        F.when(s < 1024, 0)
        .when(s < 1024.0 ** 2, 1)
        .when(s < 1024.0 ** 3, 2)
        .when(s < 1024.0 ** 4, 3)
        .otherwise(4)
    )
    unit = F.element_at(F.array(*[F.lit(u) for u in ["", "K", "M", "G", "T"]]), level + 1)
    value = s / F.pow(F.lit(1024.0), level)
    return (
        F.when(size.isNull(), F.lit(None).cast("string"))
        .when(level == 0, size.cast("bigint").cast("string"))
        .otherwise(F.concat(F.format_string("%.1f", F.bround(value, 1)), unit))
    )


def _cell(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def cut_path(path: Column, width: int = 50) -> Column:
    """Paths longer than `width` characters become their first width-3 characters plus '...'."""
    p = _cell(path)
    return F.when(F.char_length(p) > width, F.concat(F.substring(p, 1, width - 3), F.lit("..."))).otherwise(p)


def catalog_text_line(stage: Column, path: Column, type_: Column, hash_: Column, size_txt: Column) -> Column:
    """Fixed-width report line: stage 20, path 50 (cut), type 12, hash 32 left-aligned; size 10 right-aligned."""
    blanks = lambda value, width: F.repeat(F.lit(" "), F.greatest(F.lit(width) - F.char_length(value), F.lit(0)))
    left = [(_cell(stage), 20), (cut_path(path), 50), (_cell(type_), 12), (_cell(hash_), 32)]
    size = _cell(size_txt)
    return F.concat_ws(" ", *[F.concat(value, blanks(value, width)) for value, width in left], F.concat(blanks(size, 10), size))


def utc_wall_clock(ts: Column, session_zone: str) -> Column:
    """A timestamp's wall-clock time in UTC as TIMESTAMP_NTZ, whatever the session time zone is.

    Formatting or taking the date of the result gives UTC values, which formatting the timestamp itself
    would not outside a UTC session.
    """
    return F.convert_timezone(F.lit(session_zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
