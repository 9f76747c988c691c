"""Text and numeric helpers used to build match keys, codes and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(s: Column | str) -> Column:
    """Match key of a name: lower case with every space character removed.

    Only U+0020 is removed; tabs and other white space are kept.
    """
    return F.lower(F.replace(_col(s), F.lit(" "), F.lit("")))


def region_substring(s: Column | str) -> Column:
    """Characters 4 and 5 of a region code, e.g. the state of ``US-CA``."""
    return F.substring(_col(s), 4, 2)


def sentinel_to_null(c: Column | str, sentinel=0) -> Column:
    """Turn a placeholder value into NULL."""
    return F.nullif(_col(c), F.lit(sentinel))


def is_blank(c: Column | str) -> Column:
    """True when a text value is NULL or empty."""
    col = _col(c)
    return col.isNull() | (col == F.lit(""))


def non_blank(c: Column | str) -> Column:
    """True when a text value is neither NULL nor empty."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(""))


def rounded_ratio(part: Column | str, total: Column | str, digits: int = 2) -> Column:
    """Share of a total rounded half up; NULL when the total is 0 or NULL."""
    return F.round(F.try_divide(_col(part), _col(total)), digits)


def hash_key(session_id: Column | str, start_time: Column | str) -> Column:
    """Lower-case hex MD5 of the session id text followed by ``yyyy-MM-dd HH:mm:ss``.

    NULL if either part is NULL (``concat``, unlike ``concat_ws``, propagates NULL).
    """
    return F.md5(
        F.concat(
            _col(session_id).cast("string"),
            F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss"),
        )
    )


def row_key(*cols: Column | str) -> Column:
    """Repeatable 32-character key from several columns joined with a separator."""
    return F.md5(F.concat_ws("|", *[F.coalesce(_col(c).cast("string"), F.lit("\\N")) for c in cols]))


def single_json_object(line: Column) -> Column:
    """The line as a ``VARIANT`` if it is exactly one JSON object, else NULL.

    The JSON parser stops after the first value and ignores what follows. As the first member of
    an array with a known second and last one, the object must be followed by nothing.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"#end"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == "#end") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    value = F.try_variant_get(pair, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)
