"""Text cleaning and tokenising expressions (all JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters removed around values: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c, strip: bool = True) -> Column:
    """Empty text becomes NULL; with ``strip`` surrounding white space is removed first."""
    v = strip_ws(c) if strip else _col(c)
    return F.nullif(v, F.lit(""))


def blank_to_null_all(df, cols=None, strip: bool = False):
    """Apply :func:`blank_to_null` to every string column (or to ``cols``)."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    targets = [c for c in (cols or df.columns) if c in string_cols]
    return df.withColumns({c: blank_to_null(c, strip) for c in targets})


def concat_names(*cols, sep: str = " ") -> Column:
    """Join parts with ``sep``; NULL when any part is NULL (display names)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def parse_base10_long(c) -> Column:
    """Text of decimal digits (after stripping white space) as bigint, else NULL.

    ``try_cast`` accepts only optionally signed ASCII digits that fit a bigint; the sign
    check narrows that to plain digits without a regular expression."""
    v = strip_ws(c)
    signed = v.startswith("+") | v.startswith("-")
    return F.when(~signed, v.try_cast("bigint"))


def split_tokens(c, sep: str = " ") -> Column:
    """Split at every occurrence of ``sep``; empty tokens between separators are kept."""
    return F.split(_col(c), _regex_quote(sep), -1)


def letter_words(c) -> Column:
    """Maximal runs of Unicode letters, digits and underscore that are made only of ASCII
    letters (so 'café' and 'x2' give no word)."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"[\p{L}\p{N}_]+"), 0)
    return F.filter(runs, lambda w: w.rlike(r"^[A-Za-z]+$"))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def recode(c, mapping: dict[str, str]) -> Column:
    """``c`` with each value that equals a key of ``mapping``, ignoring case, replaced; others stay."""
    pairs = [F.lit(v) for key, value in mapping.items() for v in (key.lower(), value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.lower(_col(c))), _col(c)) if pairs else _col(c)


def is_email(c) -> Column:
    """Whether the text has the form name@host.domain, without white space."""
    return _col(c).rlike(r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z")
