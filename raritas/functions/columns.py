"""Column expressions shared by the catalog jobs.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ordinal class codes of the rarity label, in code order.
RARITY_CODES = {
    "common": 0,
    "uncommon": 1,
    "rare": 2,
    "mythic": 3,
    "special": 4,
    "bonus": 5,
}

#: Characters a file-system safe name keeps: Unicode letters and digits,
#: space, underscore, hyphen and the star used in collector numbers.
SAFE_NAME_PATTERN = r"[^\p{L}\p{N} _\-★]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_name(c: str | Column) -> Column:
    """Keep letters, digits, ' ', '_', '-' and '★'; strip trailing spaces."""
    return F.rtrim(F.regexp_replace(col_(c), SAFE_NAME_PATTERN, ""))


def url_extension(c: str | Column) -> Column:
    """Extension of a URL: from the last '.' after the last '/', cut at '?'.

    Gives '' when the last path segment has no dot.
    """
    last_segment = F.substring_index(col_(c), "/", -1)
    has_dot = F.instr(last_segment, ".") > 0
    ext = F.concat(F.lit("."), F.substring_index(last_segment, ".", -1))
    return F.when(col_(c).isNull(), F.lit(None)).when(
        has_dot, F.substring_index(ext, "?", 1)).otherwise(F.lit(""))


def release_year(c: str | Column, default: str = "2000-01-01") -> Column:
    """Integer year from the first four characters of a date text.

    A null date means ``default``; anything but four ASCII digits gives null.
    """
    head = F.substring(F.coalesce(col_(c), F.lit(default)), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters (Unicode aware)."""
    return F.coalesce(
        F.regexp_count(col_(c), F.lit(r"(?U)\S+")), F.lit(0)).cast("int")


def head_token_count(c: str | Column) -> Column:
    """Single-space pieces of a type line before its first em dash.

    Null counts as ''; '' gives 1 and '//' is a piece of its own.
    """
    head = F.substring_index(F.coalesce(col_(c), F.lit("")), "—", 1)
    trimmed = F.regexp_replace(head, r"^(?U)\s+|(?U)\s+$", "")
    return F.size(F.split(trimmed, " ", -1)).cast("int")


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Delimited text to an array; null or '' is the empty array.

    Pieces are not trimmed, so 'B, U' gives 'B' and ' U'.
    """
    c = col_(c)
    return F.when(c.isNull() | (c == ""),
                  F.array().cast("array<string>")).otherwise(
        F.split(c, _regex_literal(sep), -1))


def first_item(c: str | Column, sep: str = ";") -> Column:
    """First piece of a delimited text; null gives ''."""
    return F.coalesce(F.substring_index(col_(c), sep, 1), F.lit(""))


def ordinal(c: str | Column, mapping: Mapping[str, int] = RARITY_CODES) -> Column:
    """Exact, case-sensitive lookup of a label code; unknown values are null."""
    c = col_(c)
    expr = None
    for name, code in mapping.items():
        expr = (F.when(c == name, F.lit(code)) if expr is None
                else expr.when(c == name, F.lit(code)))
    return expr.cast("int")


def code_name(c: str | Column, mapping: Mapping[str, int] = RARITY_CODES) -> Column:
    """Inverse of :func:`ordinal`: the label name of a class code."""
    c = col_(c)
    expr = None
    for name, code in mapping.items():
        expr = (F.when(c == code, F.lit(name)) if expr is None
                else expr.when(c == code, F.lit(name)))
    return expr


def is_missing(c: str | Column, numeric: bool) -> Column:
    """Null, or NaN for floating-point columns."""
    c = col_(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def passes_status(c: str | Column) -> Column:
    """A self-test status passes only if, trimmed, it equals 'PASSED' in any case."""
    return F.coalesce(
        F.upper(F.regexp_replace(col_(c), r"^(?U)\s+|(?U)\s+$", "")) == "PASSED",
        F.lit(False))


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """Hex MD5 of ``'<seed>:' || c1 || ':' || c2 ...``; stable across engines."""
    parts = [F.coalesce(col_(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))


def hash_bucket(hex_hash: Column, hex_digits: int = 3) -> Column:
    """Leading ``hex_digits`` hex digits of a hash as an int bucket."""
    return F.conv(F.substring(hex_hash, 1, hex_digits), 16, 10).cast("int")


def null_safe_struct(cols: Iterable[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _regex_literal(sep: str) -> str:
    specials = set(r"\.[]{}()*+?^$|")
    return "".join("\\" + ch if ch in specials else ch for ch in sep)
