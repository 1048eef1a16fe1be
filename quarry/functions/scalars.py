"""Column expressions built from Spark's built-in functions (they stay inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def percent_half_up(num: str, den: str, scale: int = 2, precision: int = 7) -> Column:
    """``num / den x 100`` rounded half up to ``scale`` decimals, as an exact decimal.

    Integer arithmetic only, so there is no float rounding at .5 boundaries; NULL
    when ``den`` is 0 or either side is NULL.  ``num`` and ``den`` name
    non-negative whole-number columns.
    """
    unit = 10 ** (scale + 2)
    n, d = f"CAST(`{num}` AS BIGINT)", f"CAST(`{den}` AS BIGINT)"
    q = f"CASE WHEN {d} = 0 THEN NULL ELSE (2 * {n} * {unit} + {d}) div (2 * {d}) END"
    return F.expr(f"CAST(CAST({q} AS DECIMAL({precision + 2},0)) / {10 ** scale} AS DECIMAL({precision},{scale}))")


def ratio_percent(num: Column | str, den: Column | str) -> Column:
    """``num / den x 100`` as an unrounded double; NULL when ``den`` is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double")) * 100.0


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def file_prefix(path: Column | str, sep: str = "_") -> Column:
    """Text of a file name (directories removed) before the first ``sep``."""
    name = F.regexp_extract(_c(path), r"([^/]*)$", 1)
    return F.substring_index(name, sep, 1)


def not_sentinel(col: Column | str, value: str) -> Column:
    """True when ``col`` is neither NULL nor ``value`` (``!=`` drops NULLs as well)."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(value))


def title_case(col: Column | str) -> Column:
    """First letter of each word upper-cased ('north varena' gives 'North Varena')."""
    return F.initcap(_c(col))


def try_double(col: Column | str) -> Column:
    """Text read as a decimal number after trimming spaces; anything else is NULL."""
    return F.trim(_c(col)).try_cast("double")


def parse_grouped_number(col: Column | str) -> Column:
    """Text such as ``1,234`` (thousands separators) to a double; bad text is NULL."""
    return F.replace(F.trim(_c(col)), F.lit(","), F.lit("")).try_cast("double")


def hash_unit(seed: int | str, key: Column | str) -> Column:
    """First 8 hex digits of ``md5('<seed>:' || key)`` read as an unsigned integer.

    Reproducible from the key alone: independent of row order, partitioning and
    task retries, and computable by other engines (DuckDB's ``md5`` agrees).
    """
    return F.conv(F.substring(hash_hex(seed, key), 1, 8), 16, 10).cast("long")


def hash_hex(seed: int | str, key: Column | str) -> Column:
    """Full md5 hex of ``'<seed>:' || key``, a reproducible ordering key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _c(key).cast("string")))


def hash_uniform(seed: int | str, key: Column | str) -> Column:
    """A reproducible uniform draw in (0, 1) from the key and seed."""
    return (hash_unit(seed, key).cast("double") + 0.5) / 4294967296.0


def softmax(arr: Column | str) -> Column:
    """exp / sum of exp over an array, with the maximum subtracted first for stability."""
    a = _c(arr)
    m = F.array_max(a)
    ex = F.transform(a, lambda x: F.exp(x - m))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(ex, lambda x: x / total)


def clean_text(col: Column | str, remove: str | None = None, case: str | None = None, strip_newlines: bool = False) -> Column:
    """Lower or title case, remove a pattern, and strip leading/trailing newlines only."""
    c = _c(col)
    if remove:
        c = F.regexp_replace(c, remove, "")
    if case == "lower":
        c = F.lower(c)
    elif case == "title":
        c = F.initcap(c)
    if strip_newlines:
        c = F.regexp_replace(c, r"^\n+|\n+$", "")
    return c


def compound_key(*cols: Column | str, sep: str = ",") -> Column:
    """'state,county'-style key from parts."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def key_part(col: Column | str, n: int, sep: str = ",") -> Column:
    """The n-th (1-based) part of a compound key; the text after the first separator for n = 2 keeps later separators."""
    c = _c(col)
    if n == 1:
        return F.substring_index(c, sep, 1)
    return F.regexp_extract(c, "^(?:[^" + sep + "]*" + sep + "){" + str(n - 1) + "}(.*)$", 1)


def date_parts(col: Column | str) -> dict[str, Column]:
    """Parsed date, month start as 'yyyy-MM-01' text and English month name."""
    d = _c(col).try_cast("date")
    return {"date": d, "month_start": F.date_format(d, "yyyy-MM-01"), "month_name": F.date_format(d, "MMMM")}


def vote_margin(a: Column | str, b: Column | str, total: Column | str) -> Column:
    """(a - b) / total, NULL when the total is 0."""
    return F.try_divide((_c(a) - _c(b)).cast("double"), _c(total).cast("double"))
