"""Column expressions that read the all-text claims feeds leniently.

Every function returns a ``Column`` built from Spark built-ins, so parsing
stays inside whole-stage code generation.  Bad text becomes NULL, never an
error, so one malformed value cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates arrive as ``YYYY-MM-DD`` optionally followed by ``T`` and a time.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """Date text in the form ``YYYY-MM-DD[T...]``; anything else is NULL.

    The sentinel ``N``, ``MM/DD/YYYY`` text and impossible dates such as
    February 30 all give NULL.
    """
    c = _col(c)
    return F.when(
        c.rlike(_DATE_TEXT), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    )


def midnight(d) -> Column:
    """A date as a zone-free timestamp at midnight."""
    return F.to_timestamp_ntz(F.date_format(_col(d), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def parse_clock(date_col, hour_text) -> Column:
    """Date plus the hour and minute of 12-hour clock text, seconds dropped.

    ``h:mm:ss AM`` and ``h:mm AM`` read; ``13``, ``N`` or empty text gives NULL.
    """
    h = F.upper(F.trim(_col(hour_text)))
    t = F.coalesce(
        F.try_to_timestamp(F.concat(F.lit("2000-01-01 "), h), F.lit("yyyy-MM-dd h:mm:ss a")),
        F.try_to_timestamp(F.concat(F.lit("2000-01-01 "), h), F.lit("yyyy-MM-dd h:mm a")),
    )
    minutes = F.hour(t) * 60 + F.minute(t)
    base = midnight(date_col)
    return F.when(
        t.isNotNull() & base.isNotNull(),
        base + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"), F.lit(0)),
    )


def money(c) -> Column:
    """Amount text as ``decimal(18,2)``; non-numeric text is NULL."""
    return _col(c).try_cast("decimal(18,2)")


def number(c) -> Column:
    """Numeric text as double; non-numeric text is NULL."""
    return _col(c).try_cast("double")


def whole_number(c) -> Column:
    """Numeric text rounded half up to an integer (``30.0`` gives 30)."""
    return F.round(_col(c).try_cast("decimal(38,6)")).try_cast("int")


def bigint_text(c) -> Column:
    """Integer text as bigint; anything else is NULL."""
    return _col(c).try_cast("bigint")


def md5_key(*parts) -> Column:
    """Deterministic 60-bit key: the first 15 hex digits of the MD5 of the
    parts joined by ``||`` (NULL parts skipped), read as a non-negative bigint.
    """
    text = F.concat_ws("||", *[_col(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def blank(c) -> Column:
    """True when text is NULL or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def year_in(c, years) -> Column:
    """Inclusive year range test on a date column; ``None`` means no bound."""
    c = _col(c)
    if years is None:
        return F.lit(True)
    lo, hi = years
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.make_date(F.lit(int(lo)), F.lit(1), F.lit(1)))
    if hi is not None:
        cond = cond & (c < F.make_date(F.lit(int(hi) + 1), F.lit(1), F.lit(1)))
    return cond & c.isNotNull()


def first_match(text, rules, default=None) -> Column:
    """Label of the first rule whose keyword is a case-insensitive substring.

    ``rules`` is an ordered sequence of ``(label, [keywords])``.
    """
    low = F.lower(_col(text))
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = F.contains(low, F.lit(w.lower()))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def bucket_label(value, edges) -> Column:
    """Label of the first ``(upper_inclusive, label)`` edge that holds the value;
    an edge with ``None`` as bound catches the rest."""
    v = _col(value)
    expr = None
    for upper, label in edges:
        cond = F.lit(True) if upper is None else (v <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bucket_order(value, edges) -> Column:
    """Position of the bucket that ``bucket_label`` picks, for ordering."""
    v = _col(value)
    expr = None
    for i, (upper, _label) in enumerate(edges):
        cond = F.lit(True) if upper is None else (v <= upper)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
