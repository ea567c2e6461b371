"""Column expressions: parsing raw text, building keys and labels.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen. ANSI mode is on by default, so parsing uses the ``try_`` family and a
guarding regular expression instead of a plain ``cast`` (Catalyst may evaluate
a throwing cast before an earlier filter).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
SPEND_TYPE = "decimal(28,2)"

# An optionally signed numeral with at most two decimals (the refined order amount).
_AMOUNT_2DP = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
# An optionally signed numeral with any number of decimals (the store feed amount).
_AMOUNT_ANY = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Year-month-day with a four-digit year and one- or two-digit month and day.
_ISO_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonempty(c: str | Column) -> Column:
    """True when the text is neither null nor the empty string (blanks count as text)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def decimal_amount(c: str | Column) -> Column:
    """Order amount: blanks trimmed, a signed numeral with at most two decimals, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_AMOUNT_2DP), t.try_cast(AMOUNT_TYPE))


def trimmed_decimal(c: str | Column) -> Column:
    """A decimal numeral after trimming blanks, rounded to cents; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_AMOUNT_ANY), t.try_cast(AMOUNT_TYPE))


def compact_date(c: str | Column) -> Column:
    """Day from the first 8 characters read as yyyyMMdd; NULL when short or not a real day."""
    head = F.substring(_col(c), 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def iso_date(c: str | Column) -> Column:
    """Day from ``yyyy-M-d`` text (month and day may be unpadded); anything else is NULL."""
    c = _col(c)
    y = F.regexp_extract(c, _ISO_DAY, 1)
    m = F.lpad(F.regexp_extract(c, _ISO_DAY, 2), 2, "0")
    d = F.lpad(F.regexp_extract(c, _ISO_DAY, 3), 2, "0")
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def target_key(store: str | Column, cat1: str | Column, cat2: str | Column) -> Column:
    """``store.cat1.cat2``; a NULL part counts as empty text, so the key is never NULL."""
    parts = [F.coalesce(_col(p), F.lit("")) for p in (store, cat1, cat2)]
    return F.concat(parts[0], F.lit("."), parts[1], F.lit("."), parts[2])


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, year included."""
    return F.trunc(_col(c), "month")


def month_lag(day: str | Column, anchor: str | Column) -> Column:
    """Whole calendar months from the day's month to the anchor month (year-aware)."""
    return F.months_between(month_start(anchor), month_start(day)).cast("int")


def feature_column(store: str, lag: int, source: str) -> str:
    """Wide feature column name for a store, a month lag and a source (``order``/``view``)."""
    return f"f_s{int(store):02d}_l{lag}_{source}"


def label_column(store: str) -> str:
    """Wide label column name for a store."""
    return f"y_s{int(store):02d}"


def dash_target(c: str | Column) -> Column:
    """Target key with every dot replaced by a dash (``1.10.100`` -> ``1-10-100``)."""
    return F.translate(_col(c), ".", "-")


def submission_line(userid: str | Column, items: str | Column) -> Column:
    """``userid^items``."""
    return F.concat(_col(userid), F.lit("^"), _col(items))
