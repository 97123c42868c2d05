"""Column expressions used throughout the study.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Missing values are always SQL NULL: NaN, division by zero and
logs of non-positive numbers give NULL rather than NaN or infinities.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the matrix workbooks use for "no value".
MISSING_TOKENS = ("-", " ", "", "NULL")

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent. Thousands separators, hexadecimal and words such as "Inf" fail.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(text: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the text, without surrounding spaces, is a missing token.

    Tokens are compared after trimming, so a lone space matches the empty
    token as well. NULL text gives NULL.
    """
    trimmed = {t.strip() for t in tokens}
    return F.trim(col_of(text)).isin(sorted(trimmed))


def is_decimal_text(text: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.trim(col_of(text)).rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column | str) -> Column:
    """The trimmed text as a double, NULL unless it is a plain decimal number."""
    trimmed = F.trim(col_of(text))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into NULL; other values pass through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def year_after_prefix(text: Column | str, prefix: str) -> Column:
    """The four characters after ``prefix`` read as an integer year.

    NULL when the text does not start with the prefix or those characters
    are not an integer.
    """
    text = col_of(text)
    return F.when(
        text.startswith(prefix),
        F.substring(text, len(prefix) + 1, 4).try_cast("int"),
    )


def year_of_period(period: Column | str, sep: str = "_") -> Column:
    """Year of a ``<year>_<quarter>`` period: the text before the first
    separator as an integer, NULL without a separator or a number."""
    period = col_of(period)
    return F.when(
        F.instr(period, sep) > 0,
        F.substring_index(period, sep, 1).try_cast("int"),
    )


def membership_flag(c: Column | str, values: Iterable[str]) -> Column:
    """1 when the value is one of ``values``, else 0 (also for NULL)."""
    return F.when(col_of(c).isin(list(values)), F.lit(1)).otherwise(F.lit(0))


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL for a NULL operand or a zero divisor."""
    return F.try_divide(col_of(a), col_of(b))


def safe_log(x: Column | str) -> Column:
    """Natural log, NULL for NULL and for non-positive values."""
    x = col_of(x)
    return F.when(x > 0, F.ln(x))


def log_one_plus(x: Column | str) -> Column:
    """ln(1 + x), NULL for NULL and when 1 + x is not positive."""
    x = col_of(x)
    return F.when(x > -1, F.log1p(x))


def corridor_id(sender_code: Column | str, receiver_code: Column | str) -> Column:
    """Directed corridor key: sender code followed directly by receiver code."""
    return F.concat(col_of(sender_code), col_of(receiver_code))


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Round with exact ties to even (6.25 gives 6.2)."""
    return F.bround(col_of(c), digits)
