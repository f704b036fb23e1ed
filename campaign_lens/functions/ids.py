"""Member, employer and executive ids.

Ids are a numeric body plus a modulo-11 check digit. Stored spellings vary:
``12345678-5``, ``12.345.678-5``, ``123456785`` (digit appended), ``12345678``
and `` 12345678-k ``. Every join uses the body as a ``bigint`` key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted normalized spelling: 1 to 9 body digits, optionally '-' and a digit or K.
ID_PATTERN = r"^([0-9]{1,9})(-([0-9K]))?\z"

# An id written without a hyphen, its last character read as the check digit.
APPENDED_PATTERN = r"^([0-9]{1,9})[0-9K]\z"

# The check digit is this text at position (weighted digit sum mod 11).
CHECK_DIGITS = "0K987654321"

# Digit weights, from the rightmost body digit leftwards: 2..7, then repeating.
DIGIT_WEIGHTS = (2, 3, 4, 5, 6, 7)

# Bodies fit a bigint.
MAX_BODY_DIGITS = 18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id_text(c: Column | str) -> Column:
    """Trim, upper-case and drop the thousands dots of a text id."""
    return F.replace(F.upper(F.trim(_col(c))), F.lit("."), F.lit(""))


def member_id_of(c: Column | str) -> Column:
    """Body of a text id as ``bigint``; null for null or unrecognised text.

    Bare digits are all body, even when the last one really is a check digit.
    """
    # One regex pass: the body group is empty text, so no number, when the pattern does not match.
    return F.regexp_extract(clean_id_text(c), ID_PATTERN, 1).try_cast("bigint")


def given_check_digit(c: Column | str) -> Column:
    """The check digit written after '-', upper-cased; null when there is none."""
    digit = F.regexp_extract(clean_id_text(c), ID_PATTERN, 3)
    return F.when(digit != "", digit)


def appended_digit_parts(c: Column | str) -> tuple[Column, Column]:
    """Body and last character of an id text without a hyphen, read as body and check digit.

    Both are null for any other text. The digit is not verified here.
    """
    text = clean_id_text(c)
    body = F.regexp_extract(text, APPENDED_PATTERN, 1)
    return F.when(body != "", body.cast("bigint")), F.when(body != "", F.right(text, F.lit(1)))


def padded_body_id(c: Column | str) -> Column:
    """Body of a fixed-width id column (e.g. ``'5001617        '``) as ``bigint``.

    The text is trimmed and its dots removed; anything but digits gives null.
    """
    digits = F.regexp_extract(F.regexp_replace(F.trim(_col(c)), r"\.", ""), r"^([0-9]{1,18})\z", 1)
    return F.when(digits != "", digits.cast("bigint"))


def check_digit(body: Column | str) -> Column:
    """Modulo-11 check digit of a numeric body, as a one-character string.

    Plain integer arithmetic on the JVM: digit i (from the right) weighs
    ``DIGIT_WEIGHTS[i % 6]``; the digit is ``CHECK_DIGITS[sum % 11]``.
    """
    b = _col(body).cast("bigint")
    total = None
    for i in range(MAX_BODY_DIGITS):
        # What digit i adds to the body, a multiple of 10**i, divides exactly even as a double.
        digit = ((F.pmod(b, F.lit(10 ** (i + 1))) - F.pmod(b, F.lit(10**i))) / F.lit(10**i)).cast("int")
        term = digit * F.lit(DIGIT_WEIGHTS[i % 6])
        total = term if total is None else total + term
    idx = F.pmod(total, F.lit(11)).cast("int")
    return F.when(b.isNotNull() & (b >= 0), F.substring(F.lit(CHECK_DIGITS), idx + 1, 1))


def rut_text(body: Column | str) -> Column:
    """Canonical text id: body digits, '-', check digit."""
    b = _col(body).cast("bigint")
    return F.concat(b.cast("string"), F.lit("-"), check_digit(b))
