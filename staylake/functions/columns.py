"""Scalar cleaning and report expressions.

All functions build JVM-side expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Sentiment labels and their scores.
POSITIVE, NEUTRAL, NEGATIVE = "positive", "neutral", "negative"
LABEL_SCORES = {POSITIVE: 1, NEUTRAL: 0, NEGATIVE: -1}

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Unicode space separators (category Zs: space, no-break space, ...).
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"
_NOT_SPACE = r"\P{Zs}"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: ColumnOrName) -> Column:
    """Price text such as ``$1,250.00`` to a double.

    Every ``$`` and ``,`` is removed; what remains must be a plain decimal
    number, otherwise the result is NULL (``''``, ``ask``, ``€85``).
    No currency conversion takes place.
    """
    stripped = F.translate(_col(c).cast("string"), "$,", "")
    return F.when(stripped.rlike(PLAIN_DECIMAL), stripped.try_cast("double"))


def clamp(c: ColumnOrName, lo: int = 1, hi: int = 30) -> Column:
    """Limit a value to ``[lo, hi]``; NULL stays NULL.

    Written with ``when`` because ``least(greatest(NULL, lo), hi)`` is ``lo``.
    """
    c = _col(c)
    return F.when(c > hi, F.lit(hi)).when(c < lo, F.lit(lo)).otherwise(c)


def flag_to_boolean(c: ColumnOrName, true_value: str = "t") -> Column:
    """True only for the exact flag text; NULL, empty and anything else are false."""
    return F.coalesce(_col(c).cast("string") == F.lit(true_value), F.lit(False))


def fill_default(c: ColumnOrName, value) -> Column:
    """Replace NULL with a default value."""
    return F.coalesce(_col(c), F.lit(value))


def is_nonblank(c: ColumnOrName) -> Column:
    """True when the text holds a character that is not a Unicode space separator.

    NULL, empty, spaces-only and no-break-space-only texts are blank; a lone
    tab or line break is not, since those are control characters, not Zs.
    """
    return F.coalesce(_col(c).rlike(_NOT_SPACE), F.lit(False))


def normalize_label(c: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode space separators, then lower-case.

    Unknown labels are kept as cleaned (``mixed``, ``''``); NULL stays NULL.
    """
    return F.lower(F.regexp_replace(_col(c), _EDGE_SPACES, ""))


def letter_words(c: ColumnOrName) -> Column:
    """The longest runs of Unicode letters in a text, in lower case; everything else separates words."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+)")), F.lower)


def label_to_score(cleaned: ColumnOrName) -> Column:
    """positive 1, neutral 0, negative -1, anything else NULL (applied after normalize_label)."""
    cleaned = _col(cleaned)
    expr = None
    for label, score in LABEL_SCORES.items():
        expr = (F.when if expr is None else expr.when)(cleaned == label, F.lit(score))
    return expr.cast("int")


def round_half_away(c: ColumnOrName, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero, on the binary value times 10^digits."""
    scale = float(10**digits)
    return F.round(_col(c) * scale, 0) / scale


def round_half_even(c: ColumnOrName, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves to even, on the binary value times 10^digits."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale


def score_to_rating(avg_score: ColumnOrName, digits: int = 2) -> Column:
    """Rescale a mean score in [-1, 1] to a rating in [1, 5]; NULL stays NULL."""
    x = (_col(avg_score) + 1) / 2 * 4 + 1
    return round_half_away(x, digits)


def threshold_flag(c: ColumnOrName, above: int = 1) -> Column:
    """True when the count is above the threshold; a NULL count is false."""
    return F.coalesce(_col(c), F.lit(0)) > above


def date_plus_days(c: ColumnOrName, n: int = 1) -> Column:
    """Date ``n`` calendar days later, typed as a date."""
    return F.date_add(_col(c), n)


def month_key(c: ColumnOrName) -> Column:
    """Date to ``yyyy-MM`` text."""
    return F.date_format(_col(c).try_cast("date"), "yyyy-MM")


def year_key(c: ColumnOrName) -> Column:
    """Date to its calendar year."""
    return F.year(_col(c).try_cast("date"))


def safe_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """100 * part / whole, and 0 when whole is 0 or NULL."""
    ratio = F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    return F.coalesce(ratio * 100.0, F.lit(0.0))
