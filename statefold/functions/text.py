"""Column functions for cleaning the raw text of landed CSV exports.

Every function here takes and returns a ``Column`` and compiles to built-in
Spark expressions, so it runs inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values the export CSV reader treats as missing (besides null and the
# empty string). Compared exactly: case-sensitive and not trimmed.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Characters stripped from both ends of text: Unicode White_Space plus the
# four information separators U+001C..U+001F. U+200B is deliberately absent.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NOT_SPECIFIED = "Not Specified"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anchored; applied after trimming whitespace.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Everything shaped like a tag: '<' through the next '>', across lines.
TAG_PATTERN = r"<[^>]*>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_token_literals: tuple = (None, ())


def _tokens() -> tuple[Column, ...]:
    """Literal columns of the null tokens, built once per Spark context.

    Building an expression costs one call into the JVM per literal, and the
    cleaning functions use the tokens dozens of times per plan.
    """
    global _token_literals
    from pyspark import SparkContext

    ctx = SparkContext._active_spark_context
    if _token_literals[0] is not ctx:
        _token_literals = (ctx, tuple(F.lit(t) for t in NULL_TOKENS))
    return _token_literals[1]


def is_missing(c) -> Column:
    """True for null, '' or a null token; never null itself."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | c.isin(*_tokens())


def is_token(c) -> Column:
    """True when the value is exactly one of the non-empty null tokens."""
    return F.coalesce(_col(c).isin(*_tokens()), F.lit(False))


def strip_whitespace(c) -> Column:
    """Trim Unicode whitespace from both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_tags(c) -> Column:
    """Delete every '<' through the next '>'; adds no space and decodes nothing."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def title_case(c) -> Column:
    """Capitalise each maximal run of letters (any script), lower-case the rest of it.

    Any non-letter starts a new word, so ``o'brien`` becomes ``O'Brien`` and
    ``3rd ward`` becomes ``3Rd Ward``. Non-letters are kept as they are.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(_col(c).isNull(), None).otherwise(F.array_join(cased, ""))


def zero_pad(c, width: int = 5) -> Column:
    """Left-pad with '0' to ``width`` characters after any leading sign; never truncate."""
    c = _col(c)
    signed = c.startswith("-") | c.startswith("+")
    return (
        F.when(c.isNull(), None)
        .when(F.length(c) >= width, c)
        .when(signed, F.concat(F.substring(c, 1, 1), F.lpad(F.substring(c, 2, 1 << 30), width - 1, "0")))
        .otherwise(F.lpad(c, width, "0"))
    )


def parse_number(c) -> Column:
    """Text to double when it is a finite decimal number after trimming, else null.

    ``1,000``, ``$5``, ``inf``, ``NaN``, ``0x10`` and ``1d`` are not numbers.
    """
    t = strip_whitespace(_col(c))
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def state_key(c) -> Column:
    """State key of a raw id: the number truncated toward zero; missing or not a number gives -1.

    Integers are converted exactly (no detour through double), decimals are
    truncated; values outside the 64-bit range also give -1.
    """
    t = strip_whitespace(_col(c))
    as_int = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    num = parse_number(c)
    truncated = F.when(F.abs(num) < F.lit(9.2e18), F.when(num < 0, F.ceil(num)).otherwise(F.floor(num)).cast("bigint"))
    return F.coalesce(as_int, truncated, F.lit(-1).cast("bigint"))


def numeric_key(c) -> Column:
    """Like :func:`state_key` but null (instead of -1) when the text is not a number."""
    return F.when(parse_number(c).isNotNull(), state_key(c))


def fill_missing(c, default: str = NOT_SPECIFIED) -> Column:
    """Raw value, or ``default`` when missing."""
    return F.when(is_missing(c), F.lit(default)).otherwise(_col(c))


def clean_text(c) -> Column:
    """Master-table text cleaning: missing gives ''; else strip tags, trim, and 'nan' gives ''."""
    cleaned = strip_whitespace(strip_tags(_col(c)))
    return F.when(is_missing(c), F.lit("")).when(cleaned == "nan", F.lit("")).otherwise(cleaned)


def clean_amount(c) -> Column:
    """Budget text to a number: cleaned like :func:`clean_text`, parsed, else 0.0."""
    return F.coalesce(parse_number(clean_text(c)), F.lit(0.0))


def clean_name(c) -> Column:
    """County and state names: trimmed and title-cased; missing gives 'Not Specified'."""
    return F.when(is_missing(c), F.lit(NOT_SPECIFIED)).otherwise(title_case(strip_whitespace(_col(c))))


def clean_fips(c) -> Column:
    """FIPS codes: trimmed and zero-padded to five characters; missing gives ''."""
    return F.when(is_missing(c), F.lit("")).otherwise(zero_pad(strip_whitespace(_col(c))))
