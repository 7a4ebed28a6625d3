"""Rendering numbers as the text users receive in exported files.

Doubles are written as the shortest decimal that reads back to the same
value, with at least one digit after the point (``4.0``), switching to
exponent form below 1e-4 and from 1e16 (``1e-05``, ``1e+16``). Spark's own
double-to-text uses exponent form outside [1e-3, 1e7) and, on older JVMs,
sometimes one digit too many, so the text is rebuilt from the shortest
exact '%e' form; all of it stays in JVM expressions. Subnormal values may
keep more digits than strictly needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _zeros(n: Column) -> Column:
    return F.repeat(F.lit("0"), F.greatest(n, F.lit(0)).cast("int"))


def _shortest_scientific(c: Column) -> Column:
    """The value in '%e' form with the fewest of 15, 16 or 17 significant digits that reads back exactly.

    Any decimal of up to 15 digits survives a round trip through a double, so
    when a shorter form exists its digits are the 15-digit form's with
    trailing zeros removed.
    """
    forms = [F.format_string(f"%.{k - 1}e", c) for k in (15, 16)]
    longest = F.format_string("%.16e", c)
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.when(
        finite,
        F.when(forms[0].try_cast("double") == c, forms[0])
        .when(forms[1].try_cast("double") == c, forms[1])
        .otherwise(longest),
    )


def _digits_and_exponent(sci: Column) -> tuple[Column, Column, Column]:
    mantissa = F.substring_index(sci, "e", 1)
    exp = F.substring_index(sci, "e", -1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"[-.]", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    return mantissa.startswith("-"), digits, exp


def _assemble(c: Column, negative: Column, digits: Column, exp: Column, missing: str) -> Column:
    n = F.length(digits)
    point = exp + 1  # digits before the decimal point
    positional = (
        F.when(point <= 0, F.concat(F.lit("0."), _zeros(-point), digits))
        .when(point >= n, F.concat(digits, _zeros(point - n), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
    )
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp).cast("string"),
    )
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.when(n > 1, F.concat(F.lit("."), F.substring(digits, F.lit(2), n))).otherwise(F.lit("")),
        F.lit("e"),
        exp_text,
    )
    rebuilt = F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")),
        F.when((exp >= -4) & (exp < 16), positional).otherwise(scientific),
    )
    special = (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
    )
    return F.when(c.isNull(), F.lit(missing)).otherwise(F.coalesce(special, rebuilt))


def double_text(c: Column, missing: str = "N/A") -> Column:
    """A double as shortest round-trip decimal text; null gives ``missing``.

    For several columns prefer :func:`render_doubles`, which stages the
    work so each stage stays small enough for whole-stage codegen.
    """
    negative, digits, exp = _digits_and_exponent(_shortest_scientific(c))
    return _assemble(c, negative, digits, exp, missing)


def render_doubles(df: DataFrame, columns: list[str], missing: str = "N/A") -> DataFrame:
    """Replace each double column in ``columns`` by its shortest round-trip text.

    Computed in three projections (exact '%e' form, digits and exponent,
    final text); Spark keeps them apart because each intermediate is used
    several times, so no single generated method grows too large.
    """
    staged = df.select("*", *[_shortest_scientific(F.col(c)).alias(f"_sci_{c}") for c in columns])
    parts = []
    for c in columns:
        negative, digits, exp = _digits_and_exponent(F.col(f"_sci_{c}"))
        parts += [negative.alias(f"_neg_{c}"), digits.alias(f"_dig_{c}"), exp.alias(f"_exp_{c}")]
    staged = staged.select("*", *parts)
    final = {
        c: _assemble(F.col(c), F.col(f"_neg_{c}"), F.col(f"_dig_{c}"), F.col(f"_exp_{c}"), missing).alias(c)
        for c in columns
    }
    return staged.select(*[final.get(c, F.col(f"`{c}`")) for c in df.columns])


def integer_text(c: Column, missing: str = "N/A") -> Column:
    return F.coalesce(c.cast("string"), F.lit(missing))
