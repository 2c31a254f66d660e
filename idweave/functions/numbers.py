"""Text of JSON numbers as the feeds' consumers print them.

JSON numbers are 64-bit floats.  They print with the fewest digits that read
back to the same float, in plain form when the decimal exponent is between -4
and 5, else as ``d.ddde+XX`` with at least two exponent digits
(1000000 -> ``1e+06``, 0.0001 -> ``0.0001``, 0.00001 -> ``1e-05``).

The shortest digits come from Spark's own formatting: the 15-digit rounding is
tried first (any float whose shortest form has at most 15 digits gets exactly
those digits back from it), then 16, then 17 digits, keeping the first that
reads back to the same float.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sci(d: Column, digits: int) -> Column:
    return F.format_string(f"%.{digits - 1}e", d)


def shortest_scientific(d: Column) -> Column:
    """``-?d.ddddde[+-]XX`` text with the shortest round-trip digits (trailing zeros kept)."""
    s15, s16, s17 = _sci(d, 15), _sci(d, 16), _sci(d, 17)
    return (F.when(s15.try_cast("double") == d, s15)
            .when(s16.try_cast("double") == d, s16)
            .otherwise(s17))


def float_text(d: Column) -> Column:
    """Print a double in the feeds' float format (for top-level columns, where Spark shares subexpressions)."""
    sci = shortest_scientific(d)
    pattern = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"
    sign = F.regexp_extract(sci, pattern, 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(sci, pattern, 2), F.regexp_extract(sci, pattern, 3)),
                              r"0+$", "")
    exp = F.regexp_extract(sci, pattern, 4).cast("int")
    return _assemble(d, sign, digits, exp)


_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def is_numeric_kind(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")


def scalar_text(x: Column) -> Column:
    """Text of a JSON scalar held in a VARIANT, except numbers (NULL): strings as is, true/false, null ''."""
    kind = F.schema_of_variant(x)
    return (F.when(F.is_variant_null(x), F.lit(""))
            .when(kind.isin("STRING", "BOOLEAN"), F.variant_get(x, "$", "string"))
            .when(is_numeric_kind(kind), F.lit(None).cast("string"))
            .otherwise(F.to_json(x)))


def number_value(x: Column) -> Column:
    """The double of a VARIANT holding a JSON number, else NULL."""
    return F.when(is_numeric_kind(F.schema_of_variant(x)), F.try_variant_get(x, "$", "double"))


def leaf_text(x: Column) -> Column:
    """Text of a JSON scalar held in a VARIANT: strings as is, true/false, null '', numbers as floats.

    One expression, for small inputs; row-heavy plans use :func:`with_leaf_text`.
    """
    return F.coalesce(scalar_text(x), float_text(number_value(x)))


def with_float_text(df: DataFrame, d: str, out: str) -> DataFrame:
    """Fill NULLs of column ``out`` with the float text of double column ``d``.

    Same result as ``coalesce(out, float_text(d))``, computed in three
    projections (digits, their parts, the text).  Each intermediate is used
    several times; as columns of their own they are computed once per row and
    the optimizer keeps the projections apart, so the generated code stays
    small enough for the JVM to compile it to machine code.  As one
    expression it would repeat each intermediate inline.
    """
    pattern = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"
    sci, sign, digits, exp = "__sci", "__sign", "__digits", "__exp"
    dc = F.col(d)
    staged = df.withColumn(sci, F.when(dc.isNotNull() & F.col(out).isNull(), shortest_scientific(dc)))
    staged = staged.withColumns({
        sign: F.regexp_extract(sci, pattern, 1),
        digits: F.regexp_replace(F.concat(F.regexp_extract(sci, pattern, 2), F.regexp_extract(sci, pattern, 3)),
                                 r"0+$", ""),
        exp: F.regexp_extract(sci, pattern, 4).cast("int"),
    })
    text = F.when(F.col(sci).isNotNull(), _assemble(dc, F.col(sign), F.col(digits), F.col(exp)))
    return staged.withColumn(out, F.coalesce(F.col(out), text)).drop(sci, sign, digits, exp)


def _assemble(d: Column, sign: Column, digits: Column, exp: Column) -> Column:
    n = F.length(digits)
    abs_exp = F.abs(exp).cast("string")
    exp_text = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), abs_exp)).otherwise(abs_exp))
    scientific = F.concat(sign, F.substring(digits, 1, 1),
                          F.when(n > 1, F.concat(F.lit("."), F.substring(digits, 2, 10_000))).otherwise(F.lit("")),
                          F.lit("e"), exp_text)
    plain_pos = F.concat(sign, F.rpad(F.substring(digits, 1, exp + 1), exp + 1, "0"),
                         F.when(n > exp + 1, F.concat(F.lit("."), F.substr(digits, exp + 2))).otherwise(F.lit("")))
    plain_neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    text = (F.when(digits == "", F.concat(sign, F.lit("0")))
            .when((exp < -4) | (exp >= 6), scientific)
            .when(exp >= 0, plain_pos)
            .otherwise(plain_neg))
    return (F.when(F.isnan(d), F.lit("NaN"))
            .when(d == F.lit(float("inf")), F.lit("+Inf"))
            .when(d == F.lit(float("-inf")), F.lit("-Inf"))
            .otherwise(text))
