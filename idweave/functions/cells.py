"""Column functions over parsed feed elements.

Every function takes and returns ``Column`` objects built from Spark's
built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions import vocab

_WS = r"\p{IsWhite_Space}"


def key_path(key: str) -> str:
    """Variant path of a top-level key; bracket form allows spaces and parentheses."""
    if '"' in key or "\\" in key:
        raise ValueError(f"unsupported key {key!r}")
    return f'$["{key}"]'


def raw_cell(v: Column, key: str) -> Column:
    """The key's value as a VARIANT (NULL when the key is absent)."""
    return F.variant_get(v, key_path(key), "variant")


def is_text(x: Column) -> Column:
    """True when a VARIANT holds a JSON string."""
    return F.schema_of_variant(x) == F.lit("STRING")


def cell(v: Column, key: str) -> Column:
    """The key's value when it is a JSON string, else ''.

    Numbers, booleans, nulls, objects and lists all read as ''; a plain cast
    would turn 5 into '5'.
    """
    x = raw_cell(v, key)
    return F.when(is_text(x), F.variant_get(x, "$", "string")).otherwise(F.lit(""))


def first_non_empty(*cols: Column) -> Column:
    """First argument that is not '', else ''."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols], F.lit(""))


def first_cell(v: Column, keys) -> Column:
    return first_non_empty(*[cell(v, k) for k in keys])


def utrim(s: Column) -> Column:
    """Trim Unicode white space on both ends (Spark's trim strips only U+0020)."""
    return F.regexp_replace(s, rf"^{_WS}+|{_WS}+$", "")


def norm_word(s: Column) -> Column:
    """Lower-cased, Unicode-trimmed text used for word lookups."""
    return F.lower(utrim(s))


def empty_to_null(s: Column) -> Column:
    return F.nullif(s, F.lit(""))


def account_status(raw: Column) -> Column:
    s = norm_word(raw)
    return (F.when(s == "", F.lit(""))
            .when(s.isin(*vocab.STATUS_ENABLED_WORDS), F.lit(vocab.STATUS_ENABLED))
            .when(s.isin(*vocab.STATUS_DISABLED_WORDS), F.lit(vocab.STATUS_DISABLED))
            .otherwise(F.lit(vocab.STATUS_OTHER)))


def account_enabled(raw: Column) -> Column:
    return ~norm_word(raw).isin(*vocab.NOT_ENABLED_WORDS)


def account_type(raw: Column) -> Column:
    s = norm_word(raw)
    expr = F.when(s == "", F.lit(vocab.TYPE_USER))
    for needles, mapped in vocab.ACCOUNT_TYPE_RULES:
        cond = None
        for needle in needles:
            c = F.contains(s, F.lit(needle))
            cond = c if cond is None else (cond | c)
        expr = expr.when(cond, F.lit(mapped))
    return expr.otherwise(F.lit(vocab.TYPE_USER))


# Largest epoch-millisecond value a Spark timestamp holds.
MAX_EPOCH_MILLIS = 9223372036854775


def epoch_millis_value(s: Column) -> Column:
    """Epoch-millisecond text as a bigint when it is sign plus digits within range, else NULL."""
    n = F.when(F.regexp_like(s, F.lit(r"^[+-]?[0-9]+\z")), s.try_cast("bigint"))
    return F.when((n >= 1) & (n <= MAX_EPOCH_MILLIS), n)


def epoch_millis(s: Column) -> Column:
    """Epoch-millisecond text -> timestamp; '', '0', non-integers and values <= 0 give NULL."""
    return F.timestamp_millis(epoch_millis_value(s))


def split_tags(s: Column) -> Column:
    """Split a tag list at ';' or ',', trim the parts and drop empty ones."""
    parts = F.transform(F.split(s, r"[;,]"), utrim)
    return F.filter(parts, lambda x: x != F.lit(""))


def slug(tag: Column) -> Column:
    """Lower-case; runs of characters outside a-z0-9 become '-'; outer '-' stripped."""
    dashed = F.regexp_replace(F.lower(utrim(tag)), r"[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


def truthy(s: Column) -> Column:
    return ~norm_word(s).isin(*vocab.FALSEY_WORDS)


_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def weight(cell_text: Column) -> Column:
    """Trimmed cell read as a decimal number; unreadable or infinite gives 0.0."""
    t = utrim(cell_text)
    d = t.try_cast("double")
    ok = F.regexp_like(t, F.lit(_DECIMAL)) & d.isNotNull() & (F.abs(d) < F.lit(float("inf")))
    return F.when(ok, d).otherwise(F.lit(0.0))


def record_type_root(t: Column) -> Column:
    """Part of a record type before the first '.', or the whole type."""
    return F.split_part(t, F.lit("."), F.lit(1))
