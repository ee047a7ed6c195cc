"""Column expressions shared by the operators.

All of them are built-in Spark SQL functions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"


def lenient_date(col: Column | str) -> Column:
    """An ISO yyyy-MM-dd string as a date; NULL when empty or not a calendar date.

    Checks the shape (eight digits, dashes at 5 and 8), then uses the
    built-in string-to-date cast, which rejects impossible days such as
    2024-02-30 or day 00. This gives the same dates as parsing with the
    yyyy-MM-dd pattern at about half the cost per row.
    """
    c = _col(col)
    shape = (F.length(c) == 10) & c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(shape, c.try_cast("date"))


def strict_date(col: Column | str, what: str = "date") -> Column:
    """An ISO yyyy-MM-dd string as a date; a non-NULL value that is not a date fails the job.

    The failure does not depend on the session's ANSI setting.
    """
    c = _col(col)
    parsed = lenient_date(c)
    return F.when(
        c.isNull() | parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit(f"invalid {what}: "), c)).cast("date"))


def iso(col: Column | str) -> Column:
    """A date rendered as yyyy-MM-dd."""
    return F.date_format(_col(col), ISO_DATE)


def key(*cols: Column | str) -> Column:
    """Pipe-joined key; a NULL part becomes an empty field instead of vanishing."""
    return F.concat_ws("|", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end (negative when end is earlier), as bigint."""
    return F.datediff(_col(end), _col(start)).cast("long")


def round_half_away(x: Column | str, digits: int = 1) -> Column:
    """Round a double to `digits` decimals, halves away from zero.

    Written with floor on the scaled absolute value, so that the result does
    not depend on how an engine renders the double as a decimal string.
    Adding 0.0 turns a negative zero into zero.
    """
    c = _col(x)
    scale = float(10**digits)
    return F.signum(c) * F.floor(F.abs(c) * scale + 0.5) / scale + F.lit(0.0)


def ratio_path(first: Column | str, latest: Column | str) -> Column:
    """'F.Fx to L.Lx' from two ratios, each rounded to one decimal."""
    return F.format_string(
        "%.1fx to %.1fx", round_half_away(first, 1), round_half_away(latest, 1)
    )


def lookup(col: Column | str, pairs: tuple[tuple[str, str], ...]) -> Column:
    """Map a value through a small constant table; unmapped values pass through."""
    mapping = F.create_map(*[F.lit(x) for kv in pairs for x in kv])
    c = _col(col)
    return F.coalesce(F.try_element_at(mapping, c), c)


def tag_value(tag: str) -> Column:
    """Conditional aggregate: the val of one tag in a group of long-format rows."""
    return F.max(F.when(F.col("concept") == F.lit(tag), F.col("val"))).alias(tag)


def company_columns(df: DataFrame) -> tuple[str, ...]:
    """The columns of `df` that name a company: `cik`, behind `company` where there is one.

    Tables that hold several copies of a company give each a `cik` of its own
    and name the company itself in `company`. Windows and aggregates by both
    columns then run where the table is partitioned by `company`.
    """
    return ("company", "cik") if "company" in df.columns else ("cik",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
