"""Column expressions and SQL helpers for strings, labels and keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    create_map,
    format_string,
    get,
    lit,
    md5,
    split,
    struct,
    try_element_at,
    when,
)


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(number: float) -> str:
    """Format a number as a SQL double expression without losing precision."""
    return f"double('{float(number)!r}')"


def double_array(columns: Sequence[str]) -> str:
    """Build a SQL array expression that casts the columns to double and replaces NaN with null."""
    return (
        "array("
        + ", ".join(
            f"nanvl(double({quote_identifier(name)}), NULL)" for name in columns
        )
        + ")"
    )


def path_part(path: Column, index: int) -> Column:
    """Return the segment of a dot-separated path at a zero-based index, or null if out of range."""
    return get(split(path, r"\."), index)


def relabel(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up values in a small mapping, falling back to `default` for unmapped values."""
    lookup_map = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    return coalesce(try_element_at(lookup_map, value), lit(default))


def label_sort_key(value: Column, labels: Sequence[str]) -> Column:
    """Build a sort key that puts `labels` first, in the given order, then other values by code point."""
    rank = relabel(
        value, {label: index for index, label in enumerate(labels)}, default=len(labels)
    )
    return struct(rank.alias("place"), value.alias("label"))


def seeded_hash(key: Column, seed: int) -> Column:
    """Return the MD5 hex digest of `<seed>:<key>`, for a reproducible random order independent of partitioning."""
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def fixed_decimals(value: Column, decimals: int = 4) -> Column:
    """Format a number with a fixed number of decimal places, rounding half to even."""
    return when(
        value.isNotNull(), format_string(f"%.{decimals}f", bround(value, decimals))
    )
