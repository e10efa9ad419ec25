"""SQL expressions that parse raw cells into nulls, numbers, codes and typed values.

These functions take and return Spark SQL strings. A feed has forty columns, and Spark parses a
single ``selectExpr`` over all of them much faster than Python can build the ``Column`` objects.
"""

from __future__ import annotations

from collections.abc import Iterable

from quadrangle.schema import MISSING_MARKERS, MONEY, ColumnSpec

# A decimal number with an optional exponent and surrounding spaces. Spark's casts are too
# permissive to use for validation: they also accept "15d", "inf" and hexadecimal floats.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_missing(cell: str, markers: Iterable[str] = MISSING_MARKERS) -> str:
    """Check whether the cell is null or exactly matches one of ``markers``."""
    return f"({cell} IS NULL OR {cell} IN ({', '.join(map(literal, markers))}))"


def normalize_nulls(cell: str, markers: Iterable[str] = MISSING_MARKERS) -> str:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return f"IF({is_missing(cell, markers)}, NULL, {cell})"


def normalize_nulls_array(
    cells: Iterable[str], markers: Iterable[str] = MISSING_MARKERS
) -> str:
    """Build an array of the cells, replacing missing-value markers with null."""
    return f"transform(array({', '.join(cells)}), cell -> {normalize_nulls('cell', markers)})"


def is_number(cell: str) -> str:
    return f"{cell} RLIKE r'{NUMBER_PATTERN}'"


def to_number(cell: str, data_type: str = "double", otherwise: str = "NULL") -> str:
    """Cast the cell to the nearest ``double`` or ``float``, or use ``otherwise`` if non-numeric."""
    return f"IF({is_number(cell)}, try_cast({cell} AS {data_type}), {otherwise})"


def to_exact_numeric(cell: str, data_type: str) -> str:
    """Cast the cell to the money type or an integer type, rounding half away from zero.

    The result is null if the cell is non-numeric or overflows the type.
    """
    decimal_type = MONEY if data_type == MONEY else "decimal(19,0)"
    # Parsed as decimals, "0e99" would overflow and "1e-99999999" would take minutes to rescale.
    safe_cell = f"IF(abs(try_cast({cell} AS double)) < 0.001D, '0', {cell})"
    return f"IF({is_number(cell)}, try_cast(try_cast({safe_cell} AS {decimal_type}) AS {data_type}), NULL)"


def clean_code(cell: str, low: int, high: int) -> str:
    """Truncate a number in ``[low, high]`` to an integer string; return null for anything else.

    The range is checked before truncation, so 33.5 is invalid when ``high`` is 33. ``low`` must be
    non-negative. If the nearest double is an integer, the original digits determine whether the
    exact value is above or below it.
    """
    number = f"try_cast({cell} AS double)"
    int_part = f"CAST({number} AS int)"
    digits = f"trim(BOTH '0' FROM regexp_replace({cell}, '[eE].*|[^0-9]', ''))"
    int_digits = f"trim(BOTH '0' FROM string({int_part}))"
    is_above = (
        f"NOT startswith(ltrim({cell}), '-') AND startswith({digits}, {int_digits})"
    )
    offset = f"IF({number} != {int_part} OR {digits} = {int_digits}, 0, IF({is_above}, 0.5D, -0.5D))"
    code = f"IF(exact >= {low} AND exact <= {high}, string(int(exact)), NULL)"
    in_range = f"{is_number(cell)} AND {number} >= {low} AND {number} <= {high}"
    return f"IF({in_range}, transform(array({number} + {offset}), exact -> {code})[0], NULL)"


def cast_cell(
    cell: str, column: ColumnSpec, markers: Iterable[str] = MISSING_MARKERS
) -> str:
    """Cast the cell to the type of ``column``, returning null if it is missing.

    Strings are only truncated to the column's maximum length; the length rule ensures that only
    spaces are lost. An unparseable cell produces a value that ``is_cast_failure`` detects.
    """
    if column.codes:
        value = clean_code(cell, *column.codes)
    elif column.data_type == "string":
        value = f"left({cell}, {column.max_length})" if column.max_length else cell
    elif column.data_type == "float":
        value = to_number(cell, "float", otherwise="float('inf')")
    else:
        value = to_exact_numeric(cell, column.data_type)
    return f"IF({is_missing(cell, markers)}, NULL, {value})"


def is_cast_failure(
    cell: str, value: str, column: ColumnSpec, markers: Iterable[str]
) -> str:
    """Check whether the numeric cast result ``value`` indicates a non-numeric cell or overflow."""
    if column.data_type == "float":
        return f"abs({value}) = float('inf')"
    return f"{value} IS NULL AND NOT {is_missing(cell, markers)}"
