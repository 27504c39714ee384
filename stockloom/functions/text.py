"""Column expressions for code mapping, pattern matching and string formatting."""

from collections.abc import Iterable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, substring, when


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ean13_check_digit(barcode: Column) -> Column:
    """Compute the expected EAN-13 check digit, or null if the barcode is not exactly 13 ASCII digits."""
    weights = (1, 3) * 6
    weighted_sum = sum(
        substring(barcode, pos, 1).cast("int") * weight
        for pos, weight in enumerate(weights, 1)
    )
    return when(is_full_match(barcode, "[0-9]{13}"), pmod(-weighted_sum, lit(10)))


def format_template(template: str) -> Column:
    """Replace each `{column}` placeholder with that column's value, rendering nulls as `null`."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(repr(literal_text))
        if column:
            parts.append(f"coalesce(string({column}), 'null')")
    return expr(f"concat({', '.join(parts)})")


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition, or null if none is true."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def translate_code(code_col: str, mapping: Mapping[str, object]) -> Column:
    """Map the codes in `code_col` to their values, returning null for unmapped codes."""
    column = col(code_col)
    return first_match((column == code, value) for code, value in mapping.items())
