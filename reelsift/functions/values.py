"""Expressions for cleaning, parsing and sorting numbers and ids."""

# Scores that differ by more than this cannot tie under ``rounded_sort_key``.
TIE_MARGIN = 2e-6


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def floor_at_zero(value: str) -> str:
    """Clamp negative values to zero, preserving nulls."""
    return f"if({value} < 0, 0D, {value})"


def rounded_sort_key(score: str) -> str:
    """Build a sort key with six-decimal precision so that floating-point summation order does not affect ranking."""
    return f"rint({score} * 1e6)"


def parse_id(text: str) -> str:
    """Parse digits with an optional minus sign and trailing ``.0`` as a bigint. Any other input yields null."""
    return rf"try_cast(nullif(regexp_extract({text}, r'\A(-?[0-9]++)(?:\.0)?\z', 1), '') AS bigint)"


def parse_decimal(text: str) -> str:
    """Parse digits with an optional minus sign and fractional part as a double. Any other input yields null."""
    return rf"if({text} RLIKE r'\A-?[0-9]++(?:\.[0-9]++)?\z', try_cast({text} AS double), NULL)"


def document_key(user_id: str, movie_id: str) -> str:
    """Build an exported row's document id: ``1.031`` for user 1 and movie 31, or ``nan31`` if the user is null."""
    return (
        f"concat(coalesce(concat(string({user_id}), '.0'), 'nan'), string({movie_id}))"
    )
