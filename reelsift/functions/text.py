"""Tokenization and splitting of titles, search queries and genre lists."""

# A search token consists of letters, digits and underscores. It may also contain an apostrophe, period or colon between
# letters, or an apostrophe, period or comma between digits. Possessive quantifiers avoid stack overflow on long tokens.
TOKEN_PATTERN = r"(?:\p{L}++(?:['.:]\p{L}++)*+|\p{N}++(?:['.,]\p{N}++)*+|_)++"

# Bucket for rows whose grouping key is missing.
MISSING_BUCKET = "No group"


def lower_case(text: str) -> str:
    """Lowercase text independently of locale by first mapping the capitals special-cased in Turkish and Lithuanian."""
    return f"lower(translate(replace({text}, 'İ', 'i̇'), 'IJÌÍĨĮ', 'ijìíĩį'))"


def tokenize(text: str) -> str:
    """Extract lowercase search tokens, preserving order and duplicates. Null text yields an empty array."""
    return f'coalesce(regexp_extract_all({lower_case(text)}, r"{TOKEN_PATTERN}", 0), array())'


def split_title_words(title: str) -> str:
    """Split a title on spaces for word vector lookup, preserving case, punctuation and empty strings."""
    return f"split({title}, ' ', -1)"


def join_words(words: str) -> str:
    """Join words with single spaces. This is the exact inverse of ``split_title_words``."""
    return f"array_join({words}, ' ')"


def split_genres(genres: str) -> str:
    """Split a pipe-delimited genre list, preserving order, duplicates and empty labels."""
    return f"split({genres}, r'\\|', -1)"


def genre_buckets(genres: str) -> str:
    """Return a row's aggregation buckets: its distinct genre labels, or ``MISSING_BUCKET`` if the list is null."""
    return f"coalesce(array_distinct({genres}), array('{MISSING_BUCKET}'))"
