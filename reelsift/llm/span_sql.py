"""Spark SQL expression builders for text spans. A span has a ``start`` and an exclusive ``end`` in code points.

A text can contain a very large number of spans, so these expressions never rescan the text or span array per span.
"""

from collections.abc import Callable

# Prepended to a UTF-32 slice so that a leading zero-width no-break space is not mistaken for a BOM and dropped.
_BYTE_ORDER_MARK = "X'0000FEFF'"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``. Spark evaluates the value once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Compute the inclusive prefix scan of an array in O(log n) passes (Hillis and Steele, 1986).

    ``combine`` is a format string for a binary operation whose identity element is zero.
    """
    passes = "sequence(0, int(log2(greatest(size(_given), 1))))"
    combined = combine.format(
        "_own", "coalesce(get(_sums, _i - shiftleft(1, _pass)), 0)"
    )
    step = f"(_sums, _pass) -> transform(_sums, (_own, _i) -> {combined})"
    return let("_given", values, f"aggregate({passes}, _given, {step})")


def regex_match_spans(text: str, pattern: str, kind: str, prefilter: str) -> str:
    """Return the ``start``, ``end``, ``kind`` and ``value`` of each leftmost non-overlapping match.

    ``pattern`` must not produce empty matches. Only texts that satisfy the cheap ``prefilter`` condition are searched.
    Offsets are derived from the lengths of the matches and of the gaps between them.
    """
    lengths = f"zip_with(split({text}, r'{pattern}', -1), _values, (_gap, _v) -> length(_gap) + nvl(length(_v), 0))"
    span = f"struct(_ends[_n] - length(_v) AS start, _ends[_n] AS end, '{kind}' AS kind, _v AS value)"
    spans = let(
        "_ends",
        prefix_scan(lengths, "{} + {}"),
        f"transform(_values, (_v, _n) -> {span})",
    )
    matches = let(
        "_values",
        f"regexp_extract_all({text}, r'{pattern}', 0)",
        f"if(size(_values) > 0, {spans}, array())",
    )
    return f"if({prefilter}, {matches}, array())"


def encode_fixed_width(text: str) -> str:
    """Encode the text as UTF-32 (four bytes per code point) so that ``piece`` can slice it in constant time."""
    return f"encode({text}, 'UTF-32')"


def piece(encoded: str, start: str, end: str) -> str:
    """Return a substring of a text encoded by ``encode_fixed_width``. Out-of-range offsets are clamped."""
    byte_slice = f"substring({encoded}, 4 * greatest({start}, 0) + 1, 4 * ({end} - greatest({start}, 0)))"
    return f"decode(concat({_BYTE_ORDER_MARK}, {byte_slice}), 'UTF-32')"


def reach(spans: str) -> str:
    """Return the maximum ``end`` before each span, followed by the overall maximum. Spans must be sorted by start."""
    return prefix_scan(f"concat(array(0), {spans}.end)", "greatest({}, {})")


def mask_spans(
    text: str,
    spans: str,
    label: Callable[[str, str], str] = lambda kind, _: f"upper({kind})",
) -> str:
    """Replace each span in the text with a ``<KIND>`` placeholder.

    Spans must be sorted by start; overlapping spans are merged under the first one's placeholder. ``label`` builds
    the text between the angle brackets from a span's kind and value.
    """
    gap = piece("_wide", "_reach[_n]", "_s.start")
    value = piece("_wide", "_s.start", "_s.end")
    segment = f"if(_s.start < _reach[_n], '', {gap} || '<' || {label('_s.kind', value)} || '>')"
    suffix = piece("_wide", "element_at(_reach, -1)", "int(length(_wide) DIV 4)")
    masked = f"array_join(transform({spans}, (_s, _n) -> {segment}), '') || {suffix}"
    return f"if(size({spans}) > 0, {let('_wide', encode_fixed_width(text), let('_reach', reach(spans), masked))}, {text})"


def extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def luhn_sum(number: str) -> str:
    """Compute the Luhn sum of a digit string, which is a multiple of 10 if the check digit is valid."""
    term = "if(_place % 2 = 0, int(_d), 2 * int(_d) - if(_d > '4', 9, 0))"
    terms = f"transform(regexp_extract_all(reverse({number}), '[0-9]', 0), (_d, _place) -> {term})"
    return f"aggregate({terms}, 0, (_sum, _term) -> _sum + _term)"


def iban_remainder(iban: str) -> str:
    """Compute the ISO 7064 mod-97 remainder of an IBAN, which is 1 if the check digits are valid."""
    characters = (
        f"regexp_extract_all(substr({iban}, 5) || left({iban}, 4), '[0-9A-Z]', 0)"
    )
    shifted = "if(_c < 'A', _rest * 10 + ascii(_c) - 48, _rest * 100 + ascii(_c) - 55)"
    return f"aggregate({characters}, 0, (_rest, _c) -> {shifted} % 97)"
