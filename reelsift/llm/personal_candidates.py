"""PII detection rules: strict patterns, loose patterns that generate candidates, and candidate features.

All patterns run in linear time and constant stack space: quantifiers are bounded or possessive, and matching is never
retried from the middle of a run that has just failed.
"""

from typing import NamedTuple

from reelsift.llm.boosting import NUM_FEATURE_LEVELS
from reelsift.llm.span_sql import extract_digits, iban_remainder, let, luhn_sum, piece


class PiiPattern(NamedTuple):
    """A PII regex with two SQL predicates.

    ``hint`` is a cheap prefilter on ``text`` and ``has_digit`` that must hold for any text containing a match.
    ``valid`` validates the matched ``s.value``.
    """

    kind: str
    regex: str
    hint: str
    valid: str = "true"


def _digit_count_between(min_digits: int, max_digits: int) -> str:
    return f"length({extract_digits('s.value')}) BETWEEN {min_digits} AND {max_digits}"


# Matches are treated as PII regardless of context.
STRICT_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
    ),
    PiiPattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "has_digit",
        r"forall(split(s.value, r'\.'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "has_digit",
        f"{_digit_count_between(12, 19)} AND {luhn_sum('s.value')} % 10 = 0",
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "has_digit AND contains(text, '+')",
        _digit_count_between(9, 15),
    ),
)

_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}\.?"
_AT = r"(?: ?[\[({<](?i:at)[\])}>] ?| (?:at|AT|@) |@)"
_DOT = r"(?: ?[\[({<](?i:dot)[\])}>] ?| (?:dot|DOT) |\.)"
_TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Sr|Sra|Señor|Señora|Dear|Patient|Contact"
_FRENCH_STREET = r"(?: (?:rue|avenue|de|du|la)){0,3}"
_NAME = r"\p{Lu}[\p{Ll}\x27-]{1,20}+"

# Matches are only candidates, and may overlap each other and the strict matches.
LOOSE_PATTERNS = (
    PiiPattern(
        "mailbox",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_DOT}[\w+-]{{1,30}}+)?{_AT}"
        rf"[\w-]{{1,63}}+(?:{_DOT}[A-Za-z][\w-]{{1,62}}+){{1,4}}",
        rf"text RLIKE r'(?:[aA][tT][ \])}}>]|@) ?[\w-]{{1,63}}+{_DOT}[A-Za-z]'",
    ),
    PiiPattern(
        "device",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?!\w)",
        "contains(text, ':')",
    ),
    PiiPattern(
        "payment",
        r"\d(?<!\d\d)\d{3}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
        "has_digit",
    ),
    PiiPattern(
        "account",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "has_digit",
    ),
    PiiPattern(
        "telephone",
        r"[+(\d](?<!\d\d)\d(?:[ ./-]?\d|\) ?\d| \(\d){5,}+",
        "has_digit",
        _digit_count_between(7, 15),
    ),
    PiiPattern(
        "identity",
        r"[A-Z\d](?<!\w\w)(?:\d\d[ -]\d\d[ -]\d{4}|[A-Z](?: \d\d){3} [A-Z]|[A-Z]?\d{6,10}[A-Z]?)(?!\w)",
        "has_digit",
    ),
    PiiPattern(
        "birthdate",
        rf"\d(?<!\d\d)(?:\d{{0,3}}([./-])\d\d?\1\d{{2,4}}|\d?(?:th|st|nd|rd|\.)? {_MONTH} \d{{4}})(?!\d)",
        "has_digit",
    ),
    PiiPattern(
        "birthdate",
        rf"{_MONTH} \d\d?(?:th|st|nd|rd)?, \d{{4}}(?!\d)",
        r"has_digit AND text RLIKE r', \d{4}'",
    ),
    PiiPattern(
        "address",
        rf"\d(?<!\w\w)\d{{0,4}}[A-Za-z]?,?{_FRENCH_STREET}(?: {_NAME}){{1,3}}",
        "has_digit",
    ),
    PiiPattern(
        "address", rf"{_NAME}(?: {_NAME})?,? \d{{1,4}}[a-z]?(?!\w|[./-]\d)", "has_digit"
    ),
    PiiPattern(
        "name",
        rf"{_NAME}(?<!\b(?:{_TITLES}))(?: \p{{Lu}}\.)?(?: {_NAME}){{1,2}}",
        "true",
    ),
)

# Context keywords for each candidate kind, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "mailbox": "e-?mail|mail|write|contact|reach|send|schreib\\w*|courriel|correo",
    "device": "ip|ipv6|mac|host|client|device|login|logged|connect\\w*",
    "payment": "card|visa|mastercard|amex|paid|pay|payment|charged?|\\w*karte|carte|tarjeta",
    "account": "iban|account|bank|transfer|wire|konto|compte|cuenta",
    "telephone": "tel|\\w*phone|call|called|mobile|cell|fax|text|ring|dial|reach|whatsapp|tel[eé]fono?|handy|móvil",
    "identity": "ssn|security|passport|licen[cs]e|insurance|taxpayer|national|\\w*ausweis|passeport|dni|pasaporte",
    "birthdate": "born|birth|birthday|birthdate|dob|geboren|geburts\\w*|née?|naissance|nacid[oa]|nacimiento",
    "address": "address|lives?|living|resid\\w*|ship|deliver|home|moved|wohnt|adresse|habite|vive|dirección",
    "name": "name|named|signed|regards|sincerely|customer|applicant|employee|heiße|appelle|nom|llamo|nombre",
}
CANDIDATE_KINDS = tuple(CONTEXT_KEYWORDS)

# Keywords indicating that the following number or name does not refer to a person.
_NON_PII_KEYWORDS = (
    "order|invoice|ticket|tracking|serial|part|model|sku|isbn|doi|ref|reference|version|build|release\\w*|total|price"
    "|population|published|updated|founded|due|page|chapter|visit|see|available|hosted|docs|error|code|checksum|time"
    "|bestell\\w*|rechnung|commande|facture|pedido|factura"
)
_STREET_KEYWORDS = (
    "street|st|road|rd|avenue|ave|lane|ln|drive|way|boulevard|blvd|court|place|terrace|\\w*straße|\\w*strasse|\\w*weg"
    "|\\w*platz|\\w*allee|rue|calle|avenida|plaza"
)
_INSTITUTION_KEYWORDS = "the|university|company|inc|ltd|license|public|foundation|city|river|bank|group|institute|states|new"
_UNIT_KEYWORDS = "usd|eur|dollars|euros|people|bytes|km|kg|ms|units|views|items|points"

CHARACTERS_BEFORE, CHARACTERS_AFTER = 48, 24


def _keyword_regex(words: str) -> str:
    return rf"r'(?iU)\b(?:{words})\b'"


def _distance_to_preceding_keyword(words: str) -> str:
    """Return SQL for the number of characters between the nearest preceding keyword and the candidate."""
    pattern = _keyword_regex(words)
    return f"if(c.before RLIKE {pattern}, length(element_at(split(c.before, {pattern}), -1)), {NUM_FEATURE_LEVELS})"


def _case_by_kind(build_expr) -> str:
    return f"CASE s.kind {' '.join(f"WHEN '{kind}' THEN {build_expr(words)}" for kind, words in CONTEXT_KEYWORDS.items())} END"


# SQL expressions over the candidate span ``s`` and its context ``c``.
FEATURES = {
    **{f"is_{kind}": f"s.kind = '{kind}'" for kind in CANDIDATE_KINDS},
    "characters": "length(s.value)",
    "digits": f"length({extract_digits('s.value')})",
    "capitals": r"regexp_count(s.value, r'\p{Lu}')",
    "digit_groups": "regexp_count(s.value, '[0-9]+')",
    "first_group": "length(regexp_extract(s.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(s.value), '[0-9]+', 0))",
    **{
        name: f"length(s.value) - length(replace(s.value, '{separator}'))"
        for name, separator in {
            "spaces": " ",
            "dots": ".",
            "dashes": "-",
            "slashes": "/",
            "colons": ":",
        }.items()
    },
    "brackets": r"s.value RLIKE r'[\[({<]'",
    "dial_prefix": "left(s.value, 1) IN ('+', '0')",
    "spelled_out": "s.value RLIKE '(?i) dot |@'",
    "luhn": f"{luhn_sum('s.value')} % 10 = 0",
    "iban": f"s.kind = 'account' AND {iban_remainder('s.value')} = 1",
    "year": r"s.value RLIKE r'(?<!\d)(?:19|20)\d\d(?!\d)'",
    "street": f"s.value RLIKE {_keyword_regex(_STREET_KEYWORDS)}",
    "institution": f"s.value RLIKE {_keyword_regex(_INSTITUTION_KEYWORDS)}",
    "cue_distance": _case_by_kind(_distance_to_preceding_keyword),
    "cue_after": _case_by_kind(lambda words: f"c.after RLIKE {_keyword_regex(words)}"),
    "harmless_distance": _distance_to_preceding_keyword(_NON_PII_KEYWORDS),
    "titled": rf"c.before RLIKE r'\b(?:{_TITLES})\.? \z'",
    "priced": r"c.before RLIKE r'[$€£#] ?\z'",
    "measured": rf"c.after RLIKE r'(?i)^ ?(?:[%€$]|(?:{_UNIT_KEYWORDS})\b)'",
    "glued": r"c.before RLIKE r'\w[./_=-]?\z' OR c.after RLIKE r'^[./_-]?\w'",
}


def features(encoded_text: str) -> str:
    """Return SQL for the ``FEATURES`` array of candidate ``s``, given text encoded with ``encode_fixed_width``."""
    context_before = piece(encoded_text, f"s.start - {CHARACTERS_BEFORE}", "s.start")
    context_after = piece(encoded_text, "s.end", f"s.end + {CHARACTERS_AFTER}")
    values = ", ".join(
        f"least(int({feature}), {NUM_FEATURE_LEVELS - 1})"
        for feature in FEATURES.values()
    )
    return let(
        "c",
        f"struct({context_before} AS before, {context_after} AS after)",
        f"array({values})",
    )
