"""Synthetic training examples for the secret tagger, for use when no labelled data is available.

Fake credentials, hard negatives and lines of source code are injected into corpus excerpts, so the tagger learns both
the corpus's ordinary text and the common key formats. All values are randomly generated.
"""

import string
import uuid
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"
_HEX = "0123456789abcdef"

# Well-known API key formats, as (prefix, alphabet, length after the prefix).
_KEY_FORMATS = (
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
    ("AIza", _URL_SAFE, 35),
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("npm_", _ALPHANUMERIC, 36),
)
_SECRET_NAMES = (
    "password",
    "pwd",
    "db_pass",
    "passphrase",
    "token",
    "client_secret",
    "API_KEY",
    "accessKey",
    "key",
)
_NON_SECRET_NAMES = (
    "user",
    "host",
    "version",
    "path",
    "id",
    "request_id",
    "name",
    "timeout",
    "title",
    "color",
    "contact",
)
_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}='{value}';",
    "{name}: {value}",
    '"{name}": "{value}",',
    "'{name}' => '{value}',",
)
_CALL_TEMPLATES = (
    '{name}("{value}")',
    "set('{name}', '{value}')",
    'env["{name}"] = "{value}"',
    "<{name}>{value}</{name}>",
)
_WORDS = (
    "admin",
    "summer",
    "value",
    "request",
    "server",
    "default",
    "hunter",
    "config",
    "required",
    "missing",
)
_SHORT_WORDS = (
    "to",
    "is",
    "of",
    "get",
    "add",
    "set",
    "new",
    "len",
    "arg",
    "doc",
    "utf",
    "ip",
    "crc",
    "int",
    "test",
)
_STATEMENT_TEMPLATES = (
    "{} = {}",
    "{} = {}({}, {})",
    "{}, {} = {}[{}]",
    "def {}({}, {}={}):",
    "return {}.{} & {}",
    "'{}': '{}',",
    '{} = "{}" % {}',
    '["{}", "{}"]',
    "if {} == {} or {} <= {}:",
    "{} += {}",
    "{}({});",
)


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _random_key(rng: Random) -> str:
    prefix, alphabet, length = rng.choice(_KEY_FORMATS)
    jwt = ".".join(
        start + _random_string(rng, _URL_SAFE, rng.randint(20, 60))
        for start in ("eyJ", "eyJ", "")
    )
    encoded = _random_string(
        rng, rng.choice((_BASE64, _ALPHANUMERIC)), rng.randint(32, 60)
    ) + "=" * rng.randrange(3)
    return rng.choices(
        (prefix + _random_string(rng, alphabet, length), jwt, encoded), (4, 1, 1)
    )[0]


def _random_password(rng: Random) -> str:
    word = rng.choice((str.lower, str.title))(rng.choice(_WORDS))
    weak_password = (
        f"{word}{rng.randrange(10, 9999)}{rng.choice(('', '', '!', '#x7', '_Q'))}"
    )
    alphabet = rng.choice((_ALPHANUMERIC, _URL_SAFE, _BASE64, _HEX, _HEX.upper()))
    return rng.choices(
        (
            weak_password,
            _random_string(rng, alphabet, rng.randint(10, 44)),
            _random_key(rng),
        ),
        (2, 3, 1),
    )[0]


def _random_hard_negative(rng: Random) -> str:
    first, second, third = rng.sample(_WORDS, 3)
    number = rng.randrange(100, 1000)
    return rng.choice(
        (
            str(uuid.UUID(int=rng.getrandbits(128))),
            ".".join(str(rng.randrange(256)) for _ in range(rng.randint(3, 4))),
            _random_string(rng, string.digits, rng.randint(2, 19)),
            _random_string(rng, _HEX, rng.randint(6, 10)),
            f"{first}.{number}@{second}{number % 10}.example.com",
            f"+1 ({number}) 555-{_random_string(rng, string.digits, 4)}",
            f"https://{first}.example.org:8{number}/{second}/{number}?{third}=1",
            f"20{number % 90 + 10}-03-14T09:26:53Z",
            f"get{first.title()}{second.title()}By{third.title()}",
            f"{first}_{second}_v{number}",
            f"/usr/{first}/{second}{number}/{third}.txt",
            first,
        )
    )


def _random_code_term(rng: Random) -> str:
    """Generate an identifier or literal. Like secrets, these mix uppercase letters, lowercase letters and digits."""
    parts = rng.sample(_WORDS + _SHORT_WORDS, rng.randint(1, 4))
    if rng.random() < 0.5:
        parts[rng.randrange(len(parts))] += str(rng.choice((1, 2, 8, 32, 256)))
    escapes = (
        rng.choice((f"\\x{code % 256:02x}", f"\\u{code:04x}"))
        for code in rng.sample(range(1 << 16), 4)
    )
    number = rng.choice(("{:#x}", "{:#010x}", "{:#o}", "{}L")).format(
        rng.getrandbits(rng.choice((4, 16, 32)))
    )
    camel = "".join(map(str.title, parts))
    snake = "_".join(parts)
    identifiers = (
        camel,
        camel[0].lower() + camel[1:],
        camel.lower(),
        snake,
        snake.upper(),
        f"_{snake}",
        f"--{snake}",
    )
    return rng.choice((*identifiers, number, "".join(escapes)))


def _random_code_snippet(rng: Random) -> str:
    """Generate a few statements that may use credential names but never contain a secret."""
    lines = [
        template.format(*(_random_code_term(rng) for _ in range(4)))
        for template in rng.sample(_STATEMENT_TEMPLATES, 2)
    ]
    if rng.random() < 0.3:
        lines.append(
            f"{rng.choice(_SECRET_NAMES)} = {_random_code_term(rng)}({_random_code_term(rng)})"
        )
    return "\n".join(lines)


def _random_secret_line(rng: Random) -> tuple[str, str]:
    """Return a line template with a ``{value}`` placeholder, and the secret to substitute into it."""
    name = rng.choice(_SECRET_NAMES)
    pem_body = "\n".join(
        _random_string(rng, _BASE64, length)
        for length in (64, 64, 64, rng.randint(16, 60))
    )
    pem_label = rng.choice(("", "RSA ", "OPENSSH ")) + "PRIVATE KEY"
    quote = rng.choice("'\"`")
    next_setting = f"{rng.choice(';&,')}{rng.choice(_NON_SECRET_NAMES)}=1"
    candidates = (
        (
            rng.choice(_ASSIGNMENT_TEMPLATES).replace("{name}", name),
            _random_password(rng),
        ),
        (
            rng.choice(
                (f"{quote}{name}: {{value}}{quote}", f"{name}={{value}}{next_setting}")
            ),
            _random_password(rng),
        ),
        (rng.choice(_CALL_TEMPLATES).replace("{name}", name), _random_password(rng)),
        (
            rng.choice(
                ("{value}", "{value}", '"{value}"', "{value}.", "({value})", "{value},")
            ),
            _random_key(rng),
        ),
        (
            f"the {name} {rng.choice(('is ', 'was ', ''))}{{value}}{rng.choice(('', '.'))}",
            _random_password(rng),
        ),
        (
            f"Authorization: {rng.choice(('Bearer', 'Basic'))} {{value}}",
            _random_password(rng),
        ),
        (
            f"postgres://{rng.choice(_WORDS)}:{{value}}@db.example.com/main",
            _random_password(rng),
        ),
        (
            f"-----BEGIN {pem_label}-----\n{{value}}\n-----END {pem_label}-----",
            pem_body + "=" * rng.randrange(3),
        ),
    )
    return rng.choices(candidates, (4, 2, 2, 3, 2, 1, 1, 1))[0]


def _random_non_secret_line(rng: Random) -> str:
    name = rng.choice(_SECRET_NAMES)
    word = rng.choice(_WORDS)
    placeholder = rng.choice(
        ("None", "true", f"${{{word.upper()}}}", f"<{word}>", "****")
    )
    candidates = (
        _random_hard_negative(rng)
        + rng.choice(string.punctuation) * rng.choice((0, 0, 1, 3)),
        rng.choice(_ASSIGNMENT_TEMPLATES).format(
            name=rng.choice(_NON_SECRET_NAMES), value=_random_hard_negative(rng)
        ),
        rng.choice(_ASSIGNMENT_TEMPLATES).format(name=name, value=placeholder),
        f"the {name} {rng.choice(('is', 'was', 'to', 'of'))} {word}",
        _random_code_snippet(rng),
    )
    return rng.choices(candidates, (4, 3, 1, 1, 5))[0]


def plant(excerpt: str, seed: int) -> tuple[str, list[tuple[int, int]]]:
    """Inject non-secret lines and usually one secret into the excerpt. Return the text and any secret's span."""
    rng = Random(seed)
    parts = excerpt.split(" ") if rng.random() < 0.8 else []
    for _ in range(rng.randint(0, 3)):
        parts.insert(rng.randint(0, len(parts)), _random_non_secret_line(rng))
    if rng.random() < 0.3:
        return " ".join(parts), []
    template, secret = _random_secret_line(rng)
    (prefix, suffix), position = template.split("{value}"), rng.randint(0, len(parts))
    before = " ".join([*parts[:position], prefix])
    after = " ".join([suffix, *parts[position:]])
    return before + secret + after, [(len(before), len(before) + len(secret))]
