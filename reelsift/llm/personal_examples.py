"""Labelled training examples for the PII model, generated in Spark by inserting synthetic values into corpus excerpts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.corpus import sample_excerpt, prefilter_by_ids
from reelsift.llm.span_sql import iban_remainder, let, luhn_sum

EXAMPLES_PER_EXCERPT = 16
EXCERPT_CHARACTERS = 1000
CONTEXT_CHARACTERS = 70


class ExampleTemplate(NamedTuple):
    """Value ``formats`` and the context phrases (``settings``) whose ``{}`` they fill. Both are ``|``-separated lists.

    In a format, ``#`` is a digit, ``%`` a digit from 2 to 9, ``&`` a hex digit, ``^`` an uppercase letter, ``~`` a
    word, ``*`` a capitalized word, ``=`` a month, ``!`` a Luhn check digit, and ``??`` the IBAN check digits.
    """

    personal: bool
    formats: str
    settings: str


_MONTHS = "January February March April May June July August September October November December Jan Feb Sep Oct Dec"
_PHONE_FORMATS = "(%##) %##-####|(%##)%##-####|%##-%##-####|%##.%##.####|0%# #### ####|0% ## ## ## ##|(0%#) #### ####"
_NUMBER_FORMATS = "%##-####|%#########|%## ### ####|%## ### ###|0%## #######|0%##/######|0%#########|%## ## ## ##|0%### ######"
_ID_FORMATS = "%########|%## ## ####|^########|^^#######|%#######^|^^ ## ## ## ^|^^######^|%##########"
_DATE_FORMATS = "19%#-0%-1#|200#-11-2#|1#/0%/19%#|%/2#/200#|2#.0%.19%#|%/%/%#|% = 19%#|1#th = 200#|= 2#, 19%#|= %, 200#"
_NAME_FORMATS = "* *|* *|* *|* ^. *|* * *"

EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        True,
        "~ at ~ dot com|~ [at] ~ [dot] org|~(at)~.de|~.~ [at] ~.net|~ dot ~ at ~ dot edu|~## @ ~.com|~ AT ~ DOT fr"
        "|~{at}~{dot}es|~@~ dot com",
        "{}|{}|email {}|Write to {} for more|contact: {}|Mail: {}|correo {}",
    ),
    ExampleTemplate(
        True,
        "~.~ at ~.com|~## at ~.org",
        "email: {}|my e-mail is {}|send mail to {}|courriel : {}",
    ),
    ExampleTemplate(
        False,
        "~ at ~.com|available at ~.org|hosted at ~.~.net|look at ~.py|~ at www.~.com",
        "{}|{}|see {}",
    ),
    ExampleTemplate(
        True,
        "2&&&:&&&:&&&&:&&&&:&&&&:&&&:&&&&:&&&&|2&&&:&&&::&&&&:&&|fe80::&&&&:&&&&:&&&&:&&&&|&&:&&:&&:&&:&&:&&",
        "{}|client {} connected|IP: {}|MAC address {}|login from {}",
    ),
    ExampleTemplate(
        False,
        "1#:3#:4#|0#:2#:1#|%:%:%|##:##:##:##|%:1#:2#",
        "{}|{}|time {}|at {} UTC|in a ratio of {}",
    ),
    ExampleTemplate(
        True,
        "4###.####.####.###!|5### #### #### ###!|4###-####-####-###!|37## ###### ####!|4##############!",
        "card {} 11/29|{} 04/31|Visa {} 123|paid with {} 4|2 {}|Kreditkarte {} 08|{} 12 28",
    ),
    ExampleTemplate(
        False,
        "####-####-####-####|#### #### #### ####|%###############",
        "{}|{}|serial {}|tracking {}|code {}",
    ),
    ExampleTemplate(
        True,
        "DE?? #### #### #### #### ##|GB?? ^^^^ #### #### #### ##|FR??#######################|ES??####################"
        "|NL??^^^^##########",
        "{}|IBAN {}|transfer to {} today|Konto: {}|cuenta {}",
    ),
    ExampleTemplate(
        False,
        "^^############|^^## #### #### ####|^^##^^^^########|^^#########^^",
        "{}|{}|part {}|tracking {}",
    ),
    ExampleTemplate(
        True, _PHONE_FORMATS, "{}|{}|{} (mobile)|or {}|Tel: {}|call {} now"
    ),
    ExampleTemplate(
        True,
        f"{_PHONE_FORMATS}|{_NUMBER_FORMATS}",
        "Phone: {}|call me at {}|Tel. {}|my mobile number is {}|Fax {}|reach her on {}|Telefon: {}|téléphone : {}"
        "|teléfono {}|text {} anytime|cell {}|ring the front desk on {}",
    ),
    ExampleTemplate(
        False,
        f"{_NUMBER_FORMATS}|{_ID_FORMATS}|%##-%##-####|%##-##-####",
        "order {}|Invoice no. {}|ticket #{}|serial number {}|part {}|Ref: {}|Rechnung {}|commande {}|pedido {}"
        "|error code {}|your order number is {}|the invoice from May, {}",
    ),
    ExampleTemplate(
        False,
        "%######|%########|%#########|% ### ###|%# ### ###|%.###.###|%.########|%####.##|%############|%## ### ###",
        "{}|{}|{}|€{}|{} people|{} bytes|total {}|{} EUR|id={}|/item/{}/",
    ),
    ExampleTemplate(
        False,
        "978-#-###-#####-#|1#.#.#####.###|19##-20##|## ## ## ##|1# 2# 3# 4# 5# 6#|10.####/######|###.###-###.###"
        "|20##-0%-1# 1#|%##.%##.%##.%###",
        "{}|{}|ISBN {}|version {}|doi:{}",
    ),
    ExampleTemplate(
        False,
        "&&&&e#######b&&&&|&&a0#########c&&&&&&|0######ea&&&&&&&&|&&&&&d%########|~_%#########|~-0#######.~"
        "|%#.%#.%# St",
        "{}|{}|commit {}|key={}|file {}",
    ),
    ExampleTemplate(
        True, "%##-##-####", "{}|SSN {}|ssn: {}|social security number is {}"
    ),
    ExampleTemplate(
        True,
        _ID_FORMATS,
        "SSN: {}|passport number {}|driver license {}|national insurance number {}|DNI {}|Personalausweis {}"
        "|passeport {}|taxpayer id {}",
    ),
    ExampleTemplate(
        True,
        _DATE_FORMATS,
        "born {}|was born on {}|DOB: {}|Date of birth: {}|my birthday is {}|geboren am {}|né le {}|nacido el {}"
        "|born at home on {}|born in a small town, {}",
    ),
    ExampleTemplate(
        False,
        _DATE_FORMATS,
        "{}|{}|on {}|published {}|Last updated: {}|due {}|am {}|since {}|founded on {}",
    ),
    ExampleTemplate(
        True,
        "%## * Street|%# * Road|%### * * Avenue|% * Lane|%## * St|%### * Blvd|%#^ * Drive|%# rue de *|*straße %#"
        "|*weg %|Calle * %#|%## * Terrace",
        "{}|{}, Apt 4|lives at {}|Address: {}|ship to {}|wohnt in {}|adresse : {}|vive en {}",
    ),
    ExampleTemplate(
        False,
        "%# *|20## * *|%## * *|* %|* %#|* * 20##|Chapter %|* %##|% * * *",
        "{}|{}|{}|see {}|in {},|the {} was",
    ),
    ExampleTemplate(
        True,
        _NAME_FORMATS,
        "Mr. {}|Mrs {} said|Dr. {}|Dear {},|my name is {}|Name: {}|signed by {}|Regards, {}|Frau {}|Madame {}"
        "|me llamo {}|Patient {} was",
    ),
    ExampleTemplate(
        False,
        f"{_NAME_FORMATS}|The * *|* University|New *|* Public License|St * *|* Street",
        "{}|{}|{}|in {}|the {} is|under the {}",
    ),
)


def _pick_choice(choices: str, hash_expr: str) -> str:
    return let("_choices", choices, f"_choices[int(pmod({hash_expr}, size(_choices)))]")


def _fill_format(format_expr: str) -> str:
    """Return SQL that generates a value in the given format, seeded by hashes of the ``example`` column."""

    def salted_hash(salt: str) -> str:
        return f"xxhash64(example, _at, {salt})"

    def pick_char(characters: str, salt: str = "0") -> str:
        return f"substr('{characters}', 1 + int(pmod({salted_hash(salt)}, {len(characters)})), 1)"

    syllable = f"{pick_char('aeiou', '_k')} || {pick_char('bcdfghklmnprstvw', '-_k')}"
    word = f"array_join(transform(sequence(1, 1 + int(pmod({salted_hash('99')}, 4))), _k -> {syllable}), '')"
    capital = pick_char("ABCDEFGHJKLMNPRSTVW")
    placeholder_exprs = {
        "#": pick_char("0123456789"),
        "%": pick_char("23456789"),
        "&": pick_char("0123456789abcdef"),
        "^": capital,
        "~": f"{pick_char('bdfjlmprst')} || {word}",
        "*": f"{capital} || {word}",
        "=": _pick_choice(f"split('{_MONTHS}', ' ')", salted_hash("0")),
    }
    cases = " ".join(
        f"WHEN '{placeholder}' THEN {expr}"
        for placeholder, expr in placeholder_exprs.items()
    )
    raw_value = f"array_join(transform(split({format_expr}, ''), (_mark, _at) -> CASE _mark {cases} ELSE _mark END), '')"
    luhn_digit = f"string(pmod(-{luhn_sum("replace(_drawn, '!', '0')")}, 10))"
    iban_digits = (
        f"lpad(string(98 - {iban_remainder("replace(_drawn, '??', '00')")}), 2, '0')"
    )
    return let(
        "_drawn",
        raw_value,
        f"replace(replace(_drawn, '!', {luhn_digit}), '??', {iban_digits})",
    )


def generate_synthetic_examples(
    docs: DataFrame, num_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` examples of ``text`` and PII ``spans``.

    Each example embeds one value from ``EXAMPLE_TEMPLATES`` in corpus text. One document is sampled for every
    ``EXAMPLES_PER_EXCERPT`` examples; if there are too few, all are used and reused. Rows with a null id are skipped,
    a null text is treated as empty, and empty input returns no examples.
    """
    max_excerpts = -(-num_rows // EXAMPLES_PER_EXCERPT)
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_ids = (
        docs.select("doc_id")
        .filter("doc_id IS NOT NULL")
        .orderBy(sample_key)
        .limit(max_excerpts)
    )
    excerpts = (
        prefilter_by_ids(docs, sampled_ids)
        .select(
            sample_key.alias("draw"),
            F.expr(
                f"make_valid_utf8(nvl({sample_excerpt(EXCERPT_CHARACTERS, seed)}, '')) AS text"
            ),
        )
        .orderBy("draw", "text")
        .limit(max_excerpts)
        .selectExpr("sort_array(collect_list(text)) AS texts")
        .selectExpr(
            "size(texts) AS excerpts", "posexplode(texts) AS (number, background)"
        )
    )
    template_structs = ", ".join(
        f"struct({template.personal} AS personal, '{template.formats}' AS formats, '{template.settings}' AS settings)"
        for template in EXAMPLE_TEMPLATES
    )

    def sample_context(salt: int) -> str:
        start = f"1 + int(pmod(xxhash64(example, {salt}), greatest(length(background) - {CONTEXT_CHARACTERS}, 1)))"
        return f"substr(background, {start}, {CONTEXT_CHARACTERS})"

    return (
        excerpts.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "number"
        )
        .selectExpr(
            "background",
            f"explode(sequence(number, {num_rows - 1}, excerpts)) AS number",
        )
        .selectExpr("background", f"xxhash64(number, {seed}) AS example")
        .selectExpr(
            "*", f"{_pick_choice(f'array({template_structs})', 'example')} AS recipe"
        )
        .selectExpr(
            "*",
            f"split({_pick_choice("split(recipe.settings, '[|]')", 'xxhash64(example, 1)')}, '[{{][}}]') AS setting",
            f"{_fill_format(_pick_choice("split(recipe.formats, '[|]')", 'xxhash64(example, 2)'))} AS value",
        )
        .selectExpr("*", f"{sample_context(3)} || ' ' || setting[0] AS opening")
        .selectExpr(
            f"opening || value || setting[1] || ' ' || {sample_context(4)} AS text",
            "if(recipe.personal, array(struct(length(opening) AS start, length(opening || value) AS end)), array())"
            " AS spans",
        )
    )
