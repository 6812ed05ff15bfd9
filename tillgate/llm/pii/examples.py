"""Labelled training sentences: synthetic PII and similar non-PII values, with and without context keywords."""

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# In a template, # is a digit, % a digit from 2 to 9, ~ a hexadecimal digit, & a word and ^ a capitalised word.
# Each entry is (kind, templates that are PII without context, templates that need a context prefix, prefixes).
_PII_TEMPLATES = (
    (
        "email",
        (
            "&.##@&.com",
            "& [at] & [dot] com",
            "&(at)&(dot)org",
            "&.& at & dot net",
            "&[at]&.de",
            "&@& dot org",
        ),
        ("& at & dot &",),
        ("email", "E-mail:", "write to", "contact", "reach me:"),
    ),
    (
        "ip",
        (
            "1#.1##.%#.%",
            "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
            "fe80::~~~~:~~~~:~~~~",
            "2001:db8::~~",
            "2a0#:~~~::%",
        ),
        (),
        ("IP", "client address", "login from", "host"),
    ),
    (
        "card",
        (),
        (
            "4###############",
            "5### #### #### ####",
            "4###-####-####-####",
            "37## ###### #####",
        ),
        ("card number", "Visa", "credit card:", "my card is"),
    ),
    (
        "phone",
        (
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0% ## ## ## ##",
            "(0%#) #### ####",
            "+1 %## %## ####",
        ),
        (
            "%#########",
            "%## %## ####",
            "%##-####",
            "0%## #######",
            "0%### ######",
            "+%# %## ###",
        ),
        (
            "call",
            "Phone:",
            "Tel.",
            "my mobile is",
            "fax",
            "call me on",
            "you can reach us at",
        ),
    ),
    (
        "ssn",
        ("%##-%#-####", "1##-%#-####"),
        ("1###%####", "2## %# ####"),
        ("SSN", "social security number", "SSN:"),
    ),
    (
        "birth_date",
        (),
        ("19##-0%-1#", "1#.0%.19##", "0%/2#/19##", "%/%/200#"),
        ("born", "born on", "Date of birth:", "DOB", "geboren am"),
    ),
    (
        "address",
        ("%## ^ Street", "%# ^ Road", "%### ^ ^ Ave", "% ^ Lane", "%## ^ Blvd"),
        (),
        ("lives at", "Address:", "ship to", "moved to"),
    ),
    (
        "iban",
        (),
        ("DE## #### #### #### #### ##", "FR#########################"),
        ("IBAN", "account", "transfer to"),
    ),
)
_NON_PII_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.20##",
    "0%/2#/20##",
    "19##-0%-1#",
    "19##-20##",
    "1#:%#",
    "1#:%#:%#",
    "%.#.#",
    "%.##.#",
    "%##.###.###.###",
    "%.##.####.###",
    "%#",
    "%##",
    "20##",
    "%####",
    "%#####",
    "%#######",
    "%########",
    "%#########",
    "%###############",
    "%# ###",
    "%## ### ###",
    "%##.##",
    "%###.##",
    "%#.######",
    "978-%-###-#####-#",
    "%##-%##",
    "%# %# %# %# %#",
    "19## 19## 20## 20##",
    "AB##################",
    "&-%##-%##-####",
    "&/%#########/&",
    "$%###.##",
    "& at & dot &",
    "~~:~~:~~:~~:~~:~~",
    "~~~~~~~~~~~~~~~~~~~~~~~~",
    "&=~~~~~~~~~~~~~~~~~~",
    "20##-0%-1# 1#:%#",
)
_HARD_NEGATIVE_TEMPLATES = (
    "%##-%##-####",
    "%##-%#-####",
    "%#########",
    "%###-####-####-####",
    "%##.%##.####",
    "%########",
)
_NON_PII_PREFIXES = (
    "order",
    "Invoice no.",
    "part number",
    "ticket",
    "serial:",
    "tracking id",
    "version",
    "SKU",
)
_UNITS = ("USD", "bytes", "people", "km", "rows")


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits[2:]),
        "~": lambda: rng.choice(string.hexdigits[:16]),
        "&": lambda: _random_word(rng),
        "^": lambda: _random_word(rng).title(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _format_in_groups_of_four(value: str, separator: str) -> str:
    return separator.join(value[start : start + 4] for start in range(0, len(value), 4))


def _generate_checksummed_number(rng: random.Random) -> tuple[str, str, str]:
    """Return ``(kind, value, suffix)`` for a random IBAN or card number with valid check digits."""
    if rng.random() < 0.5:
        country, length = rng.choice([("DE", 18), ("ES", 20), ("FR", 23), ("BE", 12)])
        account = _fill_template("#" * length, rng)
        check_digits = (
            98
            - int(account + "".join(str(int(letter, 36)) for letter in country) + "00")
            % 97
        )
        return (
            "iban",
            _format_in_groups_of_four(
                f"{country}{check_digits:02}{account}", rng.choice(["", " "])
            ),
            "",
        )
    digits = _fill_template("4" + "#" * 14, rng)
    total = sum(
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(digits)
    )
    suffix = _fill_template(rng.choice(["0%/2#", "###", ""]), rng)
    return (
        "card",
        _format_in_groups_of_four(
            f"{digits}{-total % 10}", rng.choice(["", " ", ".", "-"])
        ),
        suffix,
    )


def _generate_example(rng: random.Random) -> tuple[str | None, str, str, str]:
    """Return a random ``(kind, prefix, value, suffix)`` example. ``kind`` is None for non-PII values."""
    draw = rng.random()
    if draw < 0.42:
        kind, standalone, contextual, prefixes = rng.choice(_PII_TEMPLATES)
        template = rng.choice(standalone + contextual)
        return (
            kind,
            (
                rng.choice(prefixes)
                if template in contextual or rng.random() < 0.5
                else ""
            ),
            _fill_template(template, rng),
            "",
        )
    if draw < 0.44:
        templates = rng.choice(["+1 (%##) %##-####", "+1 %##-%##-####"]), rng.choice(
            ["%####", "%#.%##.%#"]
        )
        return "phone", "", *[_fill_template(template, rng) for template in templates]
    if draw < 0.52:
        kind, value, suffix = _generate_checksummed_number(rng)
        return kind, "", value, suffix
    if draw < 0.62:
        return (
            None,
            rng.choice(_NON_PII_PREFIXES),
            _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng),
            "",
        )
    if draw < 0.66:
        return (
            None,
            "",
            _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng),
            rng.choice(_UNITS),
        )
    if draw < 0.72:
        prefix = rng.choice(rng.choice(_PII_TEMPLATES)[3])
        return (
            None,
            prefix,
            _fill_template(
                rng.choice(["%#", "20##", "1#:%#", "%##.##", "%#####"]), rng
            ),
            "",
        )
    return None, "", _fill_template(rng.choice(_NON_PII_TEMPLATES), rng), ""


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences with ground-truth ``spans``. All values are synthetic."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        kind, prefix, value, suffix = _generate_example(rng)
        before = "".join(
            f"{word} "
            for word in [*[_random_word(rng) for _ in range(rng.randint(0, 5))], prefix]
            if word
        )
        after = f" {suffix}" if suffix else rng.choice(["", ".", ",", "", "\n"])
        spans = (
            [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
            if kind
            else []
        )
        rows.append(
            {"text": f"{before}{value}{after} {_random_word(rng)}", "spans": spans}
        )
    rows_array = from_json(lit(json.dumps(rows)), f"array<struct<{LABELLED_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))
