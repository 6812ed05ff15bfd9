"""Generators for candidate PII spans, which may overlap, and the features the tree model uses to classify them.

All logic is expressed as SQL over a single row's ``text``. Quantifiers are possessive or bounded, and patterns cannot
restart within a failed run, so no input causes quadratic matching time or a stack overflow.
"""

from typing import NamedTuple

from tillgate.llm.sql import let, prefix_scan


class CandidateGenerator(NamedTuple):
    """A regex for candidate PII spans, with its prefilter and validation check.

    ``gate`` is a SQL prefilter that must be true for any text with a match. ``check`` is a SQL predicate over ``value``
    and its ``digits``. For a ``strict`` generator, matches that pass the check are PII regardless of the model's score.
    """

    name: str
    kind: str
    gate: str
    pattern: str
    check: str = "true"
    strict: bool = False


_NTH_DIGIT_FROM_RIGHT = "substr(digits, -n, 1)"
_LUHN_TERM = f"int(if(n % 2 = 0, translate({_NTH_DIGIT_FROM_RIGHT}, '0123456789', '0246813579'), {_NTH_DIGIT_FROM_RIGHT}))"
_LUHN_CHECK = f"aggregate(sequence(1, length(digits)), 0, (total, n) -> total + {_LUHN_TERM}) % 10 = 0"
_OCTET_RANGE_CHECK = (
    "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)
_MOD_97 = (
    "aggregate(regexp_extract_all(substr(value, 5) || left(value, 4), '[0-9A-Z]', 0), 0,"
    " (rest, sign) -> (rest * if(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97) = 1"
)
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_STREETS = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Place|Way"

GENERATORS = (
    CandidateGenerator(
        "email",
        "email",
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=True,
    ),
    CandidateGenerator(
        "ipv4",
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _OCTET_RANGE_CHECK,
        strict=True,
    ),
    CandidateGenerator(
        "card",
        "card",
        "has_digit",
        r"[0-9](?:[ -]?[0-9])++",
        f"digits RLIKE '^.{{14,19}}$' AND {_LUHN_CHECK}",
        True,
    ),
    CandidateGenerator(
        "international_phone",
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digits RLIKE '^.{10,15}$'",
        True,
    ),
    CandidateGenerator(
        "spelled_email",
        "email",
        "exists(array('[at]', '(at)', '[dot]', '(dot)', ' dot '), sign -> contains(text, sign))",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?: ?[\[(]at[\])] ?[\w-]++(?:(?:{_DOT}|\.)[\w-]++){{1,4}}"
        rf"|(?:{_AT}|@)[\w-]++(?:{_DOT}[\w-]++){{1,4}})",
        r"value RLIKE r'\W(com|net|org|edu|gov|info|[a-z]{2})$'",
    ),
    CandidateGenerator(
        "ipv6",
        "ip",
        "contains(text, ':')",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?![\w:])",
        "contains(value, '::') OR size(split(value, ':')) = 8",
    ),
    # The strict patterns greedily consume adjacent numbers and then fail validation. The next two are length-bounded.
    CandidateGenerator(
        "lone_phone",
        "phone",
        "has_digit",
        r"(?=[+(\d])(?<!\w)(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    ),
    CandidateGenerator(
        "lone_card",
        "card",
        "has_digit",
        r"(?=\d)(?<!\d)(?:\d{14,19}|\d{4}([ .-])\d{4}\1\d{4}\1\d{4})(?!\d)",
        _LUHN_CHECK,
    ),
    CandidateGenerator(
        "national_phone",
        "phone",
        "has_digit",
        r"(?=[(\d])(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)",
        "length(digits) IN (10, 11)",
    ),
    CandidateGenerator(
        "ssn",
        "ssn",
        "has_digit",
        r"(?=\d)(?<!\w)\d{3}([ -]?)\d{2}\1\d{4}(?!\w)",
        "NOT digits RLIKE '^(000|666|9|...00)|0000$'",
    ),
    CandidateGenerator(
        "iban",
        "iban",
        "has_digit",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _MOD_97,
    ),
    CandidateGenerator(
        "date",
        "birth_date",
        "has_digit",
        r"(?=\d)(?<!\w)\d{1,4}([./-])\d{1,2}\1\d{1,4}(?!\w)",
    ),
    CandidateGenerator(
        "street",
        "address",
        "has_digit",
        rf"(?=\d)(?<!\w)\d{{1,5}} (?:[A-Z][a-z]{{1,20}} ){{1,3}}(?:{_STREETS})\b",
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Context keywords for each kind of PII, followed by prefixes and suffixes that suggest a number is not PII.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|write|contact|reach|courriel|correo",
    "ip": "ip|ipv6|host|client|login|logged",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|telefon|telephone|call|mobile|cell|fax|contact|reach",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "address": "address|lives?|living|home|ship|deliver|moved",
}
_NON_PII_PREFIXES = "order|invoice|isbn|version|release|build|serial|part|sku|ticket|tracking|ref|id|total|model|chapter"
_NON_PII_SUFFIXES = "%|usd|eur|dollars|euros|km|kg|ms|bytes|units|people|rows|times"
_CONTEXT_CHARS = 32

FEATURES = {
    **{
        f"is_{generator.name}": f"span.generator = '{generator.name}'"
        for generator in GENERATORS
    },
    "passes_check": "span.valid",
    "chars": "length(span.value)",
    "digits": "regexp_count(span.value, '[0-9]')",
    "groups": "regexp_count(span.value, '[0-9A-Za-z]+')",
    "first_group": "length(regexp_extract(span.value, '[0-9A-Za-z]+', 0))",
    "last_group": "length(regexp_extract(reverse(span.value), '[0-9A-Za-z]+', 0))",
    "leading_zero": "startswith(span.value, '0')",
    "has_brackets": r"span.value RLIKE r'[\[(]'",
    "has_dots": "contains(span.value, '.')",
    "has_hyphens": "contains(span.value, '-')",
    "announced": "span.announced",
    "other_before": rf"span.before RLIKE r'(?i)\b({_NON_PII_PREFIXES})\b\W*(\w+\W+)?$'",
    "other_after": rf"span.after RLIKE r'(?i)^ ?({_NON_PII_SUFFIXES})(?!\w)'",
    "joined_before": r"span.before RLIKE r'(\w[./:-]?|[#$€=])\z'",
    "joined_after": r"span.after RLIKE r'^[./:,-]?\w'",
}


def _build_matches_sql(generator: CandidateGenerator) -> str:
    """Build SQL for the generator's leftmost matches, deriving offsets and context from the text between them."""
    pattern = f"r'{generator.pattern}'"
    span = let(
        f"""named_struct(
            'generator', '{generator.name}', 'kind', '{generator.kind}', 'start', ends[i] - length(value),
            'end', ends[i], 'value', value, 'valid', valid, 'certain', valid AND {generator.strict},
            'before', before, 'after', left(gaps[i + 1], {_CONTEXT_CHARS}),
            'announced', before RLIKE r'(?i)\\b({_CONTEXT_KEYWORDS[generator.kind]})\\b')""",
        digits="regexp_replace(value, '[^0-9]+', '')",
        valid=generator.check,
        before=f"right(gaps[i], {_CONTEXT_CHARS})",
    )
    end_offsets = prefix_scan(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))", "x + y"
    )
    spans = let(
        f"transform(found, (value, i) -> {span})",
        gaps=f"split(text, {pattern})",
        ends=end_offsets,
    )
    matches = f"if({generator.gate}, regexp_extract_all(text, {pattern}, 0), array())"
    return let(f"if(size(found) = 0, array(), {spans})", found=matches)


def build_candidates_sql() -> str:
    """Build SQL for all candidate spans, each with ``kind``, ``start``, ``end``, ``certain`` and ``features``."""
    candidates = let(
        f"concat({', '.join(map(_build_matches_sql, GENERATORS))})",
        has_digit="text RLIKE '[0-9]'",
    )
    features = ", ".join(f"int({expr}) AS {name}" for name, expr in FEATURES.items())
    span_fields = ", ".join(
        f"span.{name} AS {name}" for name in ("kind", "start", "end", "certain")
    )
    return f"transform({candidates}, span -> struct({span_fields}, struct({features}) AS features))"
