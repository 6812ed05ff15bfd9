"""Tests for PII detection and redaction. All addresses, cards and numbers are synthetic."""

import random
import re
from hashlib import sha256

from tests.llm.corpus import (
    write_corpus_tables,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_table_rows,
)
from tillgate.llm.pii.examples import generate_synthetic_examples
from tillgate.llm.pii.model import SpanModel
from tillgate.llm.pii.redaction import find_personal_data, redact
from tillgate.llm.pii.training import fit_span_model
from tillgate.llm.queries import personal_data


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


STRICT_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(STRICT_FORMATS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(spans)]


def compute_precision_recall(spark, model: SpanModel) -> tuple[float, float]:
    rows = find_personal_data(
        generate_synthetic_examples(spark, 1000, seed=99), model
    ).collect()
    expected = {(row.text, *span) for row in rows for span in row.spans}
    predicted = {
        (row.text, span.kind, span.start, span.end) for row in rows for span in row.pii
    }
    return len(expected & predicted) / len(predicted), len(expected & predicted) / len(
        expected
    )


def test_strict_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "256",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "(555)",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [text for (text,) in read_table_rows(sample_dir, "documents", "text")]
    texts += [
        None,
        "0000000000001.2.3.4",
        "99999999999999999999.1.1.1",
        "4111111111111111@example.com",
    ]
    rows = personal_data(
        spark,
        write_corpus_tables(
            tmp_path, documents=make_documents_df(spark, enumerate(texts))
        ),
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        spans = find_strict_spans(texts[row.doc_id])
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest(), texts[
            row.doc_id
        ]
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in STRICT_FORMATS
        )
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_redaction_depends_on_context(spark):
    cases = {
        "Please call 4155550123 today": "Please call [PHONE] today",
        "Your order 4155550123 has shipped": "Your order 4155550123 has shipped",
        "Try (415) 555-0123, or +1 (415) 555-0199.": "Try [PHONE], or [PHONE].",
        "born on 1984-03-12, hired 2015-06-11": "born on [BIRTH_DATE], hired 2015-06-11",
        "SSN: 219-29-9999": "SSN: [SSN]",
        "part number 219-29-9999": "part number 219-29-9999",
        "write to kim [at] example [dot] com soon": "write to [EMAIL] soon",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "from 2001:db8::ff00:42 at 12:30:45": "from [IP] at 12:30:45",
        "4111 1111 1111 1111 04/29": "[CARD] 04/29",
        "192.0.2.25 4111111111111111 (415) 555-0123 4111111111111111": "[IP] [CARD] [PHONE] [CARD]",
        "\ufeff😀 kim@example.com\ufeff😀 192.0.2.1@example.org!": "\ufeff😀 [EMAIL]\ufeff😀 [EMAIL]!",
        "Licensed under CC BY-NC 4.0, version 3.": "Licensed under CC BY-NC 4.0, version 3.",
        "": "",
        None: None,
    }
    documents = make_documents_df(spark, [(None, text) for text in [*cases, *cases]])
    redacted = redact(documents)
    assert redacted.columns == documents.columns
    assert [row.text for row in redacted.collect()] == [
        *cases.values(),
        *cases.values(),
    ]


def test_very_long_texts_do_not_overflow_or_hang(spark):
    filler = generate_text(1, 6)
    cases = {
        f"{filler} kim@example.com " * 20_000: f"{filler} [EMAIL] " * 20_000,
        "7" * 200_000: "7" * 200_000,
        "a" * 200_000 + "@": "a" * 200_000 + "@",
        "a@" + "b." * 100_000: "[EMAIL].",
    }
    assert [
        row.text for row in redact(make_documents_df(spark, enumerate(cases))).collect()
    ] == list(cases.values())


def test_bundled_model_is_accurate_on_held_out_examples(spark):
    assert min(compute_precision_recall(spark, SpanModel.load())) >= 0.95


def test_fitted_model_is_accurate_after_save_and_load(spark, tmp_path):
    fit_span_model(generate_synthetic_examples(spark, 3000), trees=8, depth=6).save(
        tmp_path / "model.json"
    )
    assert (
        min(compute_precision_recall(spark, SpanModel.load(tmp_path / "model.json")))
        >= 0.9
    )


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_executed_plan(personal_data(spark, sample_dir)),
    )


def test_empty_input(spark):
    assert redact(make_documents_df(spark, [])).collect() == []
