import re
from re import _parser as regex_parser

import pytest

from tests.comparison import assert_same_rows, collect_spark_rows
from tests.llm.corpus import (
    write_corpus_tables,
    make_documents_df,
    generate_text,
    run_duckdb_query,
    read_table_rows,
)
from tillgate.llm.licenses.scanner import Scanner, scan_licenses
from tillgate.llm.licenses.signatures import SIGNATURES
from tillgate.llm.queries import LICENSE_PHRASES_SQL, license_mentions

SCANNER = Scanner(SIGNATURES)


def generate_pattern_examples(nodes) -> list[str]:
    """Generate strings covering every branch of a parsed regex, with and without each optional part."""
    texts = [""]
    for opcode, argument in nodes:
        match opcode.name:
            case "LITERAL":
                options = [chr(argument)]
            case "NOT_LITERAL":
                options = ["x"]
            case "IN":
                options = [chr(code) for _, code in argument]
            case "BRANCH":
                options = [
                    text
                    for branch in argument[1]
                    for text in generate_pattern_examples(branch)
                ]
            case "MAX_REPEAT" | "MIN_REPEAT":
                options = generate_pattern_examples(argument[2]) + [""] * (
                    argument[0] == 0
                )
            case _:
                options = [""]
        texts = [text + option for text in texts for option in options]
    return texts


def test_keyword_prefilter_has_no_false_negatives():
    assert len(SIGNATURES) >= 250
    for signature in SIGNATURES:
        for text in generate_pattern_examples(regex_parser.parse(signature.regex)):
            assert re.fullmatch(signature.regex, text)
            assert signature.pattern in [
                detection[1] for detection in SCANNER.scan(text.encode())[1]
            ], text


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
        ("the GNU Lesser General Public License", {"lgpl"}),
        ("GNU Affero General Public License v3.0", {"agpl-3.0"}),
        (
            "Lesser General\n * Public License as published by the Free Software Foundation; version 2.1",
            {"lgpl-2.1"},
        ),
        ("// SPDX-License-Identifier: MIT-0", {"mit-0"}),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", {"cc-by-nc-sa"}),
        (
            "Dual: MIT License or GPLv2. Tous droits réservés.",
            {"mit", "gpl-2.0", "all-rights-reserved"},
        ),
        ("Please submit licenses to the apache helicopter pilot.", set()),
    ],
)
def test_most_specific_signature_takes_precedence(text, labels):
    assert {
        label
        for label, *_, suppressed in SCANNER.scan(text.encode())[1]
        if not suppressed
    } == labels


def test_license_phrases_match_reference_sql(spark, sample_dir, tmp_path):
    texts = [text for (text,) in read_table_rows(sample_dir, "documents", "text")]
    texts += [
        None,
        "",
        "_",
        "MIT\x00license mit—license émit license MIT License",
        "Lesser General Public License",
    ]
    texts += [f"{generate_text(1, 30)} Apache-License " * 5000]
    documents = make_documents_df(spark, enumerate(texts))
    result = license_mentions(spark, write_corpus_tables(tmp_path, documents=documents))
    assert_same_rows(
        collect_spark_rows(result.drop("labels", "score")),
        run_duckdb_query(LICENSE_PHRASES_SQL, documents=documents),
    )
    for row in result.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = scan_licenses(
        make_documents_df(spark, [(None, "ISC License")] * 2)
    ).collect()
    assert [(row.doc_id, row.n_words, row.licenses) for row in rows] == [
        (None, 2, ["isc"])
    ] * 2
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
