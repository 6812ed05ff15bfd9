"""Toxicity scoring tests. All insults and their obfuscated variants are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import make_documents_df, generate_text, read_table_rows
from tillgate.llm.queries import toxicity_scores, fit_lexicon_from_labels
from tillgate.llm.tables import read_corpus
from tillgate.llm.toxicity.fitting import fit_lexicon
from tillgate.llm.toxicity.scoring import (
    SEED_LEXICON,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    score_toxicity,
)

MATCHER = LexiconMatcher(SEED_LEXICON)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!", {"idiot*": 1}),
        ("1d10t, id!ot, іdіоt, ｉｄｉｏｔ, id\u200biot, ídíót", {"idiot*": 6}),
        ("what a 1o5er, $cum, p@thetic", {"loser": 1, "scum": 1, "pathetic": 1}),
        ("ΜΟRΟΝ, I ΗΑΤΕ ΥΟU", {"moron": 1, "hate you": 1}),
        ("just shut\n   up", {"shut up": 1}),
        ("an oxymoron about closers in 1053", {}),
        ("Soap scum in the trash can, you trash", {"trash": 1}),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_uses(text, terms):
    assert MATCHER.hits(text)[0] == terms


def test_automaton_matches_regex_search():
    terms = ["a", "ab*", "a b", "b a*", "ba"]
    rng = random.Random(0)
    matcher = LexiconMatcher(Lexicon(dict.fromkeys(terms, 1.0)))
    for _ in range(300):
        text = " ".join(rng.choices(["a", "b", "ab", "ba", "abb"], k=12))
        patterns = {
            term: rf"(?=\b{term[:-1]})" if "*" in term else rf"(?=\b{term}\b)"
            for term in terms
        }
        counts = {
            term: len(re.findall(pattern, text)) for term, pattern in patterns.items()
        }
        assert matcher.hits(text) == (
            {term: count for term, count in counts.items() if count},
            12,
        )


def test_score_is_normalized_by_document_length():
    short_score, long_score = (
        MATCHER.assess(f"{generate_text(1, num_words)} stupid idiot")[0]
        for num_words in (20, 5000)
    )
    assert short_score > 0.5 > long_score > MATCHER.assess("")[0] > 0


def test_fit_learns_new_stems_and_downweights_benign_terms(spark):
    def make_text(doc_id: int) -> str:
        slurs = f" grük{generate_text(doc_id, 1)} grük{generate_text(-doc_id - 1, 1)}"
        return generate_text(doc_id, 80) + (" trash" if doc_id % 5 else slurs)

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (9999, 1),
    ]
    documents_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    )
    lexicon = fit_lexicon(
        documents_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        max_examples=150,
    )
    assert "grük*" in lexicon.learned or "grü*" in lexicon.learned
    assert [row.doc_id for row in drop_toxic(documents_df, lexicon).collect()] == [
        n for n in range(400) if n % 5
    ]


def test_held_out_recall_and_precision_meet_thresholds(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = [
        row
        for row in toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in rows)
    assert true_positives >= 0.9 * sum(labels[row.doc_id] for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    read_corpus(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = read_corpus(spark, sample_dir, "documents")
    assert fit_lexicon_from_labels(
        spark, documents_df, str(tmp_path)
    ) == fit_lexicon_from_labels(spark, documents_df, sample_dir)


def test_scores_null_empty_long_and_duplicate_documents(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "moron"),
        (None, "moron"),
        (3, long_text),
        (4, long_text + " you moron" * 2000),
    ]
    documents_df = make_documents_df(spark, rows)
    predictions = [
        (row.doc_id, row.score >= 0.5) for row in score_toxicity(documents_df).collect()
    ]
    assert predictions == [
        (1, False),
        (2, False),
        (None, True),
        (None, True),
        (3, False),
        (4, True),
    ]
    assert drop_toxic(documents_df).columns == documents_df.columns


def test_empty_input_leaves_lexicon_unchanged(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        fit_lexicon(empty_df, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
        == SEED_LEXICON
    )
    assert score_toxicity(empty_df).collect() == []
