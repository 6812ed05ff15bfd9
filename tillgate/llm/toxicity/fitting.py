"""Fit a toxicity lexicon from labelled documents by selecting word and prefix terms and learning their weights."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tillgate.llm.toxicity.scoring import (
    SEED_LEXICON,
    TextNormalizer,
    Lexicon,
    LexiconMatcher,
    hit_density,
)
from tillgate.llm.udfs import text_or_empty, use_small_batches
from tillgate.plans.tasks import map_partitions, repartition_across_cores
from tillgate.plans.workspace import materialize

_STEM_LENGTHS = range(3, 11)
_MAX_WORD_LENGTH = 40
# Minimum hits per 100 words for a term to count as frequent in a text.
_PROMINENCE_THRESHOLD = 0.35
_MIN_TOXIC_TEXTS = 3
_TEXT_BATCH_SIZE = 1000
# Penalty per unit of distance between a weight and its prior. Keeps redundant terms at zero.
_L2_PENALTY = 0.3
_MAX_ITERATIONS = 40


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled ids in hash order and deduplicate their texts. A text is toxic if any of its labels is."""
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    ).join(documents, "doc_id", "left_semi")
    sampled_labels = materialize(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    distinct_texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return materialize(
        distinct_texts.select(xxhash64("text").alias("example"), "text", "toxic")
    )


def _extract_frequent_terms(words: list[str]) -> Iterator[str]:
    min_count = _PROMINENCE_THRESHOLD / hit_density(1, len(words))
    yield from (
        word
        for word, count in Counter(words).items()
        if count >= min_count and len(word) <= _MAX_WORD_LENGTH
    )
    for length in _STEM_LENGTHS:
        counts = Counter([word[:length] for word in words if len(word) >= length])
        stems = {stem for stem, count in counts.items() if count >= min_count}
        yield from (f"{stem}*" for stem in stems)
        words = [word for word in words if word[:length] in stems]


def _count_terms(examples: Iterable[tuple]) -> Iterator[tuple]:
    normalizer = TextNormalizer()
    for batch in batched(examples, _TEXT_BATCH_SIZE):
        total_counts, toxic_counts = Counter(), Counter()
        for _, text, is_toxic in batch:
            terms = list(_extract_frequent_terms(normalizer.readings(text)[0].split()))
            total_counts.update(terms)
            toxic_counts.update(terms if is_toxic else ())
        yield from (
            (term, count, toxic_counts[term]) for term, count in total_counts.items()
        )


def _select_candidate_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    """Return the top terms whose texts are toxic more often than ``base_rate``, ranked by log-likelihood ratio."""
    llr_sql = f"toxic * ln(toxic / texts / {base_rate}) + (texts - toxic) * ln((texts - toxic) / texts / {1 - base_rate})"
    ranked = (
        map_partitions(
            repartition_across_cores(examples),
            _count_terms,
            "term string, texts long, toxic long",
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(f"toxic >= {_MIN_TOXIC_TEXTS} AND toxic > texts * {base_rate}D")
        .orderBy(
            expr(f"coalesce({llr_sql}, -toxic * ln({base_rate}))").desc(),
            F.length("term").desc(),
            "term",
        )
    )
    return [row.term for row in ranked.limit(max_terms).collect()]


def _fit_weights(
    targets: np.ndarray,
    sparse_columns: list[tuple[np.ndarray, np.ndarray]],
    priors: np.ndarray,
    bias: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by coordinate descent, with non-negative weights regularized toward ``priors``."""
    weights, margins = priors.copy(), np.full(len(targets), bias)
    for (row_indices, values), weight in zip(sparse_columns, weights, strict=True):
        margins[row_indices] += weight * values

    def compute_derivatives(row_indices, values) -> tuple[float, float]:
        probs = (1 + np.tanh(margins[row_indices] / 2)) / 2
        return ((targets[row_indices] - probs) * values).sum(), (
            probs * (1 - probs) * values**2
        ).sum() + 1e-6

    for _ in range(_MAX_ITERATIONS):
        for term_index, (row_indices, values) in enumerate(sparse_columns):
            gradient, hessian = compute_derivatives(row_indices, values)
            deviation = weights[term_index] + gradient / hessian - priors[term_index]
            new_weight = max(
                priors[term_index]
                + np.sign(deviation) * max(abs(deviation) - _L2_PENALTY / hessian, 0),
                0,
            )
            step = min(max(new_weight - weights[term_index], -1), 1)
            weights[term_index] += step
            margins[row_indices] += step * values
        gradient, hessian = compute_derivatives(slice(None), 1.0)
        step = min(max(gradient / hessian, -1), 1)
        bias += step
        margins += step
    return weights, bias


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    max_examples: int = 20_000,
    max_terms: int = 200,
) -> Lexicon:
    """Extend and reweight ``seed_lexicon`` using ``labels``, which has ``doc_id`` and ``toxic`` columns.

    Samples at most ``max_examples`` labelled ids by hash and evaluates at most ``max_terms`` new terms.
    Text matching runs on the executors. The driver collects term densities for the regression, never the texts.
    Null labels and ids are ignored, and texts are deduplicated. Returns ``seed_lexicon`` if either class is missing.
    """
    use_small_batches(documents.sparkSession)
    examples = _sample_training_examples(documents, labels, max_examples)
    label_table = (
        examples.select("example", "toxic")
        .orderBy("example")
        .limit(max_examples)
        .toArrow()
    )
    example_ids = label_table["example"].to_numpy()
    targets = label_table["toxic"].to_numpy().astype(float)
    if not 0 < targets.sum() < len(targets):
        return seed_lexicon
    examples = examples.filter(col("example") <= int(example_ids[-1]))

    new_terms = [
        term
        for term in _select_candidate_terms(examples, float(targets.mean()), max_terms)
        if term not in seed_lexicon.listed
    ]
    candidate_lexicon = replace(
        seed_lexicon, learned=dict.fromkeys(new_terms, 0.0) | dict(seed_lexicon.learned)
    )
    priors = {**candidate_lexicon.listed, **candidate_lexicon.learned}
    term_to_index = {term: index for index, term in enumerate(priors)}

    def compute_densities(rows):
        matcher = LexiconMatcher(candidate_lexicon)
        for example_id, text, _ in rows:
            counts, word_count = matcher.hits(text)
            yield from (
                (term_to_index[term], example_id, hit_density(count, word_count))
                for term, count in counts.items()
            )

    densities = map_partitions(
        repartition_across_cores(examples),
        compute_densities,
        "term int, example long, density double",
    ).toArrow()
    densities = densities.sort_by([("term", "ascending"), ("example", "ascending")])
    column_offsets = np.searchsorted(
        densities["term"].to_numpy(), np.arange(1, len(priors))
    )
    row_indices = np.searchsorted(example_ids, densities["example"].to_numpy())
    values = densities["density"].to_numpy()
    sparse_columns = list(
        zip(
            np.split(row_indices, column_offsets),
            np.split(values, column_offsets),
            strict=True,
        )
    )
    weights, bias = _fit_weights(
        targets,
        sparse_columns,
        np.array(list(priors.values()), float),
        seed_lexicon.bias,
    )

    fitted = {
        term: weight
        for term, weight in zip(priors, weights.round(4).tolist(), strict=True)
        if weight > 0
    }
    listed = {
        term: weight for term, weight in fitted.items() if term in seed_lexicon.listed
    }
    learned = {term: weight for term, weight in fitted.items() if term not in listed}
    # Cap the bias so that a text with no hits scores below 0.5, even if most examples are toxic.
    return Lexicon(
        listed, learned, seed_lexicon.exceptions, min(round(float(bias), 4), -0.1)
    )
