import math
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, generate_text, read_table_rows
from tillgate.llm.decontamination import (
    HammingIndex,
    drop_contaminated,
    find_leaks,
    index_items,
    scan_texts,
)
from tillgate.llm.queries import benchmark_leaks


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


def count_shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[start : start + 5]) for start in range(len(words) - 4))


def brute_force_similarities(
    texts: list[str], items: list[str]
) -> dict[tuple[int, int], float]:
    """Return the highest sliding-window weighted Jaccard similarity per (text, item) pair, if at least 0.8."""
    bags = [count_shingles(words_of(item)) for item in items]
    doc_freq = Counter(shingle for bag in bags for shingle in bag)

    def sum_weights(shingles: Counter, item_bag: Counter) -> int:
        return sum(
            math.ceil(64 / (1 + math.log(doc_freq[s]))) if s in item_bag else 64
            for s in shingles.elements()
        )

    scores = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        for item_id, bag in enumerate(bags):
            size = bag.total() + 4
            windows = [
                count_shingles(words[start : start + size])
                for start in range(max(len(words) - size + 1, 1))
            ]
            scores[doc_id, item_id] = max(
                sum_weights(window & bag, bag) / sum_weights(window | bag, bag)
                for window in windows
            )
    return {
        pair: similarity for pair, similarity in scores.items() if similarity >= 0.8
    }


@pytest.mark.parametrize("radius", [0, 5, 11, 17])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + n % 2))
        for n in range(180)
    ]
    queries = [
        bits ^ mask for bits, mask in zip(fingerprints * 3, flip_masks, strict=True)
    ]
    pairs = [
        ((query ^ bits).bit_count(), i, j)
        for i, query in enumerate(queries)
        for j, bits in enumerate(fingerprints)
    ]
    matches = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert matches == sorted(pair for pair in pairs if pair[0] <= radius)


def test_edited_items_match_brute_force():
    rng, texts = random.Random(0), []
    items = [
        f"answer the following question in one word {generate_text(i, 25 + 12 * i)}"
        for i in range(6)
    ]
    for doc_id in range(150):
        words = rng.choice(items).split()
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edited"] * rng.randint(
                0, 1
            )
        texts.append(
            " ".join(
                [
                    generate_text(100 + doc_id, doc_id % 7),
                    *words,
                    generate_text(500 + doc_id, doc_id % 5),
                ]
            )
        )
    expected = brute_force_similarities(texts, items)
    matches = {
        row[:2]: row[-1]
        for row in scan_texts(
            index_items(enumerate(items), 5, 0.8, 17), enumerate(texts)
        )
    }
    assert sum(similarity < 1 for similarity in expected.values()) > 30
    assert matches.items() <= expected.items()
    assert len(matches) >= 0.98 * len(expected)


@pytest.mark.parametrize("words", [30, 60, 3000])
def test_text_shorter_than_item_is_compared_in_full(words):
    item = generate_text(1, words).split()
    texts = [
        " ".join(part)
        for part in (item[:-1], item[2:], item[: words // 2], item[:5], item[:2])
    ]
    matches = list(
        scan_texts(index_items([(7, " ".join(item))], 5, 0.8, 17), enumerate(texts))
    )
    assert [row[:4] for row in matches] == [(0, 7, 0, words - 1), (1, 7, 0, words - 2)]
    assert [row[-1] for row in matches] == pytest.approx(
        [(words - 5) / (words - 4), (words - 6) / (words - 4)]
    )


@pytest.mark.parametrize("form", ["NFC", "NFD"])
def test_items_match_across_unicode_normalization_forms(form):
    item = generate_text(1, 30)
    texts = [
        unicodedata.normalize("NFD", item),
        item,
        item.replace("fi", "ﬁ").replace("a", "ａ"),
    ]
    texts += [
        item.replace("o", "o\N{SOFT HYPHEN}").replace("e", "e\N{ZERO WIDTH JOINER}")
    ]
    indexes = index_items([(7, unicodedata.normalize(form, item))], 5, 0.8, 17)
    assert list(scan_texts(indexes, enumerate(texts))) == [
        (doc_id, 7, 0, 30, 0, 1.0) for doc_id in range(4)
    ]


def test_flags_verbatim_leaks_in_sample_without_false_positives(spark, sample_dir):
    items = {
        item_id: words_of(text)
        for item_id, text in read_table_rows(sample_dir, "benchmark", "item_id", "text")
    }
    texts = {
        doc_id: words_of(text)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    rows = benchmark_leaks(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.contaminated for row in rows
    )
    for row in rows:
        text = f" {' '.join(texts[row.doc_id])} "
        assert {
            item_id
            for item_id, words in items.items()
            if f" {' '.join(words)} " in text
        } <= set(row.item_ids)
        assert row.contaminated == bool(row.item_ids)
        for bag in (count_shingles(items[item_id]) for item_id in row.item_ids):
            assert (
                bag & count_shingles(texts[row.doc_id])
            ).total() >= 0.8 * bag.total()


@pytest.mark.parametrize("block_chars", [100, 10_000])
def test_handles_edge_case_rows_across_block_sizes(spark, block_chars):
    item = generate_text(1, 30)
    items = [
        (1, item),
        (2, "Two words"),
        (None, "two, WORDS!"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    long_text = f"{generate_text(2, 2040)} {item.upper().replace(' ', ', ')} {generate_text(3, 100_000)} {item}"
    documents = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, "two"),
            *[(None, "only two words")] * 2,
        ],
    )
    matches = find_leaks(documents, benchmark, block_chars=block_chars).collect()
    expected = [
        (3, 1, 2040, 2070, 0, 1.0),
        *[(None, 2, 1, 3, 0, 1.0), (None, None, 1, 3, 0, 1.0)] * 2,
    ]
    assert Counter(map(tuple, matches)) == Counter(expected)
    clean_df = drop_contaminated(documents, benchmark)
    assert clean_df.columns == documents.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 2, 4]


@pytest.mark.parametrize("block_chars", [1, 1_000_000])
def test_shared_prompt_weight_is_independent_of_block_size(spark, block_chars):
    prompt = generate_text(0, 60)
    items = [
        f"{verb} {prompt} {generate_text(seed, 8)}"
        for seed, verb in enumerate(["solve", "solve", "prove", "prove"], 1)
    ]
    texts = [
        prompt,
        items[0],
        items[1].replace("solve", "prove"),
        " ".join(items[2].split()[:-1]),
    ]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (0, f"{items[0]}!")], "item_id long, text string"
    )
    matches = find_leaks(
        make_documents_df(spark, list(enumerate(texts))),
        benchmark,
        block_chars=block_chars,
    ).collect()
    expected = brute_force_similarities(texts, items)
    assert (
        sorted((row.doc_id, row.item_id) for row in matches)
        == sorted(expected)
        == [(1, 0), (2, 1), (3, 2)]
    )
    assert {(row.doc_id, row.item_id): row.similarity for row in matches} == expected


def test_empty_documents_or_benchmark(spark):
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert find_leaks(make_documents_df(spark, []), benchmark).collect() == []
    assert (
        find_leaks(
            make_documents_df(spark, [(1, "some words")]), benchmark.limit(0)
        ).collect()
        == []
    )
