import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    make_documents_df,
    find_connected_components,
    min_non_null_id,
    generate_text,
    read_table_rows,
)
from tillgate.llm.queries import simhash_groups
from tillgate.llm.simhash import (
    compute_block_masks,
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
    simhash,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(
    ids: list, fingerprints: list[int], distance: int = 4
) -> Counter:
    pairs = combinations(range(len(ids)), 2)
    groups = find_connected_components(
        len(ids),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
        ],
    )
    return Counter(
        zip(
            ids,
            fingerprints,
            [min_non_null_id(ids[member] for member in group) for group in groups],
            strict=True,
        )
    )


def collect_components(df) -> Counter:
    return Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in df.collect()
    )


@given(st.text(" \t\n\x0b\x1c\xa0aAbÉé😀", max_size=60))
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


@given(
    st.sampled_from([0, 10**3, 10**6, 10**9, 10**12]),
    st.sets(st.integers(0, 63), max_size=4),
)
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(
    corpus_size, flipped_bits
):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in compute_block_masks(corpus_size, 4)
    )


def test_bucket_key_width_scales_with_corpus_size():
    for corpus_size in (10**5, 10**8, 10**11):
        assert (
            corpus_size
            / 2
            ** min(
                (mask % 2**64).bit_count()
                for mask in compute_block_masks(corpus_size, 4)
            )
            <= 128
        )


def test_sample_documents_match_brute_force(spark, sample_dir):
    ids, texts = zip(
        *read_table_rows(sample_dir, "documents", "doc_id", "text"), strict=True
    )
    expected = brute_force_components(ids, [reference_simhash(text) for text in texts])
    rows = simhash_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


@pytest.mark.parametrize("distance", [1, 4])
def test_tiling_a_skewed_bucket_preserves_components(spark, distance):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = [
        base_fingerprint ^ rng.getrandbits(8 + 4 * distance) << 40 for _ in range(300)
    ]
    fingerprints += [(1 << num_bits) - 1 for num_bits in range(0, 65, distance)] + [
        rng.getrandbits(64) for _ in range(100)
    ]
    ids = rng.sample(range(10_000), len(fingerprints))
    signed_fingerprints = [
        fingerprint - 2**64 * (fingerprint >= 2**63) for fingerprint in fingerprints
    ]
    df = spark.createDataFrame(
        zip(ids, signed_fingerprints, strict=True), "doc_id long, fingerprint long"
    )
    assert collect_components(
        group_fingerprints(df, distance, tile_side=16)
    ) == brute_force_components(ids, fingerprints, distance)


def test_deduplicates_null_empty_long_and_repeated_documents(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (9, None),
        (8, ""),
        (7, " \n"),
        (1, "One"),
        (2, "one"),
        (2, "one"),
        (3, long_text),
        (4, f"{long_text} more"),
    ]
    rows += [
        (None, "one"),
        (None, generate_text(2, 50)),
        (5, generate_text(3, 50)),
        (5, generate_text(4, 50)),
    ]
    ids, texts = zip(*rows, strict=True)
    documents_df = make_documents_df(spark, rows)
    assert collect_components(
        group_near_duplicates(documents_df)
    ) == brute_force_components(ids, [reference_simhash(text) for text in texts])

    deduplicated_df = drop_near_duplicates(documents_df.union(documents_df))
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter([*rows[2:4], rows[6], *rows[9:]])


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
