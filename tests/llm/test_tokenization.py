import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import make_documents_df, generate_text, read_table_rows
from tillgate.llm.piece_lattice import Lattice, PieceModel, find_best_states, max_plus
from tillgate.llm.piece_spelling import PieceDecoder
from tillgate.llm.queries import piece_encodings
from tillgate.llm.tokenization import decode, encode, load_model


@pytest.fixture(scope="module")
def bpe() -> PieceModel:
    return load_model()


@pytest.fixture(scope="module")
def lattice(bpe) -> Lattice:
    return Lattice(bpe)


@pytest.fixture(scope="module")
def unigram() -> PieceModel:
    """Build a synthetic unigram model where the end of a long repeated sequence determines how its start is segmented."""
    model = ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    scores = {
        "▁": -1,
        "a": -9,
        "b": -9.5,
        "c": -8,
        "ab": -2,
        "ba": -2.125,
        "▁a": -1.5,
        "bc": -1.25,
        "cab": -3,
    }
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return PieceModel(model.SerializeToString())


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(0).choice([-np.inf, -3.0, -1.0, 0.0], (3, 5, 5))
    assert (max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))).all()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from(
            [" ", "     ", "a", "aaaa", "the", "tion", "é", "\n", "😀", "==", "-", "中"]
        ),
        min_size=1,
    ),
    st.integers(1, 40),
)
def test_chunked_encoding_matches_sentencepiece_for_any_chunk_size(
    bpe, lattice, parts, chunk_size
):
    text = "▁" + "".join(parts).replace(" ", "▁")
    chunks = [
        (text, start, min(start + chunk_size, len(text)))
        for start in range(0, len(text), chunk_size)
    ]
    states = find_best_states(
        [lattice.transfer_matrix(*chunk) for chunk in chunks], 0, None
    )
    ids_by_chunk = [
        lattice.backtrace(*chunk, *states[i : i + 2]) for i, chunk in enumerate(chunks)
    ]
    assert [
        piece_id for piece_ids in ids_by_chunk for piece_id in piece_ids
    ] == lattice.processor.encode(text)


def test_edge_case_documents_round_trip_with_multilevel_tree_reduction(spark, bpe):
    texts = [
        None,
        "",
        " ",
        "short",
        "a" * 3001,
        " " * 700,
        "😀\x00\n" * 200,
        "<s> </s> <0x41>" * 20,
        generate_text(1, 3000),
    ]
    rows = [
        *enumerate(texts),
        (None, texts[-1]),
        (None, texts[-1]),
        (8, generate_text(2, 500)),
    ]
    documents_df = make_documents_df(spark, rows)
    decoded_df = decode(encode(documents_df, bpe, chunk_chars=100, fan_in=8), bpe)
    assert sorted(decoded_df.columns) == sorted([*documents_df.columns, "piece_ids"])
    processor = bpe.processor()
    expected = Counter(
        (doc_id, text or "", tuple(processor.encode(text or "")), "extra")
        for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, row.text, tuple(row.piece_ids), row["ids"])
            for row in decoded_df.collect()
        )
        == expected
    )


def test_unigram_segmentation_is_optimal_across_chunks(spark, unigram):
    rng = random.Random(0)
    processor = unigram.processor()
    texts = ["ab" * 40, "ab" * 40 + "c", "a" + "?" * 30 + "b", " " * 30]
    texts += ["".join(rng.choices("aabbc ?", k=90)) for _ in range(20)]
    rows = (
        encode(
            make_documents_df(spark, enumerate(texts)), unigram, chunk_chars=7, fan_in=4
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.piece_ids for row in rows[:4]] == processor.encode(texts[:4])
    assert rows[0].piece_ids[0] != rows[1].piece_ids[0]
    for row, expected in zip(rows, processor.encode(texts), strict=True):
        assert processor.decode(row.piece_ids) == processor.decode(expected)
        assert sum(map(processor.get_score, row.piece_ids)) == sum(
            map(processor.get_score, expected)
        )


def test_sample_documents_match_sentencepiece_and_round_trip(spark, sample_dir, bpe):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    processor = bpe.processor()
    rows = piece_encodings(spark, sample_dir).toArrow().to_pylist()
    expected = {doc_id: processor.encode(text) for doc_id, text in texts.items()}
    assert {row["doc_id"]: row["piece_ids"] for row in rows} == expected
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )


@pytest.mark.parametrize("pads", [False, True])
@pytest.mark.parametrize("trims", [False, True])
def test_decoder_matches_sentencepiece_for_arbitrary_ids(bpe, pads, trims):
    model = ModelProto.FromString(bpe.serialized)
    rng = random.Random(0)
    (
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    ) = (pads, trims)
    decoder = PieceDecoder(model.SerializeToString())
    processor = PieceModel(model.SerializeToString()).processor()
    # Generate synthetic sequences that no encoder would produce, including invalid UTF-8 bytes.
    pieces = [
        "▁",
        "▁",
        "▁▁",
        "▁the",
        "a",
        "é",
        "<unk>",
        "<0x20>",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
        "<0xFF>",
    ]
    for _ in range(2000):
        prefix = rng.choices(["<s>", "▁"], k=rng.randrange(3))
        ids = [
            processor.piece_to_id(piece)
            for piece in [*prefix, *rng.choices(pieces, k=rng.randrange(8))]
        ]
        assert decoder.spell(
            np.array([*ids, processor.eos_id()], np.int32)
        ) == processor.decode(ids)


def test_null_ids_decode_to_null_and_empty_input_encodes_to_no_rows(spark, bpe):
    assert (
        decode(spark.createDataFrame([(None,)], "piece_ids array<int>"), bpe)
        .first()
        .text
        is None
    )
    assert encode(make_documents_df(spark, []), bpe).collect() == []
