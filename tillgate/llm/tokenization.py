"""SentencePiece encoding and decoding, with long documents distributed across tasks by a max-plus parallel scan.

A long document is split into chunks at fixed offsets, even mid-word. Each chunk yields a small transfer matrix.
The matrices are multiplied up a tree, the best path's states are propagated back down, and each chunk then backtraces
its pieces between its two boundary states. A single-chunk document has no boundaries to resolve and is encoded
without a shuffle.
"""

import math
import os
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from tillgate.llm.piece_lattice import Lattice, PieceModel, find_best_states, max_plus
from tillgate.llm.piece_spelling import PieceDecoder
from tillgate.llm.udfs import map_values, text_or_empty
from tillgate.plans.tasks import flat_map, repartition_across_cores
from tillgate.plans.workspace import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
_MATRIX = "array<array<double>>"
_CHARS_PER_TASK = 8_000_000


def load_model(path: str | None = None) -> PieceModel:
    """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``. Each task receives a copy."""
    return PieceModel(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def _encode_whole_text(model: PieceModel) -> Column:
    def make_encode_fn():
        processor = model.processor()
        return lambda text: np.array(processor.encode(text), np.int32)

    return map_values("text", make_encode_fn, "array<int>")


def _split_into_chunks(model: PieceModel, chunk_chars: int) -> Column:
    """Split the normalized text into chunks, with enough overlap to include pieces that cross chunk boundaries."""

    def make_split_fn():
        normalize = model.processor().normalize

        def split(text: str) -> list[tuple[str, int, int]]:
            text, chunks = normalize(text), []
            for start in range(0, len(text) or 1, chunk_chars):
                context_start = max(start - model.longest, 0)
                end = min(start + chunk_chars, len(text))
                chunks.append(
                    (
                        text[context_start : end + model.longest],
                        start - context_start,
                        end - context_start,
                    )
                )
            return chunks

        return split

    return map_values(
        "text", make_split_fn, "array<struct<text: string, start: int, end: int>>"
    )


def _multiply_child_matrices(
    document: int, index: int, children: list[dict]
) -> Iterator[tuple]:
    yield document, index, reduce(
        max_plus, [np.array(child["matrix"]) for child in children]
    ).tolist()


def _propagate_boundary_states(
    document: int, children: list[dict], entry: int, leave: int | None
) -> Iterator[tuple]:
    states = find_best_states(
        [np.array(child["matrix"]) for child in children], entry, leave
    )
    for i, child in enumerate(children):
        yield document, child["index"], states[i], states[i + 1]


def _scan(matrices: DataFrame, max_segments: int, fan_in: int) -> DataFrame:
    """Compute each segment's ``entry`` and ``leave`` states, given at most ``max_segments`` segments per document."""
    parents = matrices.groupBy(
        "document", expr(f"int(index div {fan_in}) AS index")
    ).agg(sort_array(collect_list(struct("index", "matrix"))).alias("children"))
    if max_segments <= fan_in:
        with_states = parents.withColumns(
            {"entry": lit(0), "leave": lit(None).cast("int")}
        )
    else:
        parents = materialize(parents)
        products = flat_map(
            parents,
            _multiply_child_matrices,
            f"document long, index int, matrix {_MATRIX}",
        )
        with_states = parents.join(
            _scan(products, math.ceil(max_segments / fan_in), fan_in),
            ["document", "index"],
        )
    return flat_map(
        with_states.drop("index"),
        _propagate_boundary_states,
        "document long, index int, entry int, leave int",
    )


def _encode_long_documents(
    documents: DataFrame, model: PieceModel, chunk_chars: int, fan_in: int
) -> DataFrame:
    indexed = documents.select(
        "row",
        monotonically_increasing_id().alias("document"),
        _split_into_chunks(model, chunk_chars),
    )
    chunks = materialize(
        indexed.toDF("row", "document", "chunks")
        .select("row", "document", posexplode_outer("chunks").alias("index", "chunk"))
        .withColumn("row", when(col("index") == 0, col("row")))
    )
    num_chunks, max_chunks_per_doc = chunks.agg(count("*"), F.max("index") + 1).first()
    num_tasks = math.ceil(num_chunks * chunk_chars / _CHARS_PER_TASK)

    def make_matrix_fn():
        lattice = Lattice(model)
        return lambda chunk: lattice.transfer_matrix(**chunk).tolist()

    def make_backtrace_fn():
        lattice = Lattice(model)
        return lambda chunk: lattice.backtrace(**chunk)

    repartitioned = repartition_across_cores(
        chunks, "document", "index", min_tasks=num_tasks
    )
    matrices = repartitioned.select(
        "document",
        "index",
        map_values("chunk", make_matrix_fn, _MATRIX).alias("matrix"),
    )
    ids = map_values(
        struct("chunk.*", "entry", "leave"), make_backtrace_fn, "array<int>"
    )
    encoded_chunks = repartitioned.join(
        materialize(_scan(matrices, max_chunks_per_doc or 1, fan_in)),
        ["document", "index"],
    ).withColumn("ids", ids)
    ordered_ids = flatten(sort_array(collect_list(struct("index", "ids")))["ids"])
    encoded = encoded_chunks.groupBy("document").agg(
        first("row", ignorenulls=True).alias("row"), ordered_ids.alias("ids")
    )
    if model.byte_fallback:
        return encoded.select("row", "ids")
    unk_id = model.processor().unk_id()
    is_not_repeated_unk = f"id != {unk_id} OR NOT get(ids, place - 1) <=> {unk_id}"
    return encoded.selectExpr(
        "row", f"filter(ids, (id, place) -> {is_not_repeated_unk}) AS ids"
    )


def encode(
    documents: DataFrame, model: PieceModel, chunk_chars: int = 32_768, fan_in: int = 64
) -> DataFrame:
    """Replace ``text`` with ``piece_ids``, equivalent to encoding the whole text in a single call.

    ``chunk_chars`` and the tree's ``fan_in`` only control how the work is distributed. They never affect BPE ids, but
    may affect tie-breaking between equally scored unigram segmentations. Null or empty text has no pieces. Each input
    row produces one output row, including duplicates and rows with null ids. An existing ``piece_ids`` column is
    overwritten; other columns are preserved. Empty input gives empty output.
    """
    if chunk_chars < 1 or fan_in < 2:
        raise ValueError("chunk_chars must be at least 1 and fan_in at least 2")
    texts = documents.drop("piece_ids").withColumn("text", text_or_empty())
    rows = texts.select(struct("*").withField("text", lit("")).alias("row"), "text")
    is_long = octet_length("text") > chunk_chars
    encoded = rows.filter(~is_long).select(
        "row", _encode_whole_text(model).alias("ids")
    )
    encoded = encoded.unionByName(
        _encode_long_documents(rows.filter(is_long), model, chunk_chars, fan_in)
    )
    return encoded.select("row.*", col("ids").alias("piece_ids")).drop("text")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into ``text``, overwriting any existing column of that name. Null ids decode to null.

    With byte fallback and no normalization, every text round-trips exactly, except that U+2581, SentencePiece's
    whitespace marker, decodes to a space.
    """
    decoder = PieceDecoder(model.serialized)
    return encoded.withColumn(
        "text", map_values("piece_ids", lambda: decoder.spell, "string")
    )
