"""Convert raw documents to training tokens: filter toxicity, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with ``labels`` and ``benchmark``.
Every stage except the last preserves its input columns. Null text is treated as empty and stays null; empty input
produces empty output. Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tillgate.llm.decontamination import drop_contaminated
from tillgate.llm.pii.redaction import redact
from tillgate.llm.queries import encode_and_verify, fit_lexicon_from_labels
from tillgate.llm.simhash import drop_near_duplicates
from tillgate.llm.tables import read_corpus
from tillgate.llm.toxicity.scoring import drop_toxic
from tillgate.plans.workspace import new_output_dir, releasing_stages, save
from tillgate.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Empty texts are kept; duplicate rows are scored independently."""
    return drop_toxic(docs, fit_lexicon_from_labels(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest id. Blank texts cluster together, as do duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Empty texts are kept; rows sharing an id are dropped together."""
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars`` if present. No rows are dropped."""
    updates = (
        {"n_chars": coalesce(length("text").cast("long"), "n_chars")}
        if "n_chars" in docs.columns
        else {}
    )
    return redact(docs).withColumns(updates)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and SentencePiece token ids (none for empty text), verified by decoding."""
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared storage for the next stage to read.

    A stage's intermediate tables are released once its result is written.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    output_dir = new_output_dir(spark, "corpus")
    for name, transform in STAGES:
        with releasing_stages(spark):
            docs = save(transform(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session("tillgate corpus"), options.data_dir).write.parquet(
        options.output
    )
