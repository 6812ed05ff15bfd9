"""Predefined queries that run the corpus operators on full tables, with the DuckDB reference SQL used to test them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_set,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillgate.llm.decontamination import find_leaks
from tillgate.llm.embedding_dedup import link_embeddings
from tillgate.llm.licenses.scanner import scan_licenses
from tillgate.llm.pii.candidates import KINDS
from tillgate.llm.pii.redaction import find_personal_data
from tillgate.llm.sharding import shuffle_into_shards
from tillgate.llm.simhash import group_near_duplicates
from tillgate.llm.tables import read_corpus
from tillgate.llm.tokenization import decode, encode, load_model
from tillgate.llm.toxicity.fitting import fit_lexicon
from tillgate.llm.toxicity.scoring import Lexicon, score_toxicity
from tillgate.llm.udfs import text_or_empty
from tillgate.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table

HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
SHARDS = 40
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
# Every occurrence of these signatures is counted, even when a more specific signature takes precedence.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its component, and a representative flag."""
    return link_embeddings(read_corpus(spark, data_dir, "embeddings"), threshold=0.95)


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
), reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def _format_spans(spans: Column) -> Column:
    def to_sortable_struct(span: Column) -> Column:
        formatted = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            span["start"],
            array_position(lit(list(KINDS)), span["kind"]),
            formatted.alias("written"),
        )

    return array_join(sort_array(transform(spans, to_sortable_struct))["written"], ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    with_pii = find_personal_data(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    counts = [
        expr(
            f"bigint(size(filter(pii, span -> span.certain AND span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    ]
    digest = sha2(_format_spans(expr("filter(pii, span -> span.certain)")), 256)
    return with_pii.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        _format_spans(col("pii")).alias("spans"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licenses, and where it names the MIT, Apache or General Public License."""
    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("detections", lambda hit: hit["rule"].isin(*BASE_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
        "score",
    )


LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words, list_transform(words, lambda word, i: CASE
        WHEN word IN ('mit', 'apache') AND words[i + 1] = 'license' THEN word
        WHEN word = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license' THEN 'gpl' END) AS labels
    FROM split
), placed AS (
    SELECT *, list_filter(range(n_words), lambda i: labels[i + 1] IS NOT NULL) AS places FROM labelled
)
SELECT doc_id, n_words, len(places) AS n_base, list_min(places) AS first_word, list_max(places) AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
"""


def fit_lexicon_from_labels(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> Lexicon:
    """Fit a lexicon on the labels in ``data_dir``, holding out a fifth of them for evaluation."""
    return fit_lexicon(
        documents,
        read_corpus(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, contributing terms, and whether its label was held out from training."""
    documents = read_corpus(spark, data_dir, "documents")
    return score_toxicity(
        documents, fit_lexicon_from_labels(spark, documents, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "array_join(terms, ',') AS terms",
    )


def encode_and_verify(documents: DataFrame) -> DataFrame:
    """Return each document's ``piece_ids``, ``n_pieces``, and whether they decode to its text (``round_trip``)."""
    model = load_model()
    texts = documents.select(
        "doc_id", "text", xxhash64(text_or_empty()).alias("original")
    )
    return decode(encode(texts, model), model).selectExpr(
        "doc_id",
        "piece_ids",
        "bigint(size(piece_ids)) AS n_pieces",
        "xxhash64(text) = original AS round_trip",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_verify(read_corpus(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group at Hamming distance <= 4."""
    groups = group_near_duplicates(
        read_corpus(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards balanced by row count. Return each document's shard, slot, size and checksum."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, either by a direct rule match or through an alias."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


URL_RULES_SQL = """
WITH rules(action, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and highest similarity."""
    documents = read_corpus(spark, data_dir, "documents")
    leaks = find_leaks(
        documents,
        read_corpus(spark, data_dir, "benchmark"),
        shingle_words=5,
        threshold=0.8,
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        collect_set("item_id").alias("items"), F.max("similarity").alias("best")
    )
    return (
        documents.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "sort_array(coalesce(items, array())) AS item_ids",
            "best AS similarity",
        )
    )
