"""Detect benchmark contamination in documents using SimHash over sliding windows of each item's length.

Each window's fingerprint is looked up in a multi-index of item fingerprints, which returns all entries within
a Hamming radius (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
Candidates are verified by the weighted Jaccard similarity of their shingles. Documents are scanned without a shuffle.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, xxhash64
from xxhash import xxh3_64_intdigest

from tillgate.llm.udfs import CachedTranslationTable, text_or_empty, use_small_batches
from tillgate.plans.joins import lookup_join, anti_join
from tillgate.plans.tasks import map_partitions
from tillgate.plans.workspace import materialize

_BLOCK_BITS = (11, 11, 11, 11, 10, 10)
# Weight of a shingle that appears in at most one item. Weights are integers so that sums are exact.
_FULL_WEIGHT = 64
_WINDOW_BATCH_SIZE = 2048
_INTRAWORD_CHARS = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
)


def word_character(character: str) -> str:
    """NFKD-normalize and case-fold letters, marks and digits, and map other characters to a space.

    Invisible intraword characters, such as soft hyphens, are removed.
    """
    if character in _INTRAWORD_CHARS:
        return ""
    if unicodedata.category(character)[0] not in "LMN":
        return " "
    return unicodedata.normalize("NFKD", character).casefold()


def _hash_words(text: str, translation_table: CachedTranslationTable) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, text.translate(translation_table).encode().split()),
        np.uint64,
    )


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle of ``width`` consecutive words."""
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 32
    return hashes


def _accumulate_bit_votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of the weighted SimHash votes per bit. Subtract two rows to get a window's votes."""
    signs = (
        2 * np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64).astype(np.int64) - 1
    )
    return np.vstack(
        [np.zeros(64, np.int64), np.cumsum(signs * weights[:, None], axis=0)]
    )


def _pack_fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0).view(np.uint64)


def _compute_block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Split each fingerprint into blocks and pack each block's index and value into one key."""
    widths = np.array(_BLOCK_BITS)
    values = (
        fingerprints.view(np.int64)[:, None] >> np.cumsum(widths) - widths
        & (1 << widths) - 1
    )
    return np.arange(len(widths)) << max(_BLOCK_BITS) | values


class HammingIndex:
    """Multi-index of fingerprints, keyed by the value of each bit block.

    Any match within ``radius`` has a block that differs by at most ``radius // len(_BLOCK_BITS)`` bits,
    so probing with up to that many bit flips finds every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        keys = _compute_block_keys(fingerprints).ravel()
        values = np.arange(1 << max(_BLOCK_BITS))
        self.fingerprints = fingerprints
        self.radius = radius
        self.flips = values[np.bitwise_count(values) <= radius // len(_BLOCK_BITS)]
        self.keys = np.sort(keys)
        self.entries = np.argsort(keys) // len(_BLOCK_BITS)
        self.counts = np.bincount(
            keys, minlength=len(_BLOCK_BITS) * len(values)
        ).astype(np.int32)
        self.worth_probing = np.zeros(len(self.counts), bool)
        self.worth_probing[np.unique(keys)[:, None] ^ self.flips] = True

    def search(self, queries: np.ndarray) -> list[tuple[int, int, int]]:
        """Return ``(distance, query, entry)`` for every match within the radius, nearest first."""
        block_keys = _compute_block_keys(queries)
        query_indices, block_indices = np.nonzero(self.worth_probing[block_keys])
        keys = (block_keys[query_indices, block_indices][:, None] ^ self.flips).ravel()
        hits = np.flatnonzero(self.counts[keys])
        counts = self.counts[keys[hits]]
        offsets = np.searchsorted(self.keys, keys[hits], "right") - np.cumsum(counts)
        entries = self.entries[np.repeat(offsets, counts) + np.arange(counts.sum())]
        hit_queries = np.repeat(query_indices[hits // len(self.flips)], counts)
        distances = np.bitwise_count(queries[hit_queries] ^ self.fingerprints[entries])
        in_radius = distances <= self.radius
        return sorted(
            set(
                zip(
                    distances[in_radius].tolist(),
                    hit_queries[in_radius].tolist(),
                    entries[in_radius].tolist(),
                    strict=True,
                )
            )
        )


class ItemIndex:
    """Benchmark items with the same shingle width, indexed by shingle count and fingerprint."""

    def __init__(
        self,
        items: list[tuple[np.ndarray, list]],
        width: int,
        threshold: float,
        radius: int,
        shingle_freqs: Mapping[int, int],
    ):
        self.width, self.threshold = width, threshold
        self.items = defaultdict(list)
        for words, ids in items:
            self.items[len(words) - width + 1].append(
                (_hash_shingles(words, width), ids)
            )
        item_shingles = [
            np.unique(shingles)
            for group in self.items.values()
            for shingles, _ in group
        ]
        self.known, item_counts = np.unique(
            np.concatenate(item_shingles), return_counts=True
        )
        item_counts = np.fromiter(
            map(shingle_freqs.get, self.known.view(np.int64), item_counts), np.int64
        )
        self.weights = np.ceil(_FULL_WEIGHT / (1 + np.log(item_counts))).astype(
            np.uint8
        )
        self.shift = 64 - max(len(self.known).bit_length() + 3, 20)
        self.maybe_known = np.zeros(1 << 64 - self.shift, bool)
        self.maybe_known[self.known >> self.shift] = True
        self.indexes = {
            size: HammingIndex(
                _pack_fingerprints(
                    np.array(
                        [
                            _accumulate_bit_votes(s, self._weigh(s)[0])[-1]
                            for s, _ in group
                        ]
                    )
                ),
                radius,
            )
            for size, group in self.items.items()
        }
        self.shortest, self.longest = min(self.items), max(self.items)

    def _weigh(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's weight and whether it appears in an indexed item."""
        positions = np.searchsorted(self.known, shingles) % len(self.known)
        is_known = self.known[positions] == shingles
        return (
            np.where(is_known, self.weights[positions], _FULL_WEIGHT).astype(np.int64),
            is_known,
        )

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """Return the weighted Jaccard similarity between a window and an item.

        Shingles absent from the item get full weight, so the result is independent of the other items in this index.
        """
        weights = dict(zip(item.tolist(), self._weigh(item)[0].tolist(), strict=True))
        bags = Counter(), Counter()
        for bag, shingles in zip(bags, (window, item), strict=True):
            for shingle in shingles.tolist():
                bag[shingle] += weights.get(shingle, _FULL_WEIGHT)
        return (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()

    def _candidates(
        self, shingles: np.ndarray, total_shingles: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, size, entry, distance)`` for windows within the Hamming radius of an item of the same size.

        ``shingles`` is a chunk of a text with ``total_shingles`` shingles. Window length is capped at that total.

        The fraction of a window's weight that comes from benchmark shingles is an upper bound on its similarity.
        Windows whose bound is below the threshold are not fingerprinted, which prunes nearly all with no recall loss.
        """
        prefilter_hits = np.flatnonzero(self.maybe_known[shingles >> self.shift])
        if len(prefilter_hits) / min(self.shortest, total_shingles) < self.threshold:
            return
        offset = max(int(prefilter_hits[0]) - self.longest, 0)
        shingles = shingles[offset : prefilter_hits[-1] + self.longest]
        weights, is_known = self._weigh(shingles)
        total_cumsum = np.r_[0, np.cumsum(weights)]
        known_cumsum = np.r_[0, np.cumsum(weights * is_known)]
        votes = None
        for size, index in self.indexes.items():
            span = min(size, total_shingles)
            upper_bounds = (known_cumsum[span:] - known_cumsum[:-span]) / (
                total_cumsum[span:] - total_cumsum[:-span]
            )
            starts = np.flatnonzero(upper_bounds >= self.threshold)
            if len(starts):
                votes = (
                    _accumulate_bit_votes(shingles, weights) if votes is None else votes
                )
                fingerprints = _pack_fingerprints(votes[starts + span] - votes[starts])
                for distance, window, entry in index.search(fingerprints):
                    yield offset + int(starts[window]), size, entry, distance

    def leaks(self, words: np.ndarray) -> Iterator[tuple]:
        """Yield ``(item_id, start, end, distance, similarity)`` for the best window of each matched item."""
        shingles = _hash_shingles(words, self.width)
        best_matches = {}
        for offset in range(0, len(shingles), _WINDOW_BATCH_SIZE):
            chunk = shingles[offset : offset + _WINDOW_BATCH_SIZE + self.longest - 1]
            for start, size, entry, distance in self._candidates(chunk, len(shingles)):
                current_best = best_matches.get(
                    (size, entry), (self.threshold, -len(words))
                )
                if current_best < (1.0, -offset - start):
                    similarity = self._similarity(
                        chunk[start : start + size], self.items[size][entry][0]
                    )
                    if current_best < (similarity, -offset - start):
                        best_matches[size, entry] = (
                            similarity,
                            -offset - start,
                            distance,
                        )
        for (size, entry), (similarity, neg_start, distance) in best_matches.items():
            for item_id in self.items[size][entry][1]:
                yield item_id, -neg_start, min(
                    size + self.width - 1 - neg_start, len(words)
                ), distance, similarity


def _with_shared_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's id and text, with a ``shared`` map of item counts for its shingles that occur in other items.

    Items with identical words are counted once, and their rows are deduplicated if they also have the same id.
    """

    def shingle_partition(items: Iterable[tuple]) -> Iterator[tuple]:
        translation_table = CachedTranslationTable(word_character)
        for item_id, text in items:
            if len(words := _hash_words(text, translation_table)):
                yield item_id, text, _hash_shingles(
                    words, min(len(words), shingle_words)
                ).view(np.int64)

    texts = benchmark.select("item_id", text_or_empty())
    items = map_partitions(
        texts,
        shingle_partition,
        f"item_id {texts.dtypes[0][1]}, text string, shingles array<long>",
    )
    items = materialize(
        items.withColumn("wording", xxhash64("shingles")).dropDuplicates(
            ["item_id", "wording"]
        )
    )
    item_shingles = items.select(
        "wording", explode("shingles").alias("shingle")
    ).distinct()
    shared_shingles = lookup_join(
        item_shingles,
        item_shingles.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    shingle_freqs = shared_shingles.groupBy("wording").agg(
        expr("map_from_entries(collect_list(struct(shingle, count))) AS shared")
    )
    return lookup_join(items, shingle_freqs, "wording").select(
        "item_id", "text", "shared"
    )


def _split_into_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[tuple[list[tuple], dict[int, int]]]:
    """Yield one or more blocks of items, each with the frequencies of its shared shingles.

    A block has at most ``block_chars`` characters, unless it consists of a single oversized item.
    """
    block, shingle_freqs, char_count = [], {}, 0
    for item_id, text, item_shingle_freqs in items.toLocalIterator():
        if block and char_count + len(text) > block_chars:
            yield block, shingle_freqs
            block, shingle_freqs, char_count = [], {}, 0
        block.append((item_id, text))
        shingle_freqs.update(item_shingle_freqs or {})
        char_count += len(text)
    yield block, shingle_freqs


def index_items(
    items: Iterable[tuple],
    shingle_words: int,
    threshold: float,
    radius: int,
    shingle_freqs: Mapping[int, int] | None = None,
) -> list[ItemIndex]:
    """Index ``(item_id, text)`` pairs. Items with identical words share one index entry.

    When indexing part of a benchmark, ``shingle_freqs`` gives the benchmark-wide item count of each shared shingle.
    """
    translation_table = CachedTranslationTable(word_character)
    ids_by_words = defaultdict(set)
    items_by_width = defaultdict(list)
    for item_id, text in items:
        ids_by_words[_hash_words(text, translation_table).tobytes()].add(item_id)
    for packed_words, item_ids in ids_by_words.items():
        if len(words := np.frombuffer(packed_words, np.uint64)):
            items_by_width[min(len(words), shingle_words)].append(
                (words, list(item_ids))
            )
    return [
        ItemIndex(group, width, threshold, radius, shingle_freqs or {})
        for width, group in items_by_width.items()
    ]


def scan_texts(indexes: list[ItemIndex], documents: Iterable[tuple]) -> Iterator[tuple]:
    """Scan ``(doc_id, text)`` pairs and yield matches in the output schema of ``find_leaks``."""
    translation_table = CachedTranslationTable(word_character)
    for doc_id, text in documents:
        words = _hash_words(text, translation_table)
        for index in indexes:
            for leak in index.leaks(words):
                yield doc_id, *leak


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 17,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """Return one row per document and benchmark item found in it, with the best-matching window.

    The columns are ``doc_id``, ``item_id``, ``start_word``, ``end_word`` (exclusive), ``distance`` in bits and
    ``similarity``. Ties go to the earliest window. Shingles are downweighted by the number of items containing them,
    so a shared prompt has little effect. Verbatim copies are always found, regardless of case, punctuation and
    Unicode form. With the default radius, recall is about 99% for windows exactly at the default threshold. A text
    shorter than an item is compared as a single window, so copies missing a few words are also found.

    Each task receives an index of at most ``block_chars`` benchmark characters. A larger benchmark requires one
    document scan per block. Shingle frequencies cover the whole benchmark, so splitting does not affect similarity.

    An item shorter than a shingle must appear in full. Texts and items that are null or have no words never match.
    Null ids are preserved. Duplicate documents produce duplicate rows, while duplicate items do not. Other columns
    are ignored. The result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    use_small_batches(documents.sparkSession)
    texts = documents.select("doc_id", text_or_empty())
    id_fields = f"doc_id {texts.dtypes[0][1]}, item_id {benchmark.select('item_id').dtypes[0][1]}"
    schema = (
        f"{id_fields}, start_word long, end_word long, distance int, similarity double"
    )
    block_results = []
    for block, shingle_freqs in _split_into_blocks(
        _with_shared_shingles(benchmark, shingle_words), block_chars
    ):
        indexes = index_items(block, shingle_words, threshold, radius, shingle_freqs)
        block_results.append(
            materialize(map_partitions(texts, partial(scan_texts, indexes), schema))
        )
    return reduce(DataFrame.unionByName, block_results)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop every row whose ``doc_id`` is flagged by ``find_leaks``, preserving all columns."""
    leaks = find_leaks(documents, benchmark, **kwargs)
    return anti_join(
        documents.selectExpr("doc_id", "struct(*) AS row"), leaks, "doc_id"
    ).select("row.*")
