"""Match license signatures using a keyword prefilter, and resolve overlapping detections."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from ahocorasick import Automaton
from pyspark.sql import DataFrame

from tillgate.llm.licenses.signatures import SIGNATURES, Signature
from tillgate.llm.udfs import map_values, text_or_empty

# Translation table that lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps other bytes to spaces.
_WORD_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_SCAN_SCHEMA = """n_words long, detections array<struct<
    label: string, rule: string, start: long, end: long, confidence: double, suppressed: boolean>>"""


class Scanner:
    """License signature matcher for use within one task. Signature order breaks ties in priority and length."""

    def __init__(self, signatures: Sequence[Signature]):
        self.signatures = signatures
        self._compiled = {}
        self._keywords = Automaton()
        indices_by_keyword = defaultdict(list)
        for index, signature in enumerate(signatures):
            indices_by_keyword[signature.keyword].append(index)
        for keyword, indices in indices_by_keyword.items():
            self._keywords.add_word(f" {keyword}", tuple(indices))
        self._keywords.make_automaton()

    def _matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the signature index and the start and end word offsets of each match in space-separated ``text``."""
        candidates = (
            {indices for _, indices in self._keywords.iter(text)}
            if self.signatures
            else ()
        )
        for index in set().union(*candidates):
            if index not in self._compiled:
                self._compiled[index] = re.compile(
                    f" (?:{self.signatures[index].regex})(?= )"
                )
            position = start = 0
            for match in self._compiled[index].finditer(text):
                start += text.count(" ", position, match.start())
                position = match.start()
                yield index, start, start + match[0].count(" ")

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the detections sorted by position.

        Overlaps are resolved by priority, then length, then signature order. A detection is suppressed if it is
        contained in an accepted detection, or overlaps an accepted detection of higher priority.
        """
        words = text.translate(_WORD_BYTES).split()
        matches = self._matches(b" ".join([b"", *words, b""]).decode("latin-1"))
        ranked = sorted(
            matches,
            key=lambda match: (
                -self.signatures[match[0]].priority,
                match[1] - match[2],
                match,
            ),
        )
        accepted_spans, detections = defaultdict(list), []
        for index, start, end in ranked:
            rule = self.signatures[index]
            overlaps = (
                span
                for position in range(start, end)
                for span in accepted_spans.get(position, ())
            )
            suppressed = any(
                priority > rule.priority or span_start <= start and end <= span_end
                for priority, span_start, span_end in overlaps
            )
            for position in () if suppressed else range(start, end):
                accepted_spans[position].append((rule.priority, start, end))
            detections.append(
                (rule.label, rule.pattern, start, end, rule.confidence, suppressed)
            )
        return len(words), sorted(detections, key=lambda detection: detection[2])


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``licenses`` and ``score`` for each row, without a shuffle.

    Matching is word-based and ignores case, punctuation, comment markers and line breaks. Each detection has a
    ``label``, ``rule``, ``start`` and ``end`` (zero-based word offsets, end exclusive), ``confidence`` and a
    ``suppressed`` flag. ``licenses`` lists the sorted, distinct labels of unsuppressed detections, and ``score`` is
    their maximum confidence.

    Null or empty text has no words or licenses and scores 0. Duplicate rows and rows with null ids each produce an
    output row. Other columns are ignored. Empty input gives an empty result.
    """
    scan = map_values(
        text_or_empty().cast("binary"), lambda: Scanner(signatures).scan, _SCAN_SCHEMA
    )
    unsuppressed_sql = "filter(scan.detections, detection -> NOT detection.suppressed)"
    return documents.select("doc_id", scan.alias("scan")).selectExpr(
        "doc_id",
        "scan.*",
        f"sort_array(array_distinct({unsuppressed_sql}.label)) AS licenses",
        f"coalesce(array_max({unsuppressed_sql}.confidence), 0D) AS score",
    )
