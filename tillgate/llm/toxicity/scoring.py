"""Matching a weighted lexicon against folded text with Aho-Corasick automata, in one pass and without a shuffle."""

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import accumulate

from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame

from tillgate.llm.toxicity.word_lists import (
    EXCEPTIONS,
    HOMOGLYPHS,
    LEET_SUBSTITUTIONS,
    TERMS_BY_WEIGHT,
)
from tillgate.llm.udfs import CachedTranslationTable, map_values, text_or_empty

# Words added to every text's length, so that one hit in a very short text does not weigh without bound.
PADDING_WORDS = 100

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_CHARS = re.escape("".join(LEET_SUBSTITUTIONS))
_LEET_CHAR_PATTERN = re.compile(f"[{_LEET_CHARS}]")
_LEET_WORD_PATTERN = re.compile(f" [^ {_LEET_CHARS}]*+[{_LEET_CHARS}][^ ]*")
_LEET_TRANSLATIONS = str.maketrans(LEET_SUBSTITUTIONS), str.maketrans(
    LEET_SUBSTITUTIONS | {"1": "l"}
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms: whole words or phrases, or their beginnings if they end in ``*``.

    ``listed`` terms and ``exceptions`` also match through added accents. ``learned`` terms come from a corpus,
    whose accents tell its words apart, and match with them.
    """

    listed: Mapping[str, float]
    learned: Mapping[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    bias: float = -3.0


SEED_LEXICON = Lexicon(
    {term: weight for weight, terms in TERMS_BY_WEIGHT.items() for term in terms},
    {},
    EXCEPTIONS,
)


def hit_density(hits: float, words: int) -> float:
    """Hits per hundred words of the padded length."""
    return 100 * hits / (words + PADDING_WORDS)


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mn"):
        return ""
    plain = unicodedata.normalize(
        "NFKC", _HOMOGLYPH_TO_LATIN.get(character, character)
    ).lower()
    return (
        "".join(
            _HOMOGLYPH_TO_LATIN.get(part, part)
            for part in plain
            if part.isalnum() or part in LEET_SUBSTITUTIONS
        )
        or " "
    )


def _strip_accents(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return base if all(map(unicodedata.combining, marks)) else character


def _decode_leetspeak(word: str, reading: dict) -> str:
    """Read digits and signs as letters, unless the word has no letter. Exclamation marks around it are punctuation."""
    word = word.strip(" !")
    return " " + (word.translate(reading) if any(map(str.isalpha, word)) else word)


class TextNormalizer:
    """Undoes disguises: case, compatibility forms, invisible characters, homoglyphs and digits for letters."""

    def __init__(self):
        self._characters = CachedTranslationTable(_normalize_character)
        self._unaccented = CachedTranslationTable(_strip_accents)

    def readings(self, text: str) -> list[str]:
        """The folded words with one space around each: once, or twice if it matters how a 1 is read."""
        text = " " + unicodedata.normalize("NFC", text).translate(self._characters)
        forms = [text]
        if _LEET_CHAR_PATTERN.search(text):
            forms = [
                _LEET_WORD_PATTERN.sub(
                    lambda word, r=r: _decode_leetspeak(word[0], r), text
                )
                for r in _LEET_TRANSLATIONS
            ]
        return [" ".join(["", *form.split(), ""]) for form in dict.fromkeys(forms)]

    def unaccented(self, folded: str) -> str:
        return folded if folded.isascii() else folded.translate(self._unaccented)


class LexiconMatcher:
    """A lexicon compiled for use within one task."""

    def __init__(self, lexicon: Lexicon):
        self.bias = lexicon.bias
        self.weights = {**lexicon.learned, **lexicon.listed}
        self.folder = TextNormalizer()
        plain = [(term, term) for term in lexicon.listed] + [
            (phrase, None) for phrase in lexicon.exceptions
        ]
        self._listed = self._compile(
            (self.folder.unaccented(self._key(text)), term) for text, term in plain
        )
        self._learned = self._compile(
            (self._key(term), term) for term in lexicon.learned
        )

    def _key(self, term: str) -> str:
        folded = self.folder.readings(term)[0]
        return folded[:-1] if term.endswith("*") else folded

    @staticmethod
    def _compile(entries: Iterable[tuple[str, str | None]]) -> Automaton:
        automaton = Automaton()
        for key, term in entries:
            if key.strip():
                automaton.add_word(key, (len(key) - 1, key.endswith(" "), term))
        automaton.make_automaton()
        return automaton

    def hits(self, text: str) -> tuple[Counter, int]:
        """How often each term occurs outside the exception phrases, and the number of words."""
        readings = self.folder.readings(text)
        found = set()
        excused = []
        for folded in readings:
            for automaton, view in (
                (self._listed, self.folder.unaccented(folded)),
                (self._learned, folded),
            ):
                for last, (reach, closed, term) in (
                    automaton.iter(view) if len(automaton) else ()
                ):
                    if term is None:
                        excused.append((last - reach, last - closed))
                    else:
                        found.add((last - reach, last - closed, term))
        excused.sort()
        covered = [-1, *accumulate((end for _, end in excused), max)]
        counts = Counter(
            term
            for start, end, term in found
            if covered[bisect_right(excused, (start, math.inf))] < end
        )
        return counts, readings[0].count(" ") - 1

    def assess(self, text: str) -> tuple[float, list[str]]:
        """The score, a logistic function of the weighted density of hits, and the terms behind it."""
        counts, words = self.hits(text)
        weight = math.fsum(self.weights[term] * count for term, count in counts.items())
        return (
            1 + math.tanh((self.bias + hit_density(weight, words)) / 2)
        ) / 2, sorted(counts)


def _toxicity_column(lexicon: Lexicon) -> Column:
    return map_values(
        text_or_empty(),
        lambda: LexiconMatcher(lexicon).assess,
        "score double, terms array<string>",
    )


def score_toxicity(documents: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Each row's ``doc_id``, ``score`` from 0 to 1, and the ``terms`` found. Only the whole text decides.

    A null or empty text gets the lexicon's lowest score, like any text without hits. Repeated rows and null ids
    each get a result row. Other columns are ignored; no rows give no rows.
    """
    return documents.select("doc_id", _toxicity_column(lexicon).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """The rows that ``score_toxicity`` scores below ``threshold``, with all their columns."""
    return documents.filter(_toxicity_column(lexicon)["score"] < threshold)
