"""Lexicon and regex labelling functions (voters) for toxicity detection.

A *term* is a lower-case word, or a stem such as ``idio*`` that matches words by prefix.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.arrays import (
    to_binary_array,
    lengths_to_run_ids,
    get_bytes_and_offsets,
)

STEM_LENGTHS = (6, 5, 4)
# Common abusive English words by category. Other words and languages are learnt from labels.
SEED_LEXICONS = {
    "stupidity": "cretin dimwit dumb idiot idiotic idiots imbecile moron morons stupid",
    "contempt": "clown coward jerk loser losers pathetic useless worthless",
    "disgust": "disgusting filth garbage scum scumbag trash vermin vile",
    "profanity": "asshole bastard bitch bullshit fuck fucking shit",
}
# RE2 patterns for common abusive phrases.
PATTERNS = {
    "name calling": r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a piece of)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b",
    "masked swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch)",
    "shouting": r"[A-Z]{4} [A-Z]{3,}!!!",
}
_NUM_LEARNT_LEXICONS = 7
# A lexicon needs one hit to vote toxic, plus one more per this many words of text.
_WORDS_PER_HIT = 1000
# The "repeated abuse" voter needs two hits across all lexicons, plus one per this many words.
_WORDS_PER_REPEAT = 250
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–— "
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Vocabulary(NamedTuple):
    """Dictionary-encoded tokens: token ``i`` is ``words[codes[i]]``, from text ``owners[i]``."""

    words: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Vocabulary":
        """Tokenise ``texts`` into lower-case words, splitting on whitespace and punctuation."""
        data, offsets = get_bytes_and_offsets(texts)
        cleaned = np.frombuffer(
            data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
        )
        token_lists = pc.ascii_split_whitespace(
            to_binary_array(cleaned, offsets).view(pa.string())
        )
        raw_tokens = token_lists.flatten().dictionary_encode()
        normalised = pc.utf8_trim(
            pc.utf8_lower(raw_tokens.dictionary), _UNICODE_PUNCTUATION
        )
        normalised = normalised.dictionary_encode()
        codes = np.asarray(normalised.indices).take(raw_tokens.indices)
        non_empty = np.asarray(pc.not_equal(normalised.dictionary, "")).take(codes)
        text_ids = lengths_to_run_ids(np.asarray(token_lists.value_lengths()))[
            non_empty
        ]
        return cls(
            normalised.dictionary,
            codes[non_empty],
            text_ids,
            np.bincount(text_ids, None, len(texts)),
        )

    def hits(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return text and term indices of matches, preferring exact words, then longer stems."""
        term_array = pa.array(terms, pa.string())
        stems = (
            pc.utf8_slice_codeunits(self.words, 0, length) for length in STEM_LENGTHS
        )
        forms = [
            self.words,
            *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
        ]
        word_to_term = pc.coalesce(
            *(pc.index_in(form, term_array) for form in forms)
        ).fill_null(-1)
        term_ids = np.asarray(word_to_term).take(self.codes)
        matched = np.flatnonzero(term_ids >= 0)
        return self.owners[matched], term_ids[matched]


@dataclass(frozen=True)
class Voters:
    """Labelling functions: one per lexicon, one across all lexicons, and one per pattern.

    A vote is 1 for toxic and 0 for abstain. Lexicons may overlap.
    """

    lexicons: dict[str, list[str]]

    @classmethod
    def with_learnt_terms(cls, terms: Sequence[str]) -> "Voters":
        """Build voters from the seed lexicons, with ``terms`` hash-bucketed into extra lexicons."""
        lexicons = {name: words.split() for name, words in SEED_LEXICONS.items()}
        for term in sorted(terms):
            bucket = zlib.crc32(term.encode()) % _NUM_LEARNT_LEXICONS
            lexicons.setdefault(f"learnt {bucket}", []).append(term)
        return cls(lexicons)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, "repeated abuse", *PATTERNS]

    @cached_property
    def terms(self) -> list[str]:
        return sorted({term for terms in self.lexicons.values() for term in terms})

    @cached_property
    def _membership(self) -> np.ndarray:
        return np.column_stack(
            [np.isin(self.terms, terms) for terms in self.lexicons.values()]
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return one bitmask per text, where bit ``v`` is the vote of voter ``v``."""
        vocabulary = Vocabulary.of(texts)
        text_ids, term_ids = vocabulary.hits(self.terms)
        hit_counts = [
            np.bincount(text_ids, mask[term_ids], len(texts))
            for mask in self._membership.T
        ]
        votes = np.column_stack(
            [
                *(
                    counts > vocabulary.lengths // _WORDS_PER_HIT
                    for counts in hit_counts
                ),
                np.bincount(text_ids, None, len(texts))
                > 1 + vocabulary.lengths // _WORDS_PER_REPEAT,
                *(
                    pc.match_substring_regex(texts, pattern)
                    for pattern in PATTERNS.values()
                ),
            ]
        )
        return votes @ (1 << np.arange(votes.shape[1]))

    def unpack(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from ``vote`` into a 0/1 matrix with one column per voter."""
        return np.asarray(bitmasks)[:, None] >> np.arange(len(self.names)) & 1
