"""Labelling functions (LFs) for toxic text: lexicons and regex patterns, each too noisy to use on its own."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from vidlake.llm.terms import count_terms, sanitize_text
from vidlake.llm.texts import make_batch_udf

MAX_LABELLING_FUNCTIONS = 20

# Common abusive English words, by category. A trailing * matches any suffix.
ABUSIVE_WORDS = {
    "stupidity": "cretin* dimwit* dumb dumbass* fool fools idiot* imbecile* moron* stupid*",
    "contempt": "coward* creep freak jerk* liar* loser* pathetic useless worthless",
    "disgust": "disgusting filth* garbage parasite* repulsive scum* trash vermin vile",
    "profanity": "asshole* bastard* bitch* bullshit crap damn fuck* shit*",
}

# RE2 patterns for abusive phrases and writing styles, matched against the original text.
ABUSIVE_PATTERNS = {
    "threat": r"(?i)\b(kill|hurt|beat|destroy) (you|yourself)\b|\b(drop dead|go to hell)\b",
    "dismissal": r"(?i)\b(shut up|get lost|i hate you|nobody (likes|wants) you|you('re| are) (such|nothing but) an?)\b",
    "masked swearing": r"(?i)\b[a-z][*#@$]{2,}[a-z]{1,3}\b",
    "shouting": r"[A-Z]{3,}!{2,}",
}


@dataclass(frozen=True)
class Lexicon:
    """Matches if its terms occur at least ``min_hits`` times and make up at least ``min_share`` of the words."""

    name: str
    terms: tuple[str, ...]
    min_hits: int = 1
    min_share: float = 0.0

    @classmethod
    def of_words(cls, name: str, words: str) -> Lexicon:
        """Build a lexicon from space-separated words, where a trailing ``*`` matches any suffix."""
        return cls(
            name,
            tuple(
                f" {word[:-1]}" if word.endswith("*") else f" {word} "
                for word in words.split()
            ),
        )


@dataclass(frozen=True)
class Pattern:
    """Matches if an RE2 pattern occurs in the text."""

    name: str
    pattern: str

    def fires(self, texts: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(texts, self.pattern).to_numpy(
            zero_copy_only=False
        )


@dataclass(frozen=True)
class LabellingFunctionSet:
    """The labelling functions applied to a corpus. Their count bounds the number of distinct vote combinations."""

    lexicons: Sequence[Lexicon]
    patterns: Sequence[Pattern]

    def __post_init__(self) -> None:
        if not 1 <= len(self) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"a panel has from 1 to {MAX_LABELLING_FUNCTIONS} voters, not {len(self)}"
            )

    def __len__(self) -> int:
        return len(self.lexicons) + len(self.patterns)

    @property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons for term in lexicon.terms})

    def votes(self, text: Column | str) -> Column:
        """Return the votes on a text as a bitmask, with the lexicons in the low bits followed by the patterns."""
        terms = self.terms
        term_sets = [set(lexicon.terms) for lexicon in self.lexicons]

        def compute_votes(texts: pa.Array) -> pa.Array:
            matches = np.zeros((len(self), len(texts)), bool)
            for row, (n_words, counts) in enumerate(count_terms(texts, terms)):
                for lf_index, lexicon in enumerate(self.lexicons if counts else ()):
                    hits = sum(
                        count
                        for term_index, count in counts.items()
                        if terms[term_index] in term_sets[lf_index]
                    )
                    matches[lf_index, row] = hits >= max(
                        lexicon.min_hits, lexicon.min_share * n_words
                    )
            for lf_index, pattern in enumerate(self.patterns, len(self.lexicons)):
                matches[lf_index] = pattern.fires(texts)
            return pa.array((1 << np.arange(len(self))) @ matches)

        return make_batch_udf(compute_votes, "BIGINT")(sanitize_text(text))

    def vote_matrix(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from ``votes`` into a matrix with one column per labelling function."""
        return bitmasks[:, None] >> np.arange(len(self)) & 1


ENGLISH_LABELLING_FUNCTIONS = LabellingFunctionSet(
    [Lexicon.of_words(name, words) for name, words in ABUSIVE_WORDS.items()],
    [Pattern(name, pattern) for name, pattern in ABUSIVE_PATTERNS.items()],
)
