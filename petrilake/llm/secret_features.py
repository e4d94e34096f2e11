"""Candidate detection and feature extraction for the secret classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_URL_PASSWORD = r"://[^\s:/@]*:([^\s/@]+)@"
_UNQUOTED = r"""(?!(?:[a-z+]{2,16}:)?//)([^\s"'&;,<>()]*[^\s"'&;,<>().])"""

# Each alternative captures its value in one group. The patterns run independently so that a
# non-secret match cannot mask a credential nested inside it.
_CANDIDATE_PATTERNS = [
    re.compile(pattern, re.ASCII | re.VERBOSE)
    for pattern in (
        # A private key, a URL password, an unquoted value, or a long token other than a plain word.
        rf"""
          PRIVATE\ KEY-----\s*([A-Za-z0-9+/][A-Za-z0-9+/=\s\\]{{30,}}[A-Za-z0-9+/=])
        | {_URL_PASSWORD}
        | (?<=[=:])(?![=:])[ \t]*{_UNQUOTED}
        | (?<![\w+/-])(?![A-Z]?[a-z-]+(?![\w+/-]))([\w+/-]{{16,}}(?:\.[\w-]{{8,}})*={{0,2}})
        """,
        # A quoted value, up to its closing quote on the same line.
        r"""
        [=:][ \t]*(?!["'][a-z+]{2,16}://)
        (?= "((?:[^"\\\n]|\\.)+\\?)" | '((?:[^'\\\n]|\\.)+\\?)' )
        """,
        # A nested assignment, as in ``env: name=value``.
        rf"""[=:][ \t]+[^\s"'=:]+[=:](?![=:]){_UNQUOTED}""",
        _URL_PASSWORD,
    )
]

_NESTED_NAME = re.compile(r"[A-Za-z_]+[=:]")

# Every candidate contains or follows a match of this pattern, so plain prose can be skipped early.
CANDIDATE_PREFILTER = r"[=:0-9_+/]|[A-Za-z-][A-Z]"

# Splits ``apiKey``, ``API_KEY`` and ``api-key`` the same way, in both Python and Spark.
NAME_PART = r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])"

# Collapsed to one space so that alignment padding cannot push a name out of the context window.
BLANKS = r"[ \t]+"

CONTEXT_CHARS = 48
VALUE_PREFIX_CHARS = 4
SHORTEST_WORD, LONGEST_WORD = 3, 16


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Return sorted (start, end) candidate spans, in code points. Spans may overlap."""
    matches = (
        match for pattern in _CANDIDATE_PATTERNS for match in pattern.finditer(text)
    )
    return sorted({match.span(match.lastindex) for match in matches})


def get_preceding_context(text: str, start: int) -> str:
    """Return the context before ``start``, collapsing each run of spaces and tabs to one space."""
    context, lookback = "", 0
    while len(context) < CONTEXT_CHARS and lookback < start:
        lookback = min(2 * lookback + CONTEXT_CHARS, start)
        context = re.sub(BLANKS, " ", text[start - lookback : start])
    return context[-CONTEXT_CHARS:]


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "symbol"


def _character_features(value: str) -> list[float]:
    """Compute length, Shannon entropy, character class ratios and transition rates."""
    length = max(len(value), 1)
    char_classes = list(map(_classify_character, value))
    entropy = -sum(n / length * math.log2(n / length) for n in Counter(value).values())
    transitions = Counter(
        frozenset(pair) for pair in pairwise(char_classes) if pair[0] != pair[1]
    )
    counts = [
        *map(char_classes.count, ("lower", "upper", "digit", "symbol")),
        sum(transitions.values()),
        transitions[frozenset(("lower", "upper"))],
        sum(n for pair, n in transitions.items() if "digit" in pair),
        sum(
            0 <= ord(char) - ord(prev_char) <= 1 for prev_char, char in pairwise(value)
        ),
    ]
    return [len(value), entropy, *(count / length for count in counts)]


@dataclass(frozen=True, eq=False)
class Dictionary(Sequence[str]):
    """Distinct words stored as a sorted UTF-8 array, which uses far less memory than a set."""

    words: np.ndarray

    @classmethod
    def of(cls, words: Iterable[str]) -> Dictionary:
        if isinstance(words, cls):
            return words
        return cls(np.unique(np.array([word.encode() for word in words], "S")))

    def __len__(self) -> int:
        return len(self.words)

    def __getitem__(self, index: int) -> str:
        return self.words[index].decode()

    def coverage(self, value: str) -> float:
        """Return the fraction of characters in ``value`` covered by dictionary words."""
        if not value or not self:
            return 0.0
        # NumPy would treat a trailing NUL as padding.
        value = value.lower().replace("\0", " ")
        match_ends = np.zeros(len(value), int)
        for length in range(1, min(LONGEST_WORD, len(value)) + 1):
            ends = range(length, len(value) + 1)
            substrings = np.array([value[end - length : end].encode() for end in ends])
            indices = self.words.searchsorted(substrings.astype(self.words.dtype))
            match_starts = np.flatnonzero(
                self.words.take(indices, mode="clip") == substrings
            )
            match_ends[match_starts] = match_starts + length
        return float(np.mean(np.maximum.accumulate(match_ends) > np.arange(len(value))))


@dataclass(frozen=True)
class Featuriser:
    """Feature extractor for candidate secrets.

    ``dictionary`` holds the corpus's common words. ``odds`` maps (location, token) to the learned
    log-odds of a secret, where location is ``before``, ``after``, ``path`` or ``opening`` (the
    value's prefix).
    """

    dictionary: Dictionary
    odds: Mapping[tuple[str, str], float]

    def _clues(self, location: str, text: str) -> list[float]:
        return [
            self.odds.get((location, word.lower()), 0.0)
            for word in re.findall(NAME_PART, text)
        ]

    def features(self, path: str, before: str, value: str, after: str) -> list[float]:
        before_log_odds = [0.0] * 3 + self._clues("before", before)
        after_log_odds = self._clues("after", after)
        path_log_odds = self._clues("path", path)
        return [
            *_character_features(value),
            self.dictionary.coverage(value),
            self.odds.get(("opening", value[:VALUE_PREFIX_CHARS]), 0.0),
            min(path_log_odds, default=0.0),
            max(path_log_odds, default=0.0),
            float(before.rstrip(" \"'").endswith(("=", ":"))),
            float(after.startswith("@")),
            float(value.count(" ")),
            float(bool(_NESTED_NAME.match(value))),
            before_log_odds[-1],
            sum(before_log_odds[-3:]),
            sum(after_log_odds[:2]),
        ]
