"""Fuzzy matching of words against a lexicon."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

STEM_WILDCARD = "*"
# Minimum term lengths for one and two edits. Shorter terms would give too many false positives.
EDIT_LENGTH_THRESHOLDS = (5, 9)
# Soft hyphen, zero-width space, zero-width non-joiner, zero-width joiner and word joiner.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060"

# Maps lookalike digits, symbols and Cyrillic letters to the Latin letters they resemble.
_HOMOGLYPH_TABLE = str.maketrans(
    "013457@$!асеіорѕху", "oieastasiaceiopsxy", INVISIBLE_CHARS
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")

# Each entry is (trie node, edit count, character required to complete a transposition, if any).
_State = frozenset[tuple[int, int, str]]


class Match(NamedTuple):
    edits: int
    term: str


def allowed_edits(term: str) -> int:
    return (
        0
        if term.endswith(STEM_WILDCARD)
        else sum(len(term) >= n for n in EDIT_LENGTH_THRESHOLDS)
    )


def deobfuscate(word: str) -> str:
    """Normalize styled letters and homoglyphs, strip invisible characters and collapse repeats.

    Numbers are returned unchanged.
    """
    normalized = unicodedata.normalize("NFKC", word).casefold()
    return (
        word
        if normalized.isdigit()
        else _REPEATED_CHAR_PATTERN.sub(r"\1", normalized.translate(_HOMOGLYPH_TABLE))
    )


class LexiconAutomaton:
    """Levenshtein automata for a set of terms, intersected with their trie to share prefixes.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    count. Transitions are computed lazily and cached, so matching costs one lookup per character
    regardless of lexicon size, and most words are rejected after a few characters.

    Insertions, deletions, substitutions and adjacent transpositions each count as one edit.
    A term ending in ``*`` is a stem: it matches any longer word with exactly that prefix.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._terms: dict[int, str] = {}
        for term in terms:
            self._insert(term)
        self._start = self._with_deletions([(0, 0)])
        self._transitions: dict[tuple[_State, str], _State] = {}

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, breaking ties lexicographically."""
        state = self._start
        for char in word:
            if (next_state := self._transitions.get((state, char))) is None:
                next_state = self._transitions[state, char] = self._step(state, char)
            if not (state := next_state):
                return None
        candidates = [
            Match(edits, self._terms[node])
            for node, edits, pending_char in state
            if node in self._terms and not pending_char
        ]
        return min(
            (match for match in candidates if match.edits <= allowed_edits(match.term)),
            default=None,
        )

    def match_disguised(self, word: str) -> Match | None:
        """Match the word as is, falling back to its deobfuscated form at one extra edit."""
        if (match := self.match(word)) or (deobfuscated := deobfuscate(word)) == word:
            return match
        match = self.match(deobfuscated)
        return match and Match(match.edits + 1, match.term)

    def _insert(self, term: str) -> None:
        path = [0]
        for char in term:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._budget.append(0)
        for node in path:
            self._budget[node] = max(self._budget[node], allowed_edits(term))
        self._terms[path[-1]] = term

    def _step(self, state: _State, char: str) -> _State:
        moves, transpositions = [], set()
        for node, edits, pending_char in state:
            if pending_char:
                if pending_char == char:
                    moves.append((node, edits))
                continue
            is_stem_end = self._terms.get(node, "").endswith(STEM_WILDCARD)
            moves.append((node, edits if is_stem_end else edits + 1))
            for label, child in self._children[node].items():
                moves.append(
                    (child, edits if label in (char, STEM_WILDCARD) else edits + 1)
                )
                grandchild = self._children[child].get(char)
                if grandchild and edits < self._budget[grandchild]:
                    transpositions.add((grandchild, edits + 1, label))
        return self._with_deletions(moves) | transpositions

    def _with_deletions(self, moves: list[tuple[int, int]]) -> _State:
        min_edits: dict[int, int] = {}
        while moves:
            node, edits = moves.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                moves.extend(
                    (child, edits + 1) for child in self._children[node].values()
                )
        return frozenset((node, edits, "") for node, edits in min_edits.items())
