"""Finding the words of a lexicon in spite of misspellings.

The lexicon is a trie. Reading a word letter by letter, a state holds every
place in the trie that the letters so far can stand for, with the fewest edits
that take them there: the Levenshtein automata of all terms, intersected with
the trie. States and steps are made when first needed and then kept.
"""

from __future__ import annotations

from collections.abc import Iterable

#: Marks a term as a whole word; others are stems that words begin with.
END = "$"
#: Steps and words are forgotten beyond so many, which bounds the memory.
MOST_KEPT = 300_000


def allowed_edits(term: str) -> int:
    """None for stems, which begin too many ordinary words, and short words."""
    length = len(term) - 1 if term.endswith(END) else 0
    return 0 if length < 5 else 1 if length < 9 else 2


class TermAutomaton:
    """Matches words against terms. Words in ordinary are never taken for
    misspelled terms."""

    def __init__(self, terms: Iterable[str], ordinary: Iterable[str] = ()):
        self._ordinary = frozenset(ordinary)
        self._children: list[dict[str, int]] = [{}]
        self._limits, self._whole, self._stems = [0], {}, {}
        for term in sorted({t for t in terms if t.rstrip(END)}):
            node, edits = 0, allowed_edits(term)
            for letter in term.rstrip(END):
                self._limits[node] = max(self._limits[node], edits)
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._limits.append(0)
                node = self._children[node][letter]
            self._limits[node] = max(self._limits[node], edits)
            (self._whole if term.endswith(END) else self._stems)[node] = term
        self._letters = {letter for children in self._children for letter in children}
        self._start = self._closed({0: 0})
        self._steps: dict[tuple, tuple] = {}
        self._words: dict[str, tuple[str, int] | None] = {}

    def _closed(self, places: dict[int, int]) -> tuple[tuple[int, int], ...]:
        """With the places reached by letters that the word leaves out."""
        waiting = list(places)
        while waiting:
            node = waiting.pop()
            for child in self._children[node].values():
                edits = places[node] + 1
                if edits <= self._limits[child] and edits < places.get(child, edits + 1):
                    places[child] = edits
                    waiting.append(child)
        return tuple(sorted(places.items()))

    def _step(self, state: tuple[tuple[int, int], ...], letter: str) -> tuple[tuple[int, int], ...]:
        places: dict[int, int] = {}
        for node, edits in state:
            reached = [(child, edits + (known != letter)) for known, child in self._children[node].items()]
            for place, now in [*reached, (node, edits + 1)]:  # the last: a letter too many
                if now <= self._limits[place] or now == 0:
                    places[place] = min(now, places.get(place, now))
        return self._closed(places)

    def _search(self, word: str) -> tuple[str, int] | None:
        state, stem = self._start, None
        for letter in word:
            key = (state, letter if letter in self._letters else "")
            following = self._steps.get(key)
            if following is None:
                if len(self._steps) > MOST_KEPT:
                    self._steps.clear()
                following = self._steps[key] = self._step(*key)
            state = following
            if not state:
                return stem
            stem = next(((self._stems[n], 0) for n, edits in state if edits == 0 and n in self._stems), stem)
        ends = [(edits, self._whole[n]) for n, edits in state if n in self._whole and edits <= allowed_edits(self._whole[n])]
        edits, term = min(ends, default=(1, ""))
        if term and edits and (stem or word in self._ordinary):
            return stem
        return (term, edits) if term else stem

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that a word stands for and the edits between them, or None.
        An exact word goes before a stem, and a stem before a misspelling."""
        if len(word) > 64:
            return self._search(word)
        if word not in self._words:
            if len(self._words) > MOST_KEPT:
                self._words.clear()
            self._words[word] = self._search(word)
        return self._words[word]
