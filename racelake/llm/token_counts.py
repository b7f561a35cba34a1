"""Token counts that follow edits of a text.

A tokenizer first splits a text into pre-tokens and then encodes each on its
own. The counts are kept in a tree over short segments of pre-tokens: an edit
re-encodes only the pre-tokens that it touches and a little before them, until
the old and the new split meet again, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split of a pre-token can depend on so many characters after it.
_AHEAD = 3
_SEGMENT = 64
_split = regex.compile(SPLIT)

Encoder = Callable[[str], int]


def token_counter(ranks_file: bytes) -> Encoder:
    """Number of tokens of a pre-token, from a vocabulary file's content."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    encoding = tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lru_cache(1 << 18)(lambda piece: len(encoding.encode_ordinary(piece)))


class CountTree:
    """The token counts of one text. Leaves are segments of pre-tokens; the
    sums of characters and tokens are heaps, with the totals at 1."""

    def __init__(self, text: str, count: Encoder):
        self.text, self._count, self.encoded = text, count, 0
        pieces = self._pieces(text)
        self._segments = [pieces[i : i + _SEGMENT] for i in range(0, len(pieces), _SEGMENT)] or [[]]
        self._size = 1 << (len(self._segments) - 1).bit_length()
        self._sums = [(0, 0)] * (2 * self._size)
        for i, segment in enumerate(self._segments):
            self._sums[self._size + i] = self._total(segment)
        for i in range(self._size - 1, 0, -1):
            self._add_up(i)

    @property
    def tokens(self) -> int:
        return self._sums[1][1]

    def _pieces(self, text: str) -> list[tuple[int, int]]:
        found = [(len(p), self._count(p)) for p in _split.findall(text)]
        self.encoded += len(found)
        return found

    @staticmethod
    def _total(segment: list[tuple[int, int]]) -> tuple[int, int]:
        return sum(p[0] for p in segment), sum(p[1] for p in segment)

    def _add_up(self, i: int) -> None:
        (a, b), (c, d) = self._sums[2 * i], self._sums[2 * i + 1]
        self._sums[i] = a + c, b + d

    def _find(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and where the segment starts."""
        i, start = 1, 0
        while i < self._size:
            i *= 2
            if start + self._sums[i][0] <= place and self._sums[i + 1][0]:
                start += self._sums[i][0]
                i += 1
        return i - self._size, start

    def edit(self, start: int, end: int, text: str) -> None:
        """Replace the characters from start to end."""
        start = max(0, min(start, len(self.text)))
        end = max(start, min(end, len(self.text)))
        first, offset = self._find(max(0, start - _AHEAD))
        places = list(accumulate((p[0] for p in self._segments[first]), initial=offset))
        keep = min(bisect_right(places, max(0, start - _AHEAD)), len(places)) - 1
        shift = len(text) - (end - start)
        self.text = self.text[:start] + text + self.text[end:]

        # Both splits are followed until they have a boundary in common behind
        # the edit; from there on they are the same.
        old = at = places[keep]
        last, rest, new = first, self._segments[first][keep:], []
        matches = _split.finditer(self.text, at)
        while True:
            while old < max(end, at - shift):
                while not rest:
                    last += 1
                    rest = list(self._segments[last])
                old += rest.pop(0)[0]
            if at == old + shift:
                break
            match = next(matches)
            at = match.end()
            new.append((len(match[0]), self._count(match[0])))
            self.encoded += 1
        changed = self._segments[first][:keep] + new + rest
        for i in range(first, last + 1):
            self._segments[i] = changed if i == first else []
            node = self._size + i
            self._sums[node] = self._total(self._segments[i])
            while node > 1:
                node //= 2
                self._add_up(node)


def count_after_edits(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text", edits_column: str = "edits") -> DataFrame:
    """Count the tokens of each whole text before and after its edits.

    edits_column is an array<struct<start,end,text>>, applied in order: the
    characters from start to end, as they stand then, are replaced by text.
    Places outside the text are moved to its ends, and a NULL text inserts
    nothing. vocabulary is a file of base64 tokens and ranks, by default the
    one for English in the folder that TOKENIZER_DIR names.

    Returns one row for each input row: the id column, n_tokens_before,
    n_tokens, n_pieces (pre-tokens of the first text) and n_encoded
    (pre-tokens that the edits encoded again). A NULL text is empty, and NULL
    edits are none. Other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("struct<n_tokens_before:long,n_tokens:long,n_pieces:long,n_encoded:long>")
    def count(texts: pd.Series, edits: pd.Series) -> pd.DataFrame:
        counter, rows = _shared_counter(shared.value), []
        for text, changes in zip(texts, edits, strict=True):
            tree = CountTree(text, counter)
            before, pieces = tree.tokens, tree.encoded
            for change in () if changes is None else changes:
                if change is not None:
                    tree.edit(int(change["start"] or 0), int(change["end"] or 0), change["text"] or "")
            rows.append((before, tree.tokens, pieces, tree.encoded - pieces))
        return pd.DataFrame(rows, columns=["n_tokens_before", "n_tokens", "n_pieces", "n_encoded"])

    counted = count(F.coalesce(F.col(text_column), F.lit("")), F.col(edits_column))
    return docs.select(F.col(id_column), counted.alias("counts")).select(id_column, "counts.*")


@lru_cache(1)
def _shared_counter(ranks_file: bytes) -> Encoder:
    return token_counter(ranks_file)
