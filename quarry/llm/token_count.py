"""Token counts by greedy longest match, from an automaton that never builds the pieces.

The vocabulary is a trie.  Each node knows where to go when the next byte does not fit (its failure link) and how many
tokens are finished on that way, so a word takes time in proportion to its length, however its pieces overlap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words whose counts a task remembers; beyond it the memory starts anew.
REMEMBERED = 1 << 20


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file: one line each, the token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatch:
    """Counts the tokens of a word; a word that the vocabulary cannot spell is one unknown token."""

    def __init__(self, tokens: Iterable[bytes]):
        self.child: dict[int, int] = {}  # node * 256 + byte -> node; the root is 0
        ends, level = {0: False}, []
        for token in tokens:
            node = 0
            for byte in token:
                at = node << 8 | byte
                if at not in self.child:
                    self.child[at] = len(ends)
                    ends[len(ends)] = False
                node = self.child[at]
            ends[node] = True
        self.link, self.popped = [-1] * len(ends), [0] * len(ends)
        below: dict[int, list[tuple[int, int]]] = {}
        for at, node in self.child.items():
            below.setdefault(at >> 8, []).append((at & 255, node))
        level = [0]
        while level:
            for parent in level:
                for byte, node in below.get(parent, ()):
                    if ends[node]:
                        self.link[node], self.popped[node] = 0, 1
                    else:  # finish what the parent would finish, until the byte fits
                        count, z = self.popped[parent], self.link[parent]
                        while z >= 0 and z << 8 | byte not in self.child:
                            count, z = count + self.popped[z], self.link[z]
                        if z >= 0:
                            self.link[node], self.popped[node] = self.child[z << 8 | byte], count
            level = [node for parent in level for _, node in below.get(parent, ())]

    def count(self, word: bytes) -> int:
        child, link, popped, node, total = self.child, self.link, self.popped, 0, 0
        for byte in word:
            while (after := child.get(node << 8 | byte)) is None:
                total, node = total + popped[node], link[node]
                if node < 0:
                    return 1
            node = after
        while node > 0:
            total, node = total + popped[node], link[node]
        return total if node == 0 else 1


class _Counts(dict):
    """Token counts of words, worked out when first asked for."""

    def __init__(self, automaton: LongestMatch, mark: bytes):
        super().__init__()
        self.automaton, self.mark = automaton, mark

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = self.automaton.count(self.mark + word)
        return n


def token_counts(docs: DataFrame, vocabulary: Iterable[bytes], id: str = "doc_id", text: str = "text", mark: bytes = b" ") -> DataFrame:
    """``n_words`` and ``n_tokens`` of each text, one row per input row.

    A word is what white space separates; it is matched with ``mark`` in front, as vocabularies write the start of a
    word.  Null and empty texts have no tokens.  Other columns are not read.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Counts(automaton.value, mark)
        for batch in batches:
            n = np.zeros((2, batch.num_rows), np.int64)
            for i, value in enumerate(batch.column(1)):
                if value.is_valid:
                    words = value.as_buffer().to_pybytes().split()
                    n[:, i] = len(words), sum(map(known.__getitem__, words))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, n)], names=[id, "n_words", "n_tokens"])

    rows = docs.select(F.col(id), F.col(text).alias("_text"))
    return rows.mapInArrow(count, T.StructType([rows.schema[id], T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())]))
