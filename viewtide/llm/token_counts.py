"""Token counts under a unigram model, by dynamic programming over a trie.

The best segmentation of a string extends the best segmentation of one of its prefixes.
Pre-tokens that start alike therefore share the work: they are put into a trie, whose nodes
keep the best score and its number of tokens, computed once per prefix.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts split into pre-tokens in byte-level vocabularies of this kind.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Nodes and pre-tokens that a task keeps before it starts a new trie; results don't depend on it.
MOST_NODES, MOST_COUNTS = 1_500_000, 600_000


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces in a file of ranks, one ``base64 rank`` a line.

    Pieces are ranked by frequency, so probabilities follow Zipf's law.  Single bytes make
    every text divisible; they count as rare as the last piece.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log((rank if len(piece) > 1 else len(ranks)) + 1) - total for piece, rank in ranks.items()}


class SharedPrefixes(dict):
    """Pre-tokens and their numbers of tokens, counted on demand in a trie."""

    def __init__(self, pieces: dict[bytes, float]):
        super().__init__()
        self.pieces = pieces
        sizes: dict[bytes, set[int]] = {}
        for piece in pieces:
            sizes.setdefault(piece[-3:], set()).add(len(piece))
        #: Lengths of the pieces that end in the same three bytes.
        self.sizes = {end: tuple(sorted(found)) for end, found in sizes.items()}
        self.plant()

    def plant(self) -> None:
        self.children, self.best, self.tokens = {}, [0.0], [0]

    def __missing__(self, pre_token: str) -> int:
        if len(self.best) > MOST_NODES or len(self) > MOST_COUNTS:
            self.clear()
            self.plant()
        count = self[pre_token] = self.insert(pre_token.encode("utf-8", "replace"))
        return count

    def insert(self, word: bytes) -> int:
        """Walk down the trie, adding the nodes that are missing, to the pre-token's token count."""
        children, best, counts, pieces, path, node = self.children, self.best, self.tokens, self.pieces, [0], 0
        for end, byte in enumerate(word, 1):
            child = children.get(node << 8 | byte)
            if child is None:
                score, tokens = -math.inf, 0
                for size in (1, 2, *self.sizes.get(word[max(0, end - 3) : end], ())):
                    if size <= end and (piece := pieces.get(word[end - size : end])) is not None:
                        before = path[end - size]
                        if best[before] + piece > score:
                            score, tokens = best[before] + piece, counts[before] + 1
                child = children[node << 8 | byte] = len(best)
                best.append(score)
                counts.append(tokens)
            node = child
            path.append(node)
        return counts[node]


#: The trie of the last vocabulary; later tasks of the same Python process go on with it.
_KEPT: dict[str, SharedPrefixes] = {}


def _prefixes(name: str, pieces: dict[bytes, float]) -> SharedPrefixes:
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = SharedPrefixes(pieces)
    return _KEPT[name]


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count the tokens of every whole text.

    Takes ``doc_id`` and ``text``; ``vocabulary`` is the path of a file of ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.  It is read once and
    sent to the executors.  Returns doc_id, n_pre_tokens and n_tokens; null and empty texts
    have none.  Repeated rows come back repeated; other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    name, shared = f"{path} {uuid4()}", docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    @F.pandas_udf("n_pre_tokens long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        split, counts = regex.compile(PRE_TOKEN), _prefixes(name, shared.value)
        for batch in batches:
            rows = []
            for text in batch:
                n = tokens = 0
                for found in split.finditer(text or ""):
                    n += 1
                    tokens += counts[found.group()]
                rows.append((n, tokens))
            yield pd.DataFrame(rows, columns=["n_pre_tokens", "n_tokens"], dtype="int64")

    return docs.select("doc_id", counted("text").alias("counts")).select("doc_id", "counts.*")
