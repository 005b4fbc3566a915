"""Token counts under a unigram vocabulary, with forward scores shared along a trie.

Distinct pre-tokens, put in order, are a depth-first walk of their trie. The best
score of a prefix depends on that prefix alone, so it is computed when the walk
enters its node and kept for every pre-token below. At a terminal node the tokens on
the best path are counted and stored; texts then add up the stored counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlab.llm.arrays import by_size
from peerlab.llm.byte_pairs import CACHED, parse_ranks, pre_tokens


class Unigram:
    """Log probabilities of tokens, by Zipf's law from their ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        whole = math.log(sum(1 / (r + 1) for r in ranks.values()))
        self.scores = {t: -math.log(r + 1) - whole for t, r in ranks.items()}
        self.endings = {t[i:] for t in ranks for i in range(len(t))}

    def count(self, words: Iterable[bytes]) -> dict[bytes, int]:
        """Tokens on the best path through each word; of equal paths the one with fewer tokens."""
        scores, endings = self.scores, self.endings
        best: list[tuple[float, int]] = [(0.0, 0)]  # score and minus the tokens, for each prefix on the walk
        counts, last = {}, b""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top = (-math.inf, 0)
                for start in range(end - 1, -1, -1):
                    token = word[start:end]
                    if token not in endings:
                        break
                    score = scores.get(token)
                    if score is not None:
                        reached = best[start]
                        top = max(top, (reached[0] + score, reached[1] - 1))
                best.append(top)
            counts[word] = -best[-1][1]
            last = word
        return counts


@lru_cache(1)
def _model(content: bytes) -> tuple[Unigram, dict[bytes, int]]:
    return Unigram(parse_ranks(content)), {}


def count_tokens(documents: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text under the unigram model of a vocabulary: ``(<id_col>, n_pre_tokens, n_tokens)``.

    ``ranks`` is the content of a rank file that has every single byte. Null and empty
    texts have no tokens. Repeated rows are counted each; other columns of the input are not read.
    """
    def run(batches):
        model, known = _model(ranks)
        for batch in by_size(batches, "text"):
            pieces_of, tokens_of = [], []
            for pieces, first in pre_tokens(batch.column("text")):
                fresh = set(pieces).difference(known)
                if len(known) + len(fresh) > CACHED:
                    known.clear()
                    fresh = set(pieces)
                known.update(model.count(fresh))
                sums = np.concatenate(([0], np.cumsum(np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces)))))
                pieces_of.append(np.diff(first))
                tokens_of.append(sums[first[1:]] - sums[first[:-1]])
            counts = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in (pieces_of, tokens_of)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *counts], names=["id", "n_pre_tokens", "n_tokens"])

    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, "id long, n_pre_tokens long, n_tokens long").withColumnRenamed("id", id_col)
