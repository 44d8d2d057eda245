"""Token counts of documents under a unigram vocabulary.

A text is cut at its spaces into pre-tokens. The best segmentation of a
pre-token into vocabulary pieces is found from left to right: the best score of
a prefix depends on that prefix only. The distinct pre-tokens of a task are
therefore visited in the order of a trie, and each shared prefix is scored
once; the number of pieces at a pre-token's last node is its token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def load_pieces(model_path: str) -> dict[str, float]:
    """Pieces and their log-probabilities from a sentencepiece model file.

    A unigram model holds log-probabilities. A BPE model only ranks its pieces;
    they get those of Zipf's law, in which the n-th piece is 1/n as frequent
    as the first.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in usable}
    ranked = sorted(scores, key=lambda p: (-scores[p], p))
    if all(float(s).is_integer() for s in scores.values()):
        total = math.log(sum(1 / n for n in range(1, len(ranked) + 1)))
        return {p: -math.log(n) - total for n, p in enumerate(ranked, 1)}
    return scores


class TrieCounter:
    """Counts tokens of pre-tokens, sharing the work on common prefixes."""

    def __init__(self, pieces: dict[str, float]):
        # Every ending of a piece is an entry, so that a search backwards from
        # a position stops as soon as no piece can match.
        self.endings: dict[str, float | None] = {p[i:]: None for p in pieces for i in range(len(p))}
        self.endings.update(pieces)
        self.byte_score = min(pieces.values(), default=0.0) - 1

    def counts(self, words: set[str]) -> dict[str, int]:
        """Tokens of each word; characters without a piece count one token per UTF-8 byte."""
        found, previous = {}, ""
        best, tokens = [0.0], [0]
        endings = self.endings
        for word in sorted(words):
            shared = len(commonprefix((previous, word)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = endings.get(word[start:end], math.inf)
                    if score is math.inf:
                        break
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                if top == -math.inf:
                    size = len(word[end - 1].encode("utf-8", "replace"))
                    top, count = best[end - 1] + size * self.byte_score, tokens[end - 1] + size
                best.append(top)
                tokens.append(count)
            found[word] = tokens[-1]
            previous = word
        return found


def count_tokens(
    docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_tokens) for every row, over its whole text; an empty or null text has none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = TrieCounter(pieces), {}
        for batch in batches:
            totals = []
            for text in batch.column(1):
                plain = text.as_py()
                words = [SPACE + w for w in plain.split(" ")] if plain else []
                fresh = set(words).difference(known)
                if len(known) + len(fresh) > REMEMBERED:
                    known, fresh = {}, set(words)
                known.update(counter.counts(fresh))
                totals.append(sum(map(known.__getitem__, words)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())], ["id", "n_tokens"])

    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(scan, "id long, n_tokens long")
