"""Count the tokens that a unigram tokenizer would make, without making them.

An Aho-Corasick automaton finds every vocabulary piece in a stretch of text.  A
Viterbi pass then carries only the best score and its number of pieces to each
position.  Ties follow the rule of unigram tokenizers: of segmentations with
equal scores, the one whose last piece starts earliest is kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Scores are kept as whole multiples of 1/SCALE, so sums are exact and ties are real ties.
SCALE = 1024
#: An unknown character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10 * SCALE
CACHE_ENTRIES = 1_000_000


class UnigramCounter:
    """Counts pieces for a vocabulary of (piece, whole-number score).

    A character without a piece of its own counts one token for each UTF-8
    byte, as with byte fallback.
    """

    def __init__(self, vocabulary: Iterable[tuple[str, int]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        self.singles, self.longest, rarest, crossing = set(), 1, 0, False
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
            rarest, self.longest = min(rarest, score), max(self.longest, len(piece))
            crossing |= SPACE in piece.lstrip(SPACE)
            if len(piece) == 1:
                self.singles.add(piece)
        self.automaton.make_automaton()
        self.unknown = rarest - UNKNOWN_PENALTY
        # No piece runs from a word into the next one's space mark: words can be counted one by one.
        self.unit = re.compile(".+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.DOTALL)
        self.known: dict[str, int] = {}

    def count_unit(self, unit: str) -> int:
        """Pieces in the best segmentation of one stretch; only as many positions are kept as the longest piece reaches back."""
        kept = self.longest + 1
        score, pieces = [0] * kept, [0] * kept
        matches, none = self.automaton.iter(unit), (-1, None)
        at, match = next(matches, none)
        for end, char in enumerate(unit):
            found = []
            while at == end:
                found.append(match)
                at, match = next(matches, none)
            best, count = None, 0
            for length, value in sorted(found, reverse=True):  # earliest start first, and only better replaces it
                start = (end + 1 - length) % kept
                if best is None or score[start] + value > best:
                    best, count = score[start] + value, pieces[start] + 1
            if char not in self.singles and (best is None or score[end % kept] + self.unknown > best):
                best, count = score[end % kept] + self.unknown, pieces[end % kept] + len(char.encode())
            score[(end + 1) % kept], pieces[(end + 1) % kept] = best, count
        return pieces[len(unit) % kept]

    def count(self, text: str | None) -> int:
        """Tokens of a text, with the leading space mark that the tokenizer adds; 0 if missing or empty."""
        if not text:
            return 0
        units, known, total = self.unit.findall(SPACE + text.replace(" ", SPACE)), self.known, 0
        for unit in units:
            count = known.get(unit)
            if count is None:
                if len(known) > CACHE_ENTRIES:
                    known.clear()
                count = known[unit] = self.count_unit(unit)
            total += count
        return total


def read_vocabulary(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, int]]:
    """Pieces and scores of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``.

    The file orders pieces by frequency and has no probabilities, so a piece's
    score is its log-probability under Zipf's law for that rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    ranks = np.arange(1, len(pieces) + 1)
    scores = np.rint(-SCALE * np.log(ranks * np.sum(1 / ranks))).astype(int)
    return list(zip(pieces, scores.tolist()))


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, int], ...]) -> UnigramCounter:
    return UnigramCounter(vocabulary)


def unigram_token_count(text: Column, vocabulary: Iterable[tuple[str, int]]) -> Column:
    """Number of tokens (long) of each text."""
    vocabulary = tuple(vocabulary)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)
