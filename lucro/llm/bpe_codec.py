"""BPE encoding and decoding of whole texts with a public tokenizer file.

Texts are cut at ASCII white space, which no token of the supported files
spans, so every distinct stretch is encoded once and then looked up.  A stretch
without white space can still be arbitrarily long (encoded binaries, scripts
without spaces, runs of one sign).  Such a stretch is encoded as a tree: its
pieces are encoded in parallel, and neighbours are joined by encoding a growing
window around the join until the window agrees with both sides.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unsplit stretches above this many bytes are encoded piece by piece.
LEAF_BYTES = 4096
#: Distinct stretches a worker remembers before it starts afresh.
CACHE_ENTRIES = 200_000
#: Stretches encoded in one call.  The tokenizer's own record of a stretch takes far more memory than its ids.
ENCODED_TOGETHER = 2048
#: Texts are looked at in groups of about this many bytes, which bounds a Python worker's memory.
GROUP_BYTES = 250_000


class BpeCodec:
    """Encoder and decoder over one ``tokenizers`` file (given as its JSON text)."""

    def __init__(self, tokenizer_json: str, leaf_bytes: int = LEAF_BYTES):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        spec.update(truncation=None, padding=None)
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.leaf_bytes = leaf_bytes
        # Without a decoder of its own, a file's tokens are joined with spaces.
        self.names = None
        if self.tokenizer.decoder is None:
            names = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
            self.names = pa.array([name for name, _ in sorted(names.items(), key=lambda x: x[1])], pa.large_string())
            assert sorted(names.values()) == list(range(len(names)))
        self.tokenizer_json = tokenizer_json
        self.forget()

    @cached_property
    def model(self):
        """The bare model, for long stretches only: a string of byte symbols in, the tokens of that one word out."""
        from tokenizers import Tokenizer

        spec = json.loads(self.tokenizer_json) | {"added_tokens": []}
        parts = ("normalizer", "pre_tokenizer", "post_processor", "truncation", "padding")
        return Tokenizer.from_str(json.dumps(spec | dict.fromkeys(parts)))

    @cached_property
    def width(self) -> dict[int, int]:
        """Number of byte symbols of each token."""
        model = json.loads(self.tokenizer_json)["model"]
        suffix = model.get("end_of_word_suffix") or ""
        return {i: len(token.removesuffix(suffix)) for token, i in model["vocab"].items()}

    def forget(self) -> None:
        """Start with no remembered stretches: their slots, and each slot's ids in one long array."""
        self.slots: dict[bytes, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; a missing text has none."""
        split = [text.encode().split() if text else [] for text in texts]
        if len(self.slots) > CACHE_ENTRIES:
            self.forget()
        self.remember(list(set(chain.from_iterable(split)).difference(self.slots)))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        slots = np.fromiter(map(self.slots.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        starts, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        before = np.concatenate(([0], np.cumsum(sizes)))
        flat = self.ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        ends = before[np.concatenate(([0], np.cumsum(counts)))]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))

    def remember(self, words: list[bytes]) -> None:
        short = [w for w in words if len(w) <= self.leaf_bytes]
        long = [w for w in words if len(w) > self.leaf_bytes]
        ids, sizes = [self.ids], [np.zeros(0, np.int64)]

        def add(encoded: list[list[int]]) -> None:
            sizes.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32, sizes[-1].sum()))

        for at in range(0, len(short), ENCODED_TOGETHER):
            block = [w.decode() for w in short[at:at + ENCODED_TOGETHER]]
            add([e.ids for e in self.tokenizer.encode_batch_fast(block, add_special_tokens=False)])
        for word in long:
            add([self.encode_unsplit(word.decode())])
        self.slots.update(zip(short + long, range(len(self.slots), len(self.slots) + len(words))))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        if self.names is None:
            return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        names = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.names.take(ids.values))
        return pc.binary_join(names, pa.scalar(" ", pa.large_string())).cast(pa.string())

    def encode_unsplit(self, text: str) -> list[int]:
        """Token ids of a long stretch without white space."""
        ids: list[int] = []
        for part in self.special.split(text) if self.special else [text]:
            if self.special and self.special.fullmatch(part):
                ids.append(self.tokenizer.token_to_id(part))
                continue
            if self.tokenizer.normalizer:
                part = self.tokenizer.normalizer.normalize_str(part)
            for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                ids += self.encode_tree(word)
        return ids

    def encode_tree(self, word: str) -> list[int]:
        """Tokens of one long word: its pieces in parallel, then pairwise joins."""
        cuts = range(0, len(word), self.leaf_bytes)
        level = [(at, e.ids) for at, e in zip(cuts, self.model.encode_batch_fast(
            [word[at:at + self.leaf_bytes] for at in cuts], add_special_tokens=False))]
        while len(level) > 1:
            joined = [(a[0], self.join(word, a[0], a[1], b[0], b[1])) for a, b in zip(level[::2], level[1::2])]
            level = joined + level[len(joined) * 2:]
        return level[0][1] if level else []

    def join(self, word: str, left_at: int, left: list[int], right_at: int, right: list[int]) -> list[int]:
        """Tokens of two adjacent pieces as one.

        A sequence of BPE tokens is the encoding of its text exactly when every
        adjacent pair is the encoding of the pair's text.  So the window may
        replace what lies between one token it shares with the left side and
        one it shares with the right side.  A piece's or window's last token
        carries the end-of-word mark and is never used to agree on.
        """
        reach = 8
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            start = right_at - sum(self.width[i] for i in left[a:])
            starts, at = {}, right_at
            for k in range(b):
                starts[at] = k
                at += self.width[right[k]]
            window = self.model.encode(word[start:at], add_special_tokens=False).ids
            if a == 0 or window[0] == left[a]:
                if b == len(right):
                    return left[:a] + window
                at = start
                for k, token in enumerate(window[:-1]):
                    if (k or a == 0) and at in starts and right[starts[at]] == token:
                        return left[:a] + window[:k] + right[starts[at]:]
                    at += self.width[token]
            reach *= 2


@lru_cache(maxsize=1)
def _codec(tokenizer_json: str) -> BpeCodec:
    # As many threads as Spark grants the task, not one for each core of the machine.
    os.environ.setdefault("RAYON_NUM_THREADS", os.environ.get("OMP_NUM_THREADS", "1"))
    return BpeCodec(tokenizer_json)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``.

    It is read once by the caller and travels with the job, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def groups(texts: pa.Array, most: int = GROUP_BYTES):
    """The texts in consecutive groups of about ``most`` bytes, a longer text alone."""
    place = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1, [len(texts)])) if len(texts) else [0]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start).to_pylist()


IDS = pa.list_(pa.int32())


def bpe_encode(text: Column, tokenizer_json: str) -> Column:
    """Token ids (array of int) of a text column; a missing or empty text gives an empty array."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(_codec(tokenizer_json).encode, groups(texts))

    return encode(text)


def bpe_decode(ids: Column, tokenizer_json: str) -> Column:
    """The text of a column of token ids, special tokens included; missing ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _codec(tokenizer_json).decode(pa.array([x or [] for x in lists.to_pylist()], IDS))

    return decode(ids)


def bpe_round_trip(text: Column, tokenizer_json: str) -> Column:
    """Struct of the token ``ids`` and their ``decoded`` text, in one pass over the text column."""

    @F.arrow_udf("ids array<int>, decoded string")
    def transcode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(tokenizer_json)
        for texts in batches:
            for group in groups(texts):
                ids = codec.encode(group)
                yield pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return transcode(text)
