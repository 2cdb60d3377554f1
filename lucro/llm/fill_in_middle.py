"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two random units into prefix, middle and suffix, which are
then written in another order between markers.  To find the cuts, the text's
bytes are divided into fixed blocks, and a Fenwick tree holds how many units and
code points begin in each.  A binary descent finds a cut's block, and only that
block is read to locate the cut itself.  The cuts are all that leaves Python:
Spark's own functions assemble and restore the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 4096
WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _begins(data: np.ndarray, start: int, end: int, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Which of the bytes from ``start`` to ``end`` begin a unit, and which a code point."""
    points = (data[start:end] & 0xC0) != 0x80
    if unit == "character":
        return points, points
    space = (data[start:end] == 0x20) | (data[start:end] - np.uint8(9) < 5)
    spaced = start > 0 and chr(data[start - 1]) in WHITE_SPACE
    words = space & ~np.concatenate(([spaced], space[:-1]))
    if start == 0:
        words[:1] = True
    return words, points


class CutFinder:
    """Fenwick tree over the blocks of one text (its UTF-8 bytes)."""

    def __init__(self, data: np.ndarray, unit: str = "character", block_bytes: int = BLOCK_BYTES):
        self.data, self.unit, self.block_bytes = data, unit, block_bytes
        starts = np.arange(0, len(data), block_bytes)
        counts = [np.add.reduceat(marks, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
                  for marks in _begins(data, 0, len(data), unit)]
        self.n_units, self.n_points = (int(c.sum()) for c in counts)
        self.tree = np.zeros((len(starts) + 1, 2), np.int64)
        self.tree[1:] = np.stack(counts, axis=1)
        step = 1
        while 2 * step <= len(starts):
            above = self.tree[2 * step::2 * step]
            above += self.tree[step::2 * step][:len(above)]
            step *= 2
        self.widest = step

    def points_before(self, unit: int) -> int:
        """Code points before the unit of this number, counted from 0; all of them for the number of units."""
        if unit >= self.n_units:
            return self.n_points
        block, units, points, step = 0, 0, 0, self.widest
        while step:
            if block + step < len(self.tree) and units + self.tree[block + step, 0] <= unit:
                block += step
                units += int(self.tree[block, 0])
                points += int(self.tree[block, 1])
            step //= 2
        start = block * self.block_bytes
        begins, within = _begins(self.data, start, min(start + self.block_bytes, len(self.data)), self.unit)
        return points + int(within[:np.flatnonzero(begins)[unit - units]].sum())


def middle_cuts(text: Column, first: Column, second: Column, unit: str = "character") -> Column:
    """Struct of ``n_units``, ``prefix_chars`` and ``middle_chars`` for two random numbers per text.

    The middle lies between the two numbers modulo the number of units plus one.
    Units are characters (code points) or words with the white space before them.
    A missing text counts as empty.
    """
    if unit not in ("character", "word"):
        raise ValueError(f"unknown unit {unit!r}")

    @F.arrow_udf("n_units long, prefix_chars long, middle_chars long")
    def cut(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        out = np.zeros((3, len(texts)), np.int64)
        for i, (start, end, x, y) in enumerate(zip(ends, ends[1:], a.to_pylist(), b.to_pylist())):
            finder = CutFinder(data[start:end], unit)
            low, high = sorted((x % (finder.n_units + 1), y % (finder.n_units + 1)))
            prefix = finder.points_before(low)
            out[:, i] = finder.n_units, prefix, finder.points_before(high) - prefix
        return pa.StructArray.from_arrays([pa.array(o) for o in out], ["n_units", "prefix_chars", "middle_chars"])

    return cut(text, first, second)


def fill_in_middle(text: Column, id: Column, unit: str = "character", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> Column:
    """Struct of ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and
    ``plain``, the unchanged text without cuts.  Cuts and form follow from the
    seed and the id alone, so a run can be repeated; rows without an id share one
    draw.  Empty texts and texts that hold a marker stay plain.  A missing text
    counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    cuts = middle_cuts(text, draws[0], draws[1], unit)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (draws[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.substring(text, F.lit(1), cuts["prefix_chars"].cast("int"))
    middle = F.substring(text, cuts["prefix_chars"].cast("int") + 1, cuts["middle_chars"].cast("int"))
    suffix = F.substring(text, (cuts["prefix_chars"] + cuts["middle_chars"]).cast("int") + 1, F.lit(2**31 - 1))
    output = (F.when(form == "plain", text)
              .when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    return F.struct(
        cuts["n_units"].alias("n_units"), form.alias("form"), F.when(form != "plain", cuts["prefix_chars"]).alias("prefix_chars"),
        F.when(form != "plain", cuts["middle_chars"]).alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made this output."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
