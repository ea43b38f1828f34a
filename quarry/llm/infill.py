"""Fill-in-the-middle training texts: cut a text at two drawn places and move its middle to the end.

Each byte of a text gets the class of what begins there, and a wavelet matrix over these
classes counts the characters, words or lines before any byte as a sum of class ranks.
A cut after k of them is found by bisection on these counts, for all texts of a batch at
once, so a text of any length is cut without being taken apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from quarry.llm.text import SEPARATOR, blocks, utf8
from quarry.llm.wavelet import WaveletMatrix

#: What begins at a byte: nothing (it continues a character), a further character, a word,
#: a line with a blank or a line break, or a line with a word.
NOTHING, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
UNITS = {"character": (CHARACTER, WORD, LINE, LINE_AND_WORD), "word": (WORD, LINE_AND_WORD), "line": (LINE, LINE_AND_WORD)}
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte of the UTF-8 texts between ``offsets``."""
    follows_blank = np.ones(len(data), dtype=bool)
    follows_blank[1:] = SEPARATOR[data[:-1]]
    line = np.zeros(len(data), dtype=bool)
    line[1:] = data[:-1] == 0x0A
    begins = offsets[offsets < len(data)]
    follows_blank[begins] = line[begins] = True
    word = follows_blank & ~SEPARATOR[data]
    lead = (data & 0xC0) != 0x80
    return np.select([~lead, line & word, line, word], [NOTHING, LINE_AND_WORD, LINE, WORD], CHARACTER).astype(np.uint8)


class Boundaries:
    """Counts the units of texts before any byte, and finds the byte at which a unit begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str):
        self.matrix, self.kinds = WaveletMatrix(byte_classes(data, offsets), 3), UNITS[unit]
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self.before = self._count(self.starts)
        self.totals = self._count(self.ends) - self.before

    def _count(self, at: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(kind, at) for kind in self.kinds)

    def cut(self, after: np.ndarray) -> np.ndarray:
        """For each text, the byte where the unit behind its first ``after`` ones begins, or its end."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            behind = self._count(np.minimum(middle + 1, self.ends)) - self.before > after
            high = np.where(behind, middle, high)
            low = np.where(behind | (low == high), low, middle + 1)
        return np.where(after == 0, self.starts, low)


def _draw(seed: int, key: str, group: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", unit: str = "character", percent: int = 90,
                   suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` with ``form``, ``n_units``, ``prefix_units``, ``middle_units`` and ``output`` added.

    Two cuts are drawn from 0 to the number of units, from a digest of ``seed`` and the
    document's key, so a rerun draws them again; equal keys draw alike, a null key counts as
    an empty one.  About ``percent`` of the texts are rearranged: ``psm`` is prefix, suffix,
    middle, and ``suffix_first_percent`` of them become ``spm``, suffix, prefix, middle.  The
    others stay ``plain``, with null cuts: also null and empty texts, whose output is empty,
    and texts that hold one of the markers.  ``unit`` is character (code point), word or line;
    blanks before a unit stay with the unit before.  Existing columns of the added names are replaced.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    added = ["form", "n_units", "prefix_units", "middle_units", "output"]
    docs = docs.drop(*added, "_first", "_second", "_parts")
    drawn = docs.withColumn("_first", _draw(seed, key, 0)).withColumn("_second", _draw(seed, key, 1))
    columns = ["n_units", "prefix_units", "middle_units"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            found = Boundaries(data, offsets, unit)
            first, second = (block.column(c).to_numpy() % (found.totals + 1) for c in ("_first", "_second"))
            first, second = np.minimum(first, second), np.maximum(first, second)
            # The parts of a text follow each other in its bytes, so they need no copy.
            edges = np.append(np.stack([offsets[:-1], found.cut(first), found.cut(second)], axis=1).ravel(), offsets[-1])
            parts = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).cast(pa.string())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(edges), 3, dtype=np.int32)), parts)
            yield pa.RecordBatch.from_arrays([*block.columns, *map(pa.array, (found.totals, first, second - first)), lists],
                                             names=[*block.schema.names, *columns, "_parts"])

    schema = StructType([*drawn.schema.fields])
    for name in columns:
        schema.add(name, "long")
    parted = drawn.mapInArrow(cut, schema.add("_parts", ArrayType(StringType())))
    prefix, middle, suffix = (F.col("_parts")[i] for i in range(3))
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | text.contains(marker)
    plain = (text == "") | marked | (_draw(seed, key, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, key, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    output = F.when(F.col("form") == "plain", text) \
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)) \
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    cuts = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in columns[1:]]
    return parted.withColumn("form", form).select(*docs.columns, "form", "n_units", *cuts, output.alias("output"))


def restore(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    # The text itself holds no marker, so these cuts are the ones that were set.
    parts = F.split(output, "|".join(map(re.escape, MARKERS)))
    order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(order)
