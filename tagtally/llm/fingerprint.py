"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the ascending array of the ``k`` smallest different 64-bit hashes of
a text's word shingles.  Sketches of parts merge into the sketch of the whole,
and two sketches tell how much their texts share.  Everything here is a column
expression, so it runs where the text is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Bottom-k sketch of a text as array<long>.

    Words are runs between white space, in lower case.  A text of fewer words
    than a shingle is one shingle; null, empty and blank texts have an empty sketch.
    """
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def smallest(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
        shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(shingle_words)]))
        return F.when(F.size(words) > 0, F.slice(F.array_sort(F.array_distinct(shingles)), 1, size)).otherwise(
            F.lit([]).cast("array<bigint>"))

    return _let(F.transform(found, lambda word: F.xxhash64(word)), smallest)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of all different shingles that both texts have; 1 for two texts without shingles."""
    def share(both: Column) -> Column:
        common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
        return F.when(F.size(both) > 0, common / F.size(both)).otherwise(1.0)
    return _let(merged(a, b, size), share)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    # Beyond the largest hash of a full sketch it is not known what that text holds.
    limit = F.when(F.size(b) >= size, F.array_max(b))

    def share(seen: Column) -> Column:
        return F.when(F.size(seen) > 0, F.size(F.array_intersect(seen, b)) / F.size(seen)).when(F.size(a) > 0, 0.0).otherwise(1.0)
    return _let(F.filter(a, lambda h: limit.isNull() | (h <= limit)), share)


def shingle_count(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of different shingles; exact below the sketch size."""
    spread = (F.array_max(a).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / spread)


def fingerprint(a: Column) -> Column:
    """A sketch as text: its hashes as big-endian bytes in Base64."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
