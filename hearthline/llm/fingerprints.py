"""Threshold-scaled sketches of texts, in built-in functions only.

A sketch keeps every shingle hash that falls into a fixed fraction of the hash range, so it grows with its text. All
texts keep the same shingles. Hence the union of two sketches is the sketch of both texts, and the share of a short
text that lies within a far longer one can be estimated, which a sketch of fixed size cannot do (Irber and others,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022).

A short text may have no hash in that fraction. Its least hash then stands in, marked by the sign bit, so that
unrelated short texts do not all share the empty sketch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.llm.frames import bind, sanitise_text

MAX_HASH = (1 << 63) - 1
SIGN_BIT = -(1 << 63)


def _sorted_hashes_or_fallback(retained: Column, stand_in: Column) -> Column:
    """Return the distinct ``retained`` hashes in order or, if there are none, the stand-in unless it is null."""

    def chosen(hashes: Column) -> Column:
        return F.when(F.size(hashes) > 0, hashes).otherwise(
            F.array_compact(F.array(stand_in))
        )

    return bind(F.sort_array(F.array_distinct(retained)), chosen)


def sketch(text: Column | str, *, width: int = 5, scale: int = 8) -> Column:
    """Return the distinct hashes of the whole text's shingles that lie in the lowest 1/``scale`` of the range, sorted.

    A shingle is ``width`` consecutive lower-cased words, or all words if there are fewer. Only a null or blank text has
    the empty sketch; any other without such a hash has its stand-in. ``scale=1`` keeps every shingle.
    """
    if width < 1 or scale < 1:
        raise ValueError("width and scale must be at least 1")

    def lowest(hashes: Column) -> Column:
        low = F.filter(hashes, lambda value: value <= MAX_HASH // scale)
        return _sorted_hashes_or_fallback(low, F.array_min(hashes).bitwiseOR(SIGN_BIT))

    def retained(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            # Places beyond the last word are null, which the hash skips.
            return F.shiftrightunsigned(
                F.xxhash64(*[F.get(words, start + step) for step in range(width)]), 1
            )

        hashes = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))), hash_at
        )
        return F.when(F.size(words) > 0, bind(hashes, lowest)).otherwise(
            F.array().cast("array<bigint>")
        )

    return bind(
        F.regexp_extract_all(F.lower(sanitise_text(text)), F.lit(r"\S+"), 0), retained
    )


def merge(*sketches: Column | str) -> Column:
    """Return the sketch of all shingles of several texts, from sketches of one width and scale. Nulls add nothing."""
    pooled = F.flatten(F.array_compact(F.array(*sketches)))
    return bind(
        pooled,
        lambda hashes: _sorted_hashes_or_fallback(
            F.filter(hashes, lambda value: value >= 0), F.array_min(hashes)
        ),
    )


def estimate_containment(part: Column | str, whole: Column | str) -> Column:
    """Estimate the share of ``part``'s shingles that ``whole`` has.

    Null if either is null, or if ``part`` is empty or only a stand-in, of which a longer text's sketch knows nothing.
    """
    retained = F.filter(part, lambda value: value >= 0)
    return F.try_divide(
        F.array_size(F.array_intersect(retained, whole)), F.array_size(retained)
    )


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity. Equal sketches give 1, even empty ones, and a null sketch gives null.

    Two stand-ins agree as often as their texts are alike, so the estimate has no bias however short the texts are.
    """
    shared = F.array_size(F.array_intersect(first, second))
    either = F.array_size(F.array_union(first, second))
    return F.when(F.array_size(first) + F.array_size(second) == 0, 1.0).otherwise(
        shared / either
    )


def sketch_to_hex(hashes: Column | str) -> Column:
    """Write a sketch as its hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), ",")
