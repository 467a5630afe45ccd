"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each k-gram of tokens is hashed, and the minimum of every ``window`` consecutive hashes is selected,
with ties going to the rightmost. Two texts that share ``k + window - 1`` consecutive tokens are
guaranteed to share a fingerprint within that span, while matches shorter than ``k`` are never
detected. About ``2 / (window + 1)`` of the hashes are selected.

All operations are row-level expressions, so there is no shuffle and cost is linear in text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.documents import WORD_PATTERN, eval_once, null_to_empty

# Character-level tokens, for source code and writing systems without spaces between words.
CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"

_MergeFn = Callable[[Column, Column, int], Column]


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: noise threshold ``k``, ``window`` size in hashes, ``token`` regex."""

    k: int = 4
    window: int = 8
    token: str = WORD_PATTERN

    def __post_init__(self):
        if self.k < 1 or self.window < 1:
            raise ValueError("k and window must be at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum match length, in tokens, that is guaranteed to be detected."""
        return self.k + self.window - 1


def _sliding_reduce(values: Column, width: int, merge: _MergeFn) -> Column:
    """Reduce each sliding window of ``width`` values, using O(log width) passes over the array.

    ``merge(left, right, n)`` combines the results of two adjacent windows, where ``n`` is the width
    of the right one.
    """

    def combine(
        left: Column, left_width: int, right: Column, right_width: int
    ) -> Column:
        shifted = F.slice(right, left_width + 1, F.size(right))
        return F.transform(shifted, lambda value, i: merge(left[i], value, right_width))

    if width == 1:
        return values
    if width % 2:
        return eval_once(
            _sliding_reduce(values, width - 1, merge),
            lambda v: combine(v, width - 1, values, 1),
        )
    half = width // 2
    return eval_once(
        _sliding_reduce(values, half, merge), lambda v: combine(v, half, v, half)
    )


def _rolling_hashes(tokens: Column, k: int) -> Column:
    """Compute the cyclic-polynomial rolling hash of each k-gram, padding short inputs to ``k``.

    Appending a token rotates the hash by one bit, so appending ``n`` tokens rotates it by ``n``.
    """

    def merge_hashes(left: Column, right: Column, n: int) -> Column:
        return (
            F.shiftleft(left, n)
            .bitwiseOR(F.shiftrightunsigned(left, 64 - n))
            .bitwiseXOR(right)
        )

    padding = F.array_repeat(F.lit(0).cast("long"), k - F.size(tokens))
    hashes = F.concat(F.transform(tokens, lambda token: F.xxhash64(token)), padding)
    return eval_once(hashes, lambda arr: _sliding_reduce(arr, k, merge_hashes))


def _window_minima(hashes: Column, window: int) -> Column:
    def rightmost_argmin(left: Column, right: Column, _: int) -> Column:
        return F.when(F.get(hashes, right) <= F.get(hashes, left), right).otherwise(
            left
        )

    def dedup_consecutive(positions: Column) -> Column:
        return F.filter(
            positions, lambda pos, i: ~pos.eqNullSafe(F.get(positions, i - 1))
        )

    # Out-of-range positions have null hashes and are never selected, so short texts get one window.
    positions = F.sequence(F.lit(0), F.greatest(F.size(hashes), F.lit(window)) - 1)
    min_positions = eval_once(
        positions, lambda arr: _sliding_reduce(arr, window, rightmost_argmin)
    )
    return F.transform(
        eval_once(min_positions, dedup_consecutive),
        lambda pos: F.struct(pos.alias("position"), hashes[pos].alias("hash")),
    )


def fingerprint(text: Column, config: WinnowingConfig = WinnowingConfig()) -> Column:
    """Fingerprint a text as an array of ``position`` (0-based token offset) and ``hash`` structs.

    A text that is null or has no tokens yields an empty array. Any other text yields at least one
    entry, and identical texts have identical fingerprints.
    """

    def winnow(tokens: Column) -> Column:
        hashes = _rolling_hashes(tokens, config.k)
        minima = eval_once(hashes, lambda arr: _window_minima(arr, config.window))
        return F.when(F.size(tokens) > 0, minima).otherwise(F.array())

    return eval_once(F.regexp_extract_all(text, F.lit(config.token), 0), winnow)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs with hexadecimal hashes."""
    return F.array_join(
        F.transform(
            entries, lambda e: F.concat_ws(":", e["position"], F.hex(e["hash"]))
        ),
        ",",
    )


def build_fingerprint_index(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Explode fingerprints into ``(doc_id, position, hash)`` rows, with ``hash`` as the join key.

    Rows are processed independently, so duplicate rows produce duplicate entries and null ids are
    preserved. Documents with no tokens produce no rows.
    """
    return docs.select("doc_id", F.inline(fingerprint(null_to_empty(), config)))
