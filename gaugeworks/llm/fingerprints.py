"""Order MinHash: fingerprints whose similarity decreases with the edit distance between two texts.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
tagged with its occurrence number, so repeats are distinct. For each of several random permutations
of the tagged k-mers, the smallest few are selected, sorted by text position and hashed. Two texts
share such a hash only if these k-mers appear in the same order, which standard MinHash ignores.

The permutations are rotations of a single hash ring. Each is uniformly random, and they all share
one sort. The implementation uses only Spark SQL expressions and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.blocks import text_or_empty
from gaugeworks.llm.words import extract_words

# Token patterns for k-mers. In scripts written without spaces, each character is a token.
# Very long words are split into several tokens to limit the effect of a single edit.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,24}}|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."

# Pack a 32-bit hash and a position into one long, which Spark sorts far faster than a struct.
_POSITION_BITS = 31
_HASH_BITS = 32


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``n_tuples`` hashes, each of ``tuple_size`` k-mers of ``k`` tokens."""

    k: int = 2
    tuple_size: int = 2
    n_tuples: int = 64
    symbol: str = WORD_PATTERN

    def sign(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "signature"
    ) -> DataFrame:
        """Add ``output_col`` with the signature of the full text, as an array of ints.

        All other columns are preserved, regardless of their names. Identical texts have identical
        signatures, and null or blank text is treated as empty. Trailing k-mers are truncated, so
        even a single-token text has a k-mer. If there are too few k-mers, a tuple repeats them.
        """
        prefix = "_" * max(map(len, docs.columns))
        temp_cols = [
            f"{prefix}{name}"
            for name in ("symbols", "kmers", "by_kmer", "circle", "tuples")
        ]
        tokens, kmers, sorted_kmers, ring, tuples = map(F.col, temp_cols)
        exprs = [
            F.transform(
                extract_words(text_or_empty(text_col), self.symbol),
                lambda s: F.xxhash64(s),
            ),
            self._kmers(tokens),
            F.sort_array(F.transform(kmers, _pack_hash_position)),
            _build_hash_ring(sorted_kmers),
            self._tuples(ring, kmers),
        ]
        for name, expr in zip(temp_cols, exprs):
            # Without the explode, Spark would recompute the array for each element that uses it.
            docs = docs.withColumn(name, expr).withColumn(
                name, F.explode_outer(F.array(name))
            )
        return docs.withColumn(output_col, tuples).drop(*temp_cols)

    def _kmers(self, tokens: Column) -> Column:
        def hash_kmer(start: Column) -> Column:
            return F.xxhash64(*[F.get(tokens, start + i) for i in range(self.k)])

        last_idx = F.greatest(F.size(tokens) - 1, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_idx), hash_kmer)

    def _tuples(self, ring: Column, kmers: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            selected = [
                ring[(start + i) % F.size(ring)] for i in range(self.tuple_size)
            ]
            sorted_positions = F.sort_array(F.array(*map(_unpack_position, selected)))
            return F.hash(
                F.transform(sorted_positions, lambda position: kmers[position])
            )

        stride = (1 << (_HASH_BITS + _POSITION_BITS)) // self.n_tuples
        origins = F.array(
            *[F.lit(i * stride).cast("long") for i in range(self.n_tuples)]
        )
        return F.transform(
            F.transform(origins, lambda origin: count_below(ring, origin)), hash_tuple
        )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two signatures as the fraction of matching tuples, from 0 to 1."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return F.size(matches) / F.size(left)


def as_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string, with eight digits per tuple."""
    digits = F.transform(
        signature, lambda x: F.right(F.lpad(F.hex(x), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in a sorted, non-empty array using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_array, next_count - 1) < value, next_count
        ).otherwise(count)

    exponents = F.sequence(F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0))
    return F.aggregate(exponents, F.lit(0), advance)


def _build_hash_ring(sorted_kmers: Column) -> Column:
    """Hash each k-mer together with its occurrence number, and sort by that hash."""

    def is_run_boundary(i: Column) -> Column:
        return ~_unpack_hash(F.get(sorted_kmers, i)).eqNullSafe(
            _unpack_hash(F.get(sorted_kmers, i - 1))
        )

    def number_occurrences(bounds: Column) -> Column:
        stops = F.slice(bounds, 2, F.size(bounds))
        return F.flatten(
            F.transform(stops, lambda stop, i: F.sequence(F.lit(1), stop - bounds[i]))
        )

    def hash_occurrence(kmer: Column, occurrence: Column) -> Column:
        return _pack_hash_position(
            F.xxhash64(_unpack_hash(kmer), occurrence), _unpack_position(kmer)
        )

    bounds = F.filter(F.sequence(F.lit(0), F.size(sorted_kmers)), is_run_boundary)
    return F.sort_array(
        F.zip_with(
            sorted_kmers, _bind_once(bounds, number_occurrences), hash_occurrence
        )
    )


def _pack_hash_position(hashed: Column, position: Column) -> Column:
    high_bits = F.shiftleft(
        F.shiftrightunsigned(hashed, 64 - _HASH_BITS), _POSITION_BITS
    )
    # The value is never null, but Spark only uses its fast sort for non-nullable array elements.
    return F.coalesce(high_bits.bitwiseOR(position), F.lit(0))


def _unpack_hash(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND((1 << _POSITION_BITS) - 1)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), func)[0]
