"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. Decoding a word and its 23 single-bit neighbours yields one or six codewords, which
include the nearest codeword of every word within Hamming distance 1.
"""

from functools import cache, reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def nearby_codewords(word: Column) -> Column:
    """Return the 12-bit indices of the codewords near a 23-bit word, with the nearest first."""
    corrections = F.from_json(
        F.lit(str(_build_correction_table())), "array<array<long>>"
    )
    parities = [
        F.shiftleft(
            F.bit_count(word.bitwiseAND(_parity_check_mask(bit))).bitwiseAND(1), bit
        )
        for bit in range(CHECK_BITS)
    ]
    syndrome = reduce(lambda left, right: left.bitwiseOR(right), parities)
    index = F.shiftright(word, CHECK_BITS)
    return F.transform(
        corrections[syndrome], lambda correction: index.bitwiseXOR(correction)
    )


def bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set, starting with zero."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    ]


def _syndrome(word: int) -> int:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        if word >> bit & 1:
            word ^= _GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
    return word


def _parity_check_mask(check_bit: int) -> int:
    """Return the mask of word bits whose parity gives bit ``check_bit`` of the syndrome."""
    return sum(
        1 << bit for bit in range(WORD_BITS) if _syndrome(1 << bit) >> check_bit & 1
    )


@cache
def _build_correction_table() -> list[list[int]]:
    """Map each syndrome to XOR masks that turn a word's upper 12 bits into nearby codeword indices."""
    error_patterns = {_syndrome(error): error for error in bit_flip_masks(WORD_BITS, 3)}
    flip_syndromes = [(flip, _syndrome(flip)) for flip in bit_flip_masks(WORD_BITS, 1)]
    return [
        [
            *dict.fromkeys(
                (flip ^ error_patterns[syndrome ^ delta]) >> CHECK_BITS
                for flip, delta in flip_syndromes
            )
        ]
        for syndrome in range(2**CHECK_BITS)
    ]
