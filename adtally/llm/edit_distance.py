"""Bounded Levenshtein distance as a bit-parallel column expression."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_BINARY_SEARCH_STEPS = 31
MAX_SUPPORTED_EDITS = 30


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def bigram_parity_mask(text: Column) -> Column:
    """Return a 64-bit mask in which each character bigram of ``text`` toggles one bit."""

    def build_mask(chars: Column) -> Column:
        def toggle_bit(mask: Column, index: Column) -> Column:
            bit_index = F.hash(F.get(chars, index - 1), F.get(chars, index))
            return mask.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.size(chars)), F.lit(0).cast("long"), toggle_bit
        )

    return let(F.split(text, ""), build_mask)


def may_be_within_distance(
    left_mask: Column, right_mask: Column, max_edits: int
) -> Column:
    """Prefilter a pair of texts by comparing their bigram parity masks.

    An edit changes at most four bigrams, so pairs within ``max_edits`` always pass.
    """
    return F.bit_count(left_mask.bitwiseXOR(right_mask)) <= 4 * max_edits


def banded_edit_distance(shorter: Column, longer: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits``.

    ``shorter`` must not be longer than ``longer``. The common prefix and suffix are skipped; the
    rest takes one bit-parallel step per character, using the diagonal band of Hyyrö (2003).
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_SUPPORTED_EDITS}")

    def compare_trimmed(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = (
            F.substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in texts
        )
        char_arrays = F.array(
            *(F.array_remove(F.split(text, ""), "") for text in trimmed)
        )
        return let(
            char_arrays,
            lambda pair: _bit_parallel_distance(pair[0], pair[1], max_edits),
        )

    def compare_after_prefix(prefix_len: Column) -> Column:
        suffix_len = _common_affix_length(
            F.right, shorter, longer, F.length(shorter) - prefix_len
        )
        return let(
            suffix_len, lambda suffix_len: compare_trimmed(prefix_len, suffix_len)
        )

    texts = (shorter, longer)
    distance = let(
        _common_affix_length(F.left, shorter, longer, F.length(shorter)),
        compare_after_prefix,
    )
    return F.when(
        (F.length(longer) - F.length(shorter)).between(0, max_edits), distance
    )


def _common_affix_length(
    affix_fn: Callable[[Column, Column], Column],
    left: Column,
    right: Column,
    max_length: Column,
) -> Column:
    """Binary search for the length of the common prefix or suffix, up to ``max_length``.

    ``affix_fn`` is ``F.left`` for the prefix or ``F.right`` for the suffix.
    """

    def extend_match(matched_length: Column, step: Column) -> Column:
        length = matched_length + step
        is_match = (length <= max_length) & (
            affix_fn(left, length) == affix_fn(right, length)
        )
        return F.when(is_match, length).otherwise(matched_length)

    steps = ", ".join(
        str(1 << power) for power in reversed(range(_BINARY_SEARCH_STEPS))
    )
    return F.aggregate(F.expr(f"array({steps})"), F.lit(0), extend_match)


def _bit_parallel_distance(shorter: Column, longer: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays, or null if it exceeds ``max_edits``.

    Bit b of a vector represents diagonal b of the band, with ``upper_width`` diagonals above the
    main one. ``vp`` and ``vn`` mark the positive and negative vertical deltas in the dynamic
    programming matrix. The distance is tracked along the diagonal that ends in the last cell, on
    which it never decreases.
    """
    band_mask = F.lit((1 << (max_edits + 1)) - 1).cast("long")
    length_diff = F.size(longer) - F.size(shorter)
    upper_width = F.shiftright(max_edits - length_diff, 1)

    def bit_mask(position: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    def masked_nor(left: Column, right: Column) -> Column:
        return F.bitwise_not(left.bitwiseOR(right)).bitwiseAND(band_mask)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return F.struct(vp.alias("up"), vn.alias("down"), distance.alias("distance"))

    def process_char(state: Column, index: Column) -> Column:
        vp = state["up"]
        vn = state["down"]
        distance = state["distance"]

        def find_zero_deltas(match_mask: Column) -> Column:
            return (
                (match_mask.bitwiseAND(vp) + vp)
                .bitwiseXOR(vp)
                .bitwiseOR(match_mask)
                .bitwiseOR(vn)
            )

        def advance(d0: Column) -> Column:
            hp = vn.bitwiseOR(masked_nor(d0, vp))
            hn = d0.bitwiseAND(vp)
            shifted_d0 = F.shiftright(d0, 1)
            return make_state(
                hn.bitwiseOR(masked_nor(shifted_d0, hp)),
                shifted_d0.bitwiseAND(hp),
                distance + 1 - F.getbit(d0, upper_width + length_diff),
            )

        match_bits = (
            F.when(
                F.get(longer, index - upper_width + b) == F.get(shorter, index), 1 << b
            ).otherwise(0)
            for b in range(max_edits + 1)
        )
        next_state = let(
            let(reduce(operator.add, match_bits).cast("long"), find_zero_deltas),
            advance,
        )
        return F.when(
            (distance <= max_edits) & (index < F.size(shorter)), next_state
        ).otherwise(state)

    def extract_distance(final_state: Column) -> Column:
        return F.when(final_state["distance"] <= max_edits, final_state["distance"])

    initial_state = make_state(
        band_mask.bitwiseXOR(bit_mask(upper_width) - 1),
        bit_mask(upper_width) - 1,
        length_diff,
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(shorter)),
        initial_state,
        process_char,
        extract_distance,
    )
