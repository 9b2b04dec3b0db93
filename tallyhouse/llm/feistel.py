"""A keyed permutation of mixed-radix digit sequences, implemented as a Spark expression.

Uses an alternating Feistel network (Black and Rogaway, 2002). Each round updates the digits at
either the even or the odd positions by adding a keyed hash of the others, modulo each radix. Rounds
are invertible, so distinct inputs never collide, and every digit stays within its radix.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

PASSES = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark may otherwise redo it in lambdas."""
    return get(transform(array(value), body), 0)


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply the permutation selected by the string ``key`` to an array of digits."""

    def apply_rounds(bases: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            fixed_digits = F.filter(
                state, lambda _, position: position % 2 != round_number % 2
            )
            hash_input = concat(array(round_number), bases, fixed_digits).cast(
                "array<string>"
            )
            return let(
                sha2(concat_ws(",", key, hash_input), 256),
                lambda round_hash: transform(
                    state, _make_feistel_round(round_number, bases, round_hash)
                ),
            )

        return aggregate(
            sequence(lit(1), lit(PASSES)), digits.cast("array<int>"), apply_round
        )

    return let(radices.cast("array<int>"), apply_rounds)


def _make_feistel_round(
    round_number: Column, bases: Column, round_hash: Column
) -> Callable[..., Column]:
    def shift_digit(digit: Column, position: Column) -> Column:
        keystream = sha2(concat(round_hash, position.cast("string")), 256)
        offset = conv(substring(keystream, 1, 15), 16, 10).cast("long")
        shifted = ((digit + offset) % get(bases, position)).cast("int")
        return when(position % 2 == round_number % 2, shifted).otherwise(digit)

    return shift_digit
