"""A keyed permutation of digit arrays, implemented with built-in Spark functions.

Uses an alternating Feistel network. Each round adds a pad to every other digit. The pad is derived from the key and
the digits that the round leaves unchanged, so the round is invertible. Each digit has its own radix, which makes the
permutation format-preserving without cycle walking.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from tillstone.llm.expressions import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Applies the permutations determined by `key`, or their inverses."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radixes: Column, domain: str) -> Column:
        """Encrypt or decrypt `digits`, preserving their radixes. Each `domain` selects a separate permutation."""
        domain_key = lit(hashlib.sha256(f"{domain}\0{self.key}".encode()).hexdigest())
        rounds, sign = (range(ROUNDS)[::-1], -1) if self.inverse else (range(ROUNDS), 1)

        def run_rounds(radixes: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                def is_active(position: Column) -> Column:
                    return (position + round_idx) % 2 == 0

                def shift_digits(seed: Column) -> Column:
                    def shift_digit(digit: Column, position: Column) -> Column:
                        pad = conv(
                            substring(sha2(concat_ws(" ", seed, position), 256), 1, 12),
                            16,
                            10,
                        )
                        shifted = pmod(
                            digit + sign * pad.cast("long"), radixes[position]
                        )
                        return (
                            when(is_active(position), shifted)
                            .otherwise(digit)
                            .cast("int")
                        )

                    return transform(state, shift_digit)

                unchanged_digits = F.filter(
                    state, lambda _, position: ~is_active(position)
                )
                hash_inputs = concat(radixes, unchanged_digits).cast("array<string>")
                return let(
                    sha2(concat_ws(" ", domain_key, round_idx, hash_inputs), 256),
                    shift_digits,
                )

            return aggregate(lit(list(rounds)), digits.cast("array<int>"), apply_round)

        return let(radixes, run_rounds)
