"""Pseudorandom sampling based only on a seed and a key, deterministic across runs and retries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import accumulate

from lastro.functions.hashing import tagged_hash
from lastro.functions.sql import literal


class KeyedRandom:
    """Generates one independent draw per ``salt`` for the row identified by ``key``."""

    def __init__(self, seed: int, key: str):
        self._seed = seed
        self._key = key

    def below(self, salt: str, upper_bound: int | str) -> str:
        """Draw an integer in the range ``[0, upper_bound)``."""
        hash_expr = tagged_hash(f"{self._seed}/{salt}", self._key)
        return f"(bigint(conv(left({hash_expr}, 15), 16, 10)) % {upper_bound})"

    def weighted(self, salt: str, weights: Mapping[str, int]) -> str:
        """Sample a value with probability proportional to its weight."""
        draw = self.below(salt, sum(weights.values()))
        cumulative_weights = zip(weights, accumulate(weights.values()))
        cases = (
            f"WHEN {draw} < {bound} THEN {literal(value)}"
            for value, bound in cumulative_weights
        )
        return f"CASE {' '.join(cases)} END"

    def any_of(self, salt: str, choices: Iterable[str]) -> str:
        """Sample a value uniformly from ``choices``."""
        return self.weighted(salt, dict.fromkeys(choices, 1))
