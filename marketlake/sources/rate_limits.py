"""Rate limiting that keeps concurrent tasks within the exchange's request weight budget."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

# The exchange's per-minute weight limit, and the weight of a request for one page of candles.
WEIGHT_BUDGET = 1200
REQUEST_WEIGHT = 10


class Clock(Protocol):
    """The subset of the `time` module that the rate limiter uses."""

    def monotonic(self) -> float:
        """Return the seconds elapsed since a fixed reference point."""

    def sleep(self, seconds: float) -> None:
        """Block for the given number of seconds."""


class TokenBucket:
    """Limits request weight to `weight_per_minute` in any 60 seconds, with bursts up to `capacity`.

    The bucket starts empty, so subsequent or retried tasks gain no extra allowance.
    """

    def __init__(self, weight_per_minute: float, capacity: int, clock: Clock):
        self._per_second = (weight_per_minute - capacity) / 60
        self._capacity, self._clock = capacity, clock
        self._tokens = 0.0
        self._counted_at = clock.monotonic()

    def take(self, weight: int) -> None:
        """Block until `weight` tokens are available, then consume them."""
        self._refill()
        if self._tokens < weight:
            self._clock.sleep((weight - self._tokens) / self._per_second)
            self._refill()
        self._tokens -= weight

    def _refill(self) -> None:
        now = self._clock.monotonic()
        new_tokens = (now - self._counted_at) * self._per_second
        self._tokens, self._counted_at = (
            min(self._capacity, self._tokens + new_tokens),
            now,
        )


@dataclass(frozen=True)
class RateLimit:
    """A per-minute weight `budget`, shared by all markets and split across `connections`.

    Each connection has its own token bucket with an equal share, so no coordination is needed.
    Endpoints missing from `weights` default to `REQUEST_WEIGHT` per request.
    """

    budget: int = WEIGHT_BUDGET
    weights: Mapping[str, int] = field(default_factory=dict)
    max_connections: int = 8
    clock: Clock = time

    def __post_init__(self) -> None:
        if self.connections < 1:
            raise ValueError("the budget must allow one connection two calls a minute")

    @property
    def connections(self) -> int:
        """The number of tasks that may send requests concurrently."""
        return min(self.max_connections, self.budget // (2 * self._heaviest))

    def weight(self, endpoint: str) -> int:
        """Return the weight of one request to an endpoint."""
        return self.weights.get(endpoint, REQUEST_WEIGHT)

    def bucket(self) -> TokenBucket:
        """Create a token bucket for one connection."""
        return TokenBucket(self.budget / self.connections, self._heaviest, self.clock)

    @property
    def _heaviest(self) -> int:
        return max([REQUEST_WEIGHT, *self.weights.values()])
