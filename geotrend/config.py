"""Job parameters.

One frozen dataclass holds every knob of the trending job. Defaults are the
values of the original job: a one-hour list window sliding every five minutes,
a two-hour baseline window sliding every hour, alpha 0.1, a 5-second dedup
TTL, lists of 20 keywords, geohash precision 5 and a 20-second watermark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

RANK_BY_KEYWORD = "keyword"
RANK_BY_SCORE = "score"


@dataclass(frozen=True)
class TrendParams:
    short_size_s: int = 3600
    short_slide_s: int = 300
    long_size_s: int = 7200
    long_slide_s: int = 3600
    alpha: float = 0.1
    dedup_ttl_s: int = 5
    list_length: int = 20
    precision: int = 5
    watermark_s: int = 20
    key_prefix: str = "ts-v2:"
    time_zone: str = "UTC"
    rank_by: str = RANK_BY_KEYWORD

    def __post_init__(self) -> None:
        for name in ("short_size_s", "short_slide_s", "long_size_s", "long_slide_s"):
            if int(getattr(self, name)) <= 0:
                raise ValueError(f"{name} must be positive")
        if self.short_slide_s > self.short_size_s:
            raise ValueError("the list window's slide is longer than the window")
        if self.long_slide_s > self.long_size_s:
            raise ValueError("the baseline window's slide is longer than the window")
        if not 0.0 < self.alpha <= 1.0:
            raise ValueError("alpha must lie in (0, 1]")
        if self.dedup_ttl_s < 0 or self.watermark_s < 0:
            raise ValueError("TTL and watermark delay must not be negative")
        if self.list_length <= 0:
            raise ValueError("list_length must be positive")
        if not 1 <= self.precision <= 12:
            raise ValueError("geohash precision must lie in 1..12")
        if self.rank_by not in (RANK_BY_KEYWORD, RANK_BY_SCORE):
            raise ValueError("rank_by must be 'keyword' or 'score'")

    @property
    def bucket_s(self) -> int:
        """Grain of the shared pre-aggregation: every window bound is a multiple of it."""
        return math.gcd(
            math.gcd(self.short_size_s, self.short_slide_s),
            math.gcd(self.long_size_s, self.long_slide_s),
        )

    def with_(self, **changes) -> "TrendParams":
        return replace(self, **changes)
