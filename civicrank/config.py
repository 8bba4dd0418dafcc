"""Default parameters of the recommender, in one immutable record.

Jobs take a ``Params`` so that a run can override any value without touching
code; the defaults are the ones the batch recommender has always used.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone


@dataclass(frozen=True)
class Params:
    # Rating scale, inclusive.
    rating_min: float = 1.0
    rating_max: float = 5.0
    # Input gate thresholds.
    # Latest event time that is taken as real; None: the current time.
    as_of: datetime | None = None
    grace_days: int = 1
    min_rows: int = 1000
    max_null_id_fraction: float = 0.01
    max_invalid_rating_fraction: float = 0.02
    max_orphan_fraction: float = 0.05
    # Temporal split.
    test_fraction: float = 0.2
    min_interactions_for_split: int = 3
    # Features.
    alpha: float = 1.0
    half_life_days: float = 90.0
    # Model.
    n_factors: int = 64
    seed: int = 42
    cold_start_min: int = 3
    # Evaluation.
    k: int = 10
    k_sweep: tuple[int, ...] = (5, 10, 20)
    # Slates.
    top_n: int = 20
    coverage_floor: float = 0.05
    # Promotion.
    promotion_metric: str = "ndcg"
    promotion_floor: float = 0.05
    # Scoring requests.
    request_k_default: int = 10
    request_k_max: int = 50
    # Genre flags beyond this position map to the "unknown" category.
    n_genre_positions: int = 19
    extra: dict = field(default_factory=dict)

    @property
    def as_of_epoch(self) -> int:
        return int((self.as_of or datetime.now(timezone.utc)).timestamp())

    @property
    def timestamp_cutoff(self) -> int:
        """Latest valid event time: ``as_of`` plus the grace period."""
        return self.as_of_epoch + self.grace_days * 86400

    @property
    def eval_ks(self) -> list[int]:
        """Distinct cut-offs of the sweep plus the main k, ascending."""
        return sorted(set(self.k_sweep) | {self.k})

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)


DEFAULT = Params()
