"""Business constants and tunable parameters of the customer-value model.

Every threshold a job uses lives here, in one frozen object, so that a caller
can run a variant (for example a wider promotion season) by passing a changed
copy instead of editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from fractions import Fraction

# Stock codes that are charges or adjustments rather than products; matched on
# the upper-cased code, whole value, with no trimming.
ADMIN_CODES = ("POST", "D", "M", "BANK CHARGES", "PADS", "DOT", "AMAZONFEE", "S")

# Invoice-number prefix that marks a credit note (a return); case-sensitive.
RETURN_PREFIX = "C"

# Calendar months treated as the promotion season.
PROMO_MONTHS = (11, 12)

# Default segment rules, used when no rule table is supplied:
# (rule_order, segment, r_min, r_max, f_min, f_max, m_min, m_max).
DEFAULT_SEGMENT_RULES = (
    (1, "Champions", 4, 5, 4, 5, 1, 5),
    (2, "Loyal Customers", 2, 5, 3, 5, 3, 5),
    (3, "Potential Loyalists", 3, 5, 1, 3, 3, 5),
    (4, "New Customers", 4, 5, 1, 2, 1, 5),
    (5, "Promising", 3, 5, 2, 5, 2, 5),
    (6, "At Risk", 1, 2, 3, 5, 3, 5),
    (7, "Can't Lose Them", 1, 2, 4, 5, 4, 5),
    (8, "Need Attention", 1, 2, 2, 5, 2, 5),
    (9, "Lost", 1, 5, 1, 5, 1, 5),
)


@dataclass(frozen=True)
class ModelConfig:
    """Parameters of cleaning, feature engineering and scoring."""

    admin_codes: tuple[str, ...] = ADMIN_CODES
    return_prefix: str = RETURN_PREFIX
    promo_months: tuple[int, ...] = PROMO_MONTHS
    snapshot_offset_days: int = 1
    # Added to denominators of return rate and promotion dependency.
    ratio_epsilon: float = 1e-9
    dependency_places: int = 4
    # Quantile positions, as exact fractions so boundaries never move with
    # float noise.
    satisfaction_quantile: Fraction = Fraction(3, 4)
    satisfaction_min_orders: int = 2
    tier_cuts: tuple[Fraction, Fraction] = (Fraction(33, 100), Fraction(66, 100))
    loyal_max_dependency: float = 0.5
    loyal_max_recency: int = 90
    score_bins: int = 5
    segment_rules: tuple = field(default=DEFAULT_SEGMENT_RULES)

    def with_promo_months(self, months) -> "ModelConfig":
        return replace(self, promo_months=tuple(int(m) for m in months))


DEFAULT_CONFIG = ModelConfig()
