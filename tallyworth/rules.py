"""Dates and thresholds that determine which customers are eligible for modelling."""

from dataclasses import asdict, dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Rules:
    """Business rules shared by cleaning, features and reports.

    Attributes:
        cutoff: Last day of the feature window. A repeat buyer must have purchased before this date.
        as_of: Reference date for determining whether a customer is active.
        active_days: An active customer has an invoice line no earlier than this many days before ``as_of``.
        min_positive_days: Minimum number of positive-value order days before the cutoff for a repeat buyer.
        return_below: Orders with a value below this threshold count as returns.
        monetary_limit: Customers who spent more than this up to the cutoff are excluded from training as outliers.
        frequency_cap: Upper cap on the number of repeat orders.
        monetary_cap: Upper cap on the mean repeat order value.
        target_cap: Upper cap on the training label.
    """

    cutoff: date = date(2011, 8, 8)
    as_of: date = date(2011, 12, 12)
    active_days: int = 90
    min_positive_days: int = 2
    return_below: float = 1.0
    monetary_limit: float = 15_000.0
    frequency_cap: int = 600
    monetary_cap: float = 100_000.0
    target_cap: float = 100_000.0

    def __post_init__(self) -> None:
        if self.cutoff > self.as_of:
            raise ValueError(
                f"the cutoff {self.cutoff} lies after the as-of day {self.as_of}"
            )
        if self.active_days < 0:
            raise ValueError("active_days must not be negative")

    @property
    def active_since(self) -> date:
        """The start of the activity window. Customers who last ordered on or after this date are active."""
        return self.as_of - timedelta(days=self.active_days)

    @property
    def horizon_days(self) -> int:
        """The length of the holdout period, which starts after the cutoff and ends on the as-of date."""
        return (self.as_of - self.cutoff).days

    def as_json(self) -> dict:
        """Return the rules as a JSON-serialisable dict, to store as metadata with the outputs built from them."""
        return {
            **asdict(self),
            "cutoff": self.cutoff.isoformat(),
            "as_of": self.as_of.isoformat(),
        }


DEFAULT_RULES = Rules()
