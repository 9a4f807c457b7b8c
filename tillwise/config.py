"""Business constants shared by all jobs."""

import json
from dataclasses import asdict, dataclass
from datetime import date
from decimal import Decimal

# Thresholds on days since last purchase: a household is active up to ACTIVE_DAYS and churned after CHURN_DAYS.
ACTIVE_DAYS = 14
CHURN_DAYS = 30

# Sentinel for days since last purchase when a household has no purchases yet.
NO_PURCHASE_DAYS = 999

# Length of the pre- and post-campaign windows used to compare sales.
ATTRIBUTION_DAYS = 30

# Length of the trailing twelve-month window, including its end date.
TRAILING_DAYS = 365


@dataclass(frozen=True)
class Rules:
    """Business rules for deriving transaction dates and identifying merchandise sales.

    Attributes:
        anchor: the date of day number 1.
        cutoff: the last day of the last complete month; later days would skew monthly trends.
        fuel_keywords: keywords that identify a commodity as fuel, which is sold by volume.
        min_unit_price: the minimum valid unit price; cheaper items are reward points or tokens recorded as goods.
        quantity_cap: the maximum valid quantity; larger values are treated as data entry errors.
    """

    anchor: date = date(2024, 1, 1)
    cutoff: date = date(2025, 11, 30)
    fuel_keywords: tuple[str, ...] = ("FUEL", "GASOLINE")
    min_unit_price: Decimal = Decimal("0.05")
    quantity_cap: int = 150

    @property
    def cutoff_day(self) -> int:
        """The cutoff as a day number, which allows predicate pushdown to the file scan."""
        return (self.cutoff - self.anchor).days + 1

    @classmethod
    def from_json(cls, text: str) -> "Rules":
        """Parse rules from a JSON object with ISO dates. Omitted fields keep their defaults."""
        parsers = {
            "anchor": date.fromisoformat,
            "cutoff": date.fromisoformat,
            "fuel_keywords": lambda keywords: (
                (keywords,) if isinstance(keywords, str) else tuple(keywords)
            ),
            "min_unit_price": Decimal,
            "quantity_cap": int,
        }
        overrides = json.loads(text, parse_float=Decimal)
        if unknown_keys := overrides.keys() - parsers.keys():
            raise ValueError(f"Not rules: {', '.join(sorted(unknown_keys))}")
        return cls(**{name: parsers[name](value) for name, value in overrides.items()})

    def to_json(self) -> str:
        """Serialize the rules to the JSON format accepted by `from_json`."""
        return json.dumps(asdict(self), default=str)


DEFAULT_RULES = Rules()
