"""Business rule settings for the fraud tables and codes used in the source data."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

# Codes used in the source data.
GROSS_LINE = "Gross"
HOTEL_BEDS_UNIT = "B"
BOOKING_OPERATION = "Booking"
CARD_PAYMENT = "PayWithCreditCard"
LOGIN_SUCCESS = "0"
LOGIN_FAILURE = "1"

# Placeholders for missing values in the derived tables.
MISSING_CATEGORY = "0"
NO_CHECK_RATE = "No Check Rate"


@dataclass(frozen=True)
class Settings:
    """Pipeline configuration that a fraud team reviews when updating labels or rules."""

    # Inclusive date range for which confirmed cases are complete. None means no end date.
    period_start: date = date(2023, 8, 1)
    period_end: date | None = date(2024, 10, 30)
    # Time-based split: jobs fit on rows before this date and apply the result to the rest.
    recent_start: date = date(2024, 8, 1)
    # Earlier sales lines have placeholder dates or predate the labelled bookings.
    sales_start: date = date(2023, 1, 1)

    web_application: str = "web"
    max_lead_time_days: int = 302

    # A client and IP pair is trusted once both its prior bookings and login days exceed these.
    trusted_after_bookings: int = 20
    trusted_after_days: int = 20

    # Agency reference prefixes and destination countries with the most confirmed fraud.
    risky_agency_prefixes: tuple[str, ...] = ("AGY", "BDT", "HOLIDAYS", "ARAS")
    risky_countries: tuple[str, ...] = ("AE", "ID", "MY", "TH")
    destination_company: str = "main"

    # Non-fraud rows kept per fraud row when downsampling.
    downsampling_ratio: int = 4
    # Scores above these thresholds raise an alert, on training and unseen data respectively.
    train_threshold: float = 0.40
    alert_threshold: float = 0.45
    # A threshold is usable if recall > min_recall and precision >= min_precision.
    min_recall: float = 0.8
    min_precision: float = 0.01

    # Sampling seeds for the random forest and the model comparison respectively.
    seed: int = 42
    comparison_seed: int = 1

    def feature_rules(self) -> dict[str, str]:
        """Return the settings that affect the feature table, with values as strings."""
        return {
            name: str(value)
            for name, value in asdict(self).items()
            if name not in _DOWNSTREAM_SETTINGS
        }


# Settings used only downstream of the feature table.
_DOWNSTREAM_SETTINGS = {
    "recent_start",
    "downsampling_ratio",
    "train_threshold",
    "alert_threshold",
    "min_recall",
    "min_precision",
    "seed",
    "comparison_seed",
}

DEFAULT_SETTINGS = Settings()
