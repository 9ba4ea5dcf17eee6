"""Run parameters with their default values."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone
from decimal import Decimal

# Display labels of the two corridor types, as stored in the marts.
FX_FREE = "Sans risque de change"
FX_EXPOSED = "Avec risque de change"

# Transfer statuses accepted by the status check.
ACCEPTED_STATUSES = ("SUCCESS", "FAILED", "PENDING")

# Monetary zones accepted by the zone check.
ACCEPTED_ZONES = ("UEMOA", "ZMAO")


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the jobs.

    peg: francs (XOF) per euro, fixed by treaty; conversion goes through the euro.
    benchmark_fee: fee rate a transfer is compared with to estimate the margin.
    unit: net amount in francs that the FX impact figures are expressed for.
    tracked_quotes: currencies drawn in the base-100 rate index.
    """

    peg: Decimal = Decimal("655.957")
    pegged_currency: str = "XOF"
    base_currency: str = "EUR"
    benchmark_fee: Decimal = Decimal("0.02")
    unit: int = 100000
    tracked_quotes: tuple[str, ...] = ("NGN", "GHS", "XOF")
    feed_quotes: tuple[str, ...] = ("NGN", "GHS", "USD")
    calendar_start: date = date(2024, 1, 1)
    calendar_end: date = date(2027, 12, 31)
    freshness_warn_hours: float = 26.0
    freshness_error_hours: float = 48.0
    seed: int = 42
    namespace: str = "fxflows"


DEFAULT = Settings()

# As-of clock of the bundled sample: the day after its last landed file.
SAMPLE_CLOCK = datetime(2027, 1, 10, 0, 0, 0, tzinfo=timezone.utc)
