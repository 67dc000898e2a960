"""Business rule settings shared by the jobs."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Comfort thresholds, reporting period and ranking sizes.

    Attributes:
        comfort_low: The minimum daily low, in degrees Celsius, for a comfortable day.
        comfort_high: The maximum daily low for a comfortable day.
        period_start: The first of the twelve reporting months shown on the maps, as YYYY-MM.
        year_label: The year used to label the yearly table.
        monthly_top_cities: The number of cities in each monthly ranking.
        yearly_top_cities: The number of cities in the overall ranking.
        monthly_top_provinces: The number of provinces in each monthly ranking.
        strict: Whether a non-numeric temperature or an invalid calendar date fails the batch
            instead of being parsed as null.
    """

    comfort_low: float = 18.0
    comfort_high: float = 25.0
    period_start: str = "2023-12"
    year_label: int = 2024
    monthly_top_cities: int = 5
    yearly_top_cities: int = 10
    monthly_top_provinces: int = 3
    strict: bool = False

    def __post_init__(self) -> None:
        if not self.comfort_low <= self.comfort_high:
            raise ValueError("comfort_low must not be above comfort_high")
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", self.period_start):
            raise ValueError(
                f"period_start must be a month as YYYY-MM, not {self.period_start!r}"
            )
        if (
            min(
                self.monthly_top_cities,
                self.yearly_top_cities,
                self.monthly_top_provinces,
            )
            < 1
        ):
            raise ValueError("a ranking needs at least one place")

    @property
    def period_end(self) -> str:
        """The last of the twelve reporting months, as YYYY-MM."""
        year, month = map(int, self.period_start.split("-"))
        end_year, end_month = divmod(year * 12 + (month - 1) + 11, 12)
        return f"{end_year:04d}-{end_month + 1:02d}"


DEFAULTS = Settings()
