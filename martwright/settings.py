"""Dates and business rules that are configurable per publisher or per run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class Settings:
    """Run parameters. Results do not depend on the system clock, so runs are reproducible."""

    run_day: date = date(2026, 11, 1)

    # Video metrics have a two-day reporting lag and are revised for a few days after that.
    history_start: date = date(2013, 1, 1)
    lookback_days: int = 5
    reporting_lag_days: int = 2

    # Ingestion scope: the start date for card charges, the forms, and the podcast shows with their tags.
    charges_start: date = date(2022, 1, 1)
    forms: tuple[str, ...] = ("standard", "manual_opt")
    podcasts: Mapping[str, str] = field(
        default_factory=lambda: {"show_main": "main", "show_second": "second"}
    )

    # Substrings that identify staff email addresses and the paid report's product name.
    staff_markers: tuple[str, ...] = ("staffqa", "ourstudio")
    report_product: str = "Trait Atlas Assessment"

    # Shop payment methods that create a card charge, and those settled through other providers.
    card_payment_method: str = "stripe"
    other_payment_methods: tuple[str, ...] = ("ppcp-gateway", "woocommerce_payments")

    # Videos in the parent playlist are classified as exercises; every other playlist is a category.
    exercise_playlist: str = "Guided Exercises"
    non_exercise_videos: tuple[str, ...] = ("Explainer01",)
    core_categories: tuple[str, ...] = (
        "Basics",
        "Breathing",
        "Evening",
        "Focus",
        "Journaling",
        "Walking",
    )

    @property
    def lookback_start(self) -> date:
        """The first day of the lookback window for which the daily load reloads video metrics."""
        return self.run_day - timedelta(days=self.lookback_days)

    @property
    def last_reported_day(self) -> date:
        """The latest day for which the video platform has metrics as of the run day."""
        return self.run_day - timedelta(days=self.reporting_lag_days)

    def updated(self, overrides: Mapping[str, object]) -> Settings:
        """Return a copy with JSON overrides applied, converting ISO strings to dates and lists to tuples."""
        converters = {date: date.fromisoformat, tuple: tuple}
        converted = {}
        for name, value in overrides.items():
            if name not in self.__dataclass_fields__:
                raise ValueError(f"unknown setting {name!r}")
            convert = converters.get(type(getattr(self, name)))
            converted[name] = convert(value) if convert else value
        return replace(self, **converted)


DEFAULTS = Settings()
