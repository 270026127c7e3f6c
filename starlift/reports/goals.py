"""KPI targets and the red/amber/green status of a measure against them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Status colors used in the report.
GREEN, AMBER, RED = "#27AE60", "#F39C12", "#E74C3C"

PREMIUM_ROOMS = ("VIP", "XD")
STANDARD_ROOMS = ("2D", "3D")


@dataclass(frozen=True)
class Goal:
    """Percentage thresholds: green if >= `target`, amber if >= `near`, red if lower or null."""

    target: float
    near: float | None = None
    labels: tuple[str, str] = ("Goal met", "Below goal")
    colors: tuple[str, str, str] = (GREEN, AMBER, RED)

    def met(self, value: Column) -> Column:
        """Return whether `value` meets the target. A null value yields false."""
        return coalesce(value >= self.target, lit(False))

    def color(self, value: Column) -> Column:
        """Return the status color as a hex code."""
        amber_min = self.target if self.near is None else self.near
        green, amber, red = self.colors
        return (
            when(value >= self.target, green)
            .when(value >= amber_min, amber)
            .otherwise(red)
        )

    def label(self, value: Column) -> Column:
        """Return the status label."""
        return when(self.met(value), self.labels[0]).otherwise(self.labels[1])

    def verdict(self, measure: str, flag_col: str = "goal_met") -> dict[str, Column]:
        """Return a measure's goal-met flag (named `flag_col`), `color` and `status` columns."""
        value = col(measure)
        return {
            flag_col: self.met(value),
            "color": self.color(value),
            "status": self.label(value),
        }


OCCUPANCY = Goal(70, near=55)
REVENUE_GROWTH = Goal(15, near=0)
FILM_DEMAND = Goal(70, labels=("High demand", "Low demand"))
PEAK_DAY = Goal(75, near=55, labels=("Peak", "Off-peak"))
PREMIUM_SHARE = Goal(40)
CITY_GROWTH = Goal(10, near=0, labels=("Growing", "Below goal"))
