"""Labelled ranges used to segment visits, patients and providers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Bands:
    """Label values by the first matching threshold. Null and unmatched values get ``otherwise``."""

    comparison: str
    cuts: Mapping[float, str]
    otherwise: str

    def label(self, value: str) -> str:
        branches = " ".join(
            f"WHEN {value} {self.comparison} {threshold} THEN '{label}'"
            for threshold, label in self.cuts.items()
        )
        return f"CASE {branches} ELSE '{self.otherwise}' END"


# Reporting thresholds and labels. Dashboards filter on these exact strings.
COST_BANDS = Bands(
    "<",
    {250: "A. Under 250", 500: "B. 250-499", 750: "C. 500-749", 1000: "D. 750-999"},
    "E. 1000+",
)
AGE_GROUPS = Bands("<", {30: "18-29", 40: "30-39", 50: "40-49", 60: "50-59"}, "60+")
VALUE_TIERS = Bands(">=", {1500: "High value", 750: "Mid value"}, "Low value")
QUALITY_TIERS = Bands(
    ">=", {4.5: "High satisfaction", 3.0: "Mid satisfaction"}, "Low satisfaction"
)
DEBT_AGING_BANDS = Bands("<=", {30: "0-30", 90: "31-90", 365: "91-365"}, "366+")
