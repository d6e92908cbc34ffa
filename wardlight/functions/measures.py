"""Visit metrics in three layers: derived columns, additive aggregates and reported measures."""

from __future__ import annotations

import re
from collections.abc import Mapping

from wardlight.functions.arithmetic import (
    fraction,
    rate,
    rounded_quotient,
    truncated_quotient,
    integer_quotient,
)
from wardlight.functions.bands import COST_BANDS
from wardlight.functions.dates import month_start

# Per-visit derived columns. If either cost is null, the total is null: the visit is counted but
# excluded from billing. Cast to BIGINT because the sum can overflow a 32-bit integer.
_COST = "CAST(treatment_cost AS BIGINT) + medication_cost"
DERIVED_COLUMNS = {
    "visit_cost": _COST,
    "cost_band": COST_BANDS.label(_COST),
    "stay_days": "datediff(discharge_date, admitted_date)",
    "visit_month": month_start("date_of_visit"),
    "visit_year": "year(date_of_visit)",
}

IS_DATED = "date_of_visit IS NOT NULL"
IS_COSTED = "treatment_cost IS NOT NULL AND medication_cost IS NOT NULL"
IS_ADMITTED = "admitted_date IS NOT NULL"
IS_STAY = "discharge_date >= admitted_date"
IS_EMERGENCY = "emergency_visit = 'Yes'"
IS_PENDING = "payment_status = 'Pending'"
HAS_PATIENT = "patient_id IS NOT NULL"
HAS_PROVIDER = "provider_id IS NOT NULL"
HAS_VALID_SCORE = "satisfaction_score BETWEEN 1 AND 10"

# These aggregates are additive, so partial results can be summed. This allows pre-aggregating
# before joins and merging streaming micro-batches.
BASE_AGGREGATES = {
    "total_visits": "count(*)",
    "total_billed": "sum(visit_cost)",
    "costed_visits": "count(visit_cost)",
    "score_sum": "sum(satisfaction_score)",
    "scored_visits": "count(satisfaction_score)",
}
AGGREGATES = {
    **BASE_AGGREGATES,
    "dated_visits": "count(date_of_visit)",
    "coverage_sum": "sum(insurance_coverage)",
    "covered_visits": "count(insurance_coverage)",
    "stay_days_sum": "sum(stay_days)",
    "timed_stays": "count(stay_days)",
    "emergency_visits": f"count_if({IS_EMERGENCY})",
    "pending_payments": f"count_if({IS_PENDING})",
    "inpatient_visits": "count_if(service_type = 'Inpatient')",
}

# Measures are ratios of additive aggregates, computed at the final grain.
MEASURES = {
    "avg_cost": fraction("total_billed", "costed_visits"),
    "avg_visit_cost": integer_quotient("total_billed", "costed_visits"),
    "avg_billed_per_visit": integer_quotient("total_billed", "total_visits"),
    "avg_satisfaction": fraction("score_sum", "scored_visits"),
    "rounded_satisfaction": rounded_quotient("score_sum", "scored_visits", 2),
    "avg_coverage": (
        f"CAST({truncated_quotient('coverage_sum', 'covered_visits', 6)} AS DECIMAL(38, 6))"
    ),
    "avg_length_of_stay_days": integer_quotient("stay_days_sum", "timed_stays"),
    "emergency_pct": rate("emergency_visits", "total_visits"),
    "pending_payment_pct": rate("pending_payments", "total_visits"),
}


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list that aliases each expression to its key."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def measure_expressions(*names: str) -> list[str]:
    """Build a select list that computes measures from aggregates. Other columns pass through."""
    return alias_expressions({name: MEASURES.get(name, name) for name in names})


def required_aggregates(*names: str) -> dict[str, str]:
    """Return the base aggregates plus any required by the named measures or aggregates."""
    referenced = set(re.findall(r"\w+", " ".join(measure_expressions(*names))))
    return {
        name: AGGREGATES[name]
        for name in AGGREGATES
        if name in BASE_AGGREGATES or name in referenced
    }
