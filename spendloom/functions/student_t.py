"""Student's t distribution for integer degrees of freedom (dof).

With angle = atan(|t| / sqrt(dof)), P(|T| <= |t|) is a finite series in cos(angle)
(Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.3 and 26.7.4).
"""

from __future__ import annotations

import math


def central_probability(angle: str, dof: str) -> str:
    """Build a SQL expression for P(|T| <= |t|)."""
    series = (
        f"aggregate(filter(sequence({dof} - 2, -1, -2), k -> k >= 2), 1D,"
        f" (inner_terms, k) -> 1 + (k - 1) / k * pow(cos({angle}), 2) * inner_terms)"
    )
    odd_case = f"2 / pi() * ({angle} + IF({dof} = 1, 0, sin({angle}) * cos({angle}) * {series}))"
    return f"IF({dof} % 2 = 0, sin({angle}) * {series}, {odd_case})"


def _central_probability(angle: float, dof: int) -> float:
    series = 1.0
    for k in range(dof - 2, 1, -2):
        series = 1 + (k - 1) / k * math.cos(angle) ** 2 * series
    if dof % 2 == 0:
        return math.sin(angle) * series
    return (
        2
        / math.pi
        * (angle + (math.sin(angle) * math.cos(angle) * series if dof > 1 else 0))
    )


def critical_value(confidence: float, dof: int) -> float:
    """Find the two-sided critical value t where P(|T| <= t) = confidence, using bisection on the angle."""
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _central_probability(mid, dof) < confidence else (low, mid)
        )
    return math.sqrt(dof) * math.tan(low)
