"""Exact half-away-from-zero rounding of integer ratios in DuckDB SQL, for the test oracles."""

from __future__ import annotations


def rdiv(n: str, d: str, k: int) -> str:
    """SQL for ``round(n / d, k)`` half away from zero, as DECIMAL(38,k); NULL when d = 0."""
    scale = 10**k
    body = (
        f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d}))))"
    )
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST({body} AS DECIMAL(38,0)) "
        f"* CAST({1 / scale:.{k}f} AS DECIMAL({k + 1},{k})) END)"
    )
