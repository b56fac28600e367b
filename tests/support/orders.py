"""Reference implementation of the default reorder policy in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from shelfcast.operators.replenishment import SEGMENT_MULTIPLIERS


def compute_reference_orders(pdf: pd.DataFrame, tolerance: float = 0.0) -> pd.DataFrame:
    """Apply the default reorder policy. Quantities at most ``tolerance`` above an integer are not rounded up."""
    q10 = pdf["q10"]
    q50 = pdf["q50"]
    q90 = pdf["q90"]
    elasticity = pdf["price_elasticity"]
    lift = (-0.2 * elasticity).where(pdf["upcoming_discount"] & (elasticity < -0.5), 0)
    safety_stock = np.maximum(q90 - q50, q50 / 10) * pdf["abc_xyz"].map(
        SEGMENT_MULTIPLIERS
    )
    reorder_point = 5 * q50 * (1 + lift) + safety_stock
    return pdf.assign(
        demand_q10=q10,
        demand_q50=q50,
        demand_q90=q90,
        adjusted_demand=q50 * (1 + lift),
        safety_stock=np.ceil(safety_stock - tolerance),
        reorder_qty=np.ceil(reorder_point - tolerance),
        urgency=np.select(
            [5 * q10 > reorder_point, q50 > 0], ["CRITICAL", "MEDIUM"], "LOW"
        ),
    )
