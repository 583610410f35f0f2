"""Column expressions shared by every report: money measures, names, labels and exact rounding."""

from spokewise.functions.measures import (
    disc,
    full_name,
    gross,
    money_sum,
    net,
    avg_discount_pct,
    pct_of,
    rounded_money,
    rounded_ratio,
    shipment_status,
    status_label,
    stock_band,
)

__all__ = [
    "disc",
    "full_name",
    "gross",
    "money_sum",
    "net",
    "avg_discount_pct",
    "pct_of",
    "rounded_money",
    "rounded_ratio",
    "shipment_status",
    "status_label",
    "stock_band",
]
