"""Column functions: type normalisation, id cleaning, epoch and amount parsing, user functions."""

from factloom.functions.normalize import normalize_types
from factloom.functions.scalar import (
    clean_id, clean_lower, epoch_to_timestamp, parse_amount, whole_minutes, seconds_between,
    as_expr, order_terms,
)

__all__ = ["normalize_types", "clean_id", "clean_lower", "epoch_to_timestamp", "parse_amount",
           "whole_minutes", "seconds_between", "as_expr", "order_terms"]
