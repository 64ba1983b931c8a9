"""Helpers for binning numbers and mapping codes to business labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnLike, column


def classify(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) rules, evaluated in order."""
    first, *rest = rules
    case_expr = F.when(*first)
    for condition, result in rest:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def map_values(
    value: ColumnLike, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map codes by exact match; null and unmapped codes get the default."""
    value = column(value)
    return classify(
        ((value == code, result) for code, result in mapping.items()), default
    )


@dataclass(frozen=True)
class Bands:
    """Contiguous labelled bins. `edges` has one more entry than `labels`; None makes an end unbounded.

    `closed` specifies which side of each interval is inclusive. With `include_lowest`, the first
    right-closed interval also includes its lower edge. Nulls and out-of-range values map to null.
    """

    edges: Sequence[Any]
    labels: Sequence[Any]
    closed: Literal["left", "right"] = "right"
    include_lowest: bool = False

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                f"{len(self.labels)} bands need {len(self.labels) + 1} edges, got {len(self.edges)}"
            )

    def label(self, value: ColumnLike) -> Column:
        """Return the label of the value's band."""
        return self._choose(column(value), self.labels)

    def number(self, value: ColumnLike) -> Column:
        """Return the 1-based index of the value's band, for sorting labels in business order."""
        return self._choose(column(value), range(1, len(self.labels) + 1))

    def _choose(self, value: Column, results: Iterable[Any]) -> Column:
        lowest_edge, *upper_edges = self.edges
        rules = []
        if lowest_edge is not None:
            is_lowest_inclusive = self.closed == "left" or self.include_lowest
            rules.append(
                (
                    (
                        value < lowest_edge
                        if is_lowest_inclusive
                        else value <= lowest_edge
                    ),
                    None,
                )
            )
        for upper, result in zip(upper_edges, results):
            if upper is None:
                rules.append((value.isNotNull(), result))
            else:
                rules.append(
                    (
                        value <= upper if self.closed == "right" else value < upper,
                        result,
                    )
                )
        return classify(rules)
