"""Counters for a preparation run and their two output formats."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import pairwise

from threshline.operators.funnel import METRICS, SPLIT_METRICS, STAGE_METRICS


@dataclass(frozen=True)
class RunCounters:
    """Row counts after each stage and per split, and token statistics before the length filter."""

    total_raw: int = 0
    after_null_removal: int = 0
    after_deduplication: int = 0
    after_token_filter: int = 0
    train_samples: int = 0
    val_samples: int = 0
    test_samples: int = 0
    sum_tokens: int = 0
    min_tokens: int | None = None
    max_tokens: int | None = None

    def __add__(self, other: RunCounters) -> RunCounters:
        """Merge the counters of two runs over disjoint keys."""
        reducers = {"min_tokens": min, "max_tokens": max}
        merged = {}
        for name, self_value in asdict(self).items():
            values = [
                value
                for value in (self_value, getattr(other, name))
                if value is not None
            ]
            merged[name] = reducers.get(name, sum)(values) if values else None
        return RunCounters(**merged)

    def metrics(self) -> list[dict[str, str | int]]:
        """Return the seven row counts as records with ``metric`` and ``value`` fields."""
        return [
            {"metric": METRICS[name], "value": getattr(self, name)} for name in METRICS
        ]

    def summary(self) -> list[dict[str, int | None]]:
        """Return one record with the seven row counts and the floored mean, min and max length."""
        mean = (
            self.sum_tokens // self.after_deduplication
            if self.after_deduplication
            else None
        )
        values = asdict(self) | {"mean_tokens": mean}
        fields = [*METRICS, "mean_tokens", "min_tokens", "max_tokens"]
        return [{name: values[name] for name in fields}]

    def describe(self) -> str:
        """Format the counters as a multiline log message."""
        lines = [f"total_raw: {self.total_raw:,}"]
        for previous, stage in pairwise(STAGE_METRICS):
            n_rows = getattr(self, stage)
            lines.append(
                f"{stage}: {n_rows:,} ({getattr(self, previous) - n_rows:,} removed)"
            )
        if self.after_deduplication:
            lines.append(
                f"tokens before the length filter: min {self.min_tokens:,}, "
                f"max {self.max_tokens:,}, mean {self.sum_tokens / self.after_deduplication:,.2f}"
            )
        lines += [
            f"{name}: {size:,}"
            for name in SPLIT_METRICS
            if (size := getattr(self, name))
        ]
        return "\n".join(lines)
