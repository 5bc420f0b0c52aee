"""Defaults and configuration for dataset preparation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, Literal, get_args

Whitespace = Literal["space", "unicode"]
SplitMethod = Literal["key", "random", "exact"]

SPLITS = ("train", "val", "test")
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)
SEED = 42

# Estimated tokens per word, and inclusive bounds on an example's token count.
TOKEN_FACTOR = 1.3
MIN_TOKENS = 10
MAX_TOKENS = 512

# Record limit for a capped run, and text limit for a short training run.
RECORD_CAP = 500_000
FEED_QUOTA = 31_077

# Training texts must exceed the minimum length and are truncated to the maximum.
FEED_MIN_CHARS_EXCLUSIVE = 50
FEED_MAX_CHARS = 600

# Texts per training batch, and batches per optimizer step (gradient accumulation).
BATCH_SIZE = 4
BATCHES_PER_STEP = 4

MIB = 2**20
SHARD_BYTES = 50 * MIB


@dataclass(frozen=True)
class Template:
    """A prompt template with a fixed prefix and suffix around the text."""

    prefix: str
    suffix: str

    @classmethod
    def parse(cls, pattern: str) -> Template:
        """Parse a template string that contains exactly one ``{text}`` placeholder."""
        parts = pattern.split("{text}")
        if len(parts) != 2:
            raise ValueError("a template must hold {text} exactly once")
        return cls(*parts)


# Prompt templates for training and inference. Their wording differs slightly.
TRAIN_TEMPLATE = Template(
    "Below is a tech support question. Write a helpful response.\n\n### Question:\n",
    "\n\n### Answer:\n",
)
EVAL_TEMPLATE = Template(
    "Below is a tech support question. Write a clear and helpful response.\n\n### Question:\n",
    "\n\n### Answer:",
)


def split_boundaries(weights: Sequence[float]) -> tuple[Fraction, Fraction]:
    """Return the cumulative train and val boundaries, as fractions to avoid float rounding."""
    if len(weights) != len(SPLITS) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"expected three non-negative weights, not all zero, got {weights}"
        )
    train, val, test = (Fraction(str(weight)) for weight in weights)
    total = train + val + test
    # Limit the denominator so that row count * numerator fits in 64 bits.
    return (train / total).limit_denominator(10**6), (
        1 - test / total
    ).limit_denominator(10**6)


@dataclass(frozen=True)
class PrepareConfig:
    """Configuration for transforming raw records into examples.

    Attributes:
        keys: Deduplication key columns, compared with exact, null-safe equality.
        keys_are_unique: Assume keys are already unique and skip the deduplication shuffle.
        order_by: Deduplication sort columns (ascending, nulls last). The first non-blank record
            per key is kept. The choice is arbitrary on ties or if no columns are given.
        carry: Additional columns to pass through to the examples.
        whitespace: ``"space"`` matches only U+0020; ``"unicode"`` matches all whitespace.
        token_factor: Estimated tokens per word.
        min_tokens: Minimum estimated token count, inclusive.
        max_tokens: Maximum estimated token count, inclusive. Longer texts are dropped, not
            truncated.
        template: Prompt template used for ``formatted_text``.
        split_method: ``"key"`` uses MD5 buckets that any tool can recompute, ``"random"`` assigns
            each example independently, and ``"exact"`` shuffles and splits at exact sizes.
        split_on: Columns that determine an example's split. Defaults to ``keys`` if empty.
        weights: Relative sizes of train, val and test.
        seed: Seed for split assignment.
    """

    keys: tuple[str, ...] = ("id",)
    keys_are_unique: bool = False
    order_by: tuple[str, ...] = ("seq",)
    carry: tuple[str, ...] = ()
    whitespace: Whitespace = "space"
    token_factor: float = TOKEN_FACTOR
    min_tokens: int = MIN_TOKENS
    max_tokens: int = MAX_TOKENS
    template: Template = TRAIN_TEMPLATE
    split_method: SplitMethod = "key"
    split_on: tuple[str, ...] = ()
    weights: tuple[float, float, float] = SPLIT_WEIGHTS
    seed: int = SEED

    def __post_init__(self) -> None:
        for name in ("keys", "order_by", "carry", "split_on", "weights"):
            value = getattr(self, name)
            object.__setattr__(
                self, name, (value,) if isinstance(value, str) else tuple(value)
            )
        if not self.keys:
            raise ValueError("keys must name at least one column")
        columns = [*self.keys, *self.carry, "text"]
        if len(set(columns)) < len(columns):
            raise ValueError(
                "keys and carry must name different columns, and neither may be text"
            )
        if not set(self.split_on) <= set(columns):
            raise ValueError(f"split_on must be among the example's columns {columns}")
        if self.split_method == "exact" and not set(self.keys) <= set(self.split_key):
            raise ValueError(
                "an exact split cannot keep groups together; split_on needs the keys"
            )
        if self.whitespace not in get_args(Whitespace):
            raise ValueError(f"unknown white space rule {self.whitespace!r}")
        if self.split_method not in get_args(SplitMethod):
            raise ValueError(f"unknown split method {self.split_method!r}")
        if self.token_factor <= 0:
            raise ValueError("token_factor must be positive")
        if self.min_tokens > self.max_tokens:
            raise ValueError("min_tokens must not exceed max_tokens")
        split_boundaries(self.weights)

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> PrepareConfig:
        """Deserialize a config from the JSON form of ``dataclasses.asdict``."""
        return cls(**{**data, "template": Template(**data["template"])})

    @property
    def split_key(self) -> tuple[str, ...]:
        """The columns that determine an example's split."""
        return self.split_on or self.keys

    @property
    def position(self) -> str:
        """The single, unique ordering column, used by jobs that limit or identify records."""
        if len(self.order_by) != 1:
            raise ValueError(
                f"order_by must be one position column here, not {self.order_by}"
            )
        return self.order_by[0]


# Deterministic deduplication and splits. Requires the position column, seq.
REPRODUCIBLE = PrepareConfig()

# For unordered raw files: keep an arbitrary record per id and assign splits randomly.
UNORDERED = PrepareConfig(order_by=(), split_method="random")

# Unicode whitespace, the first record per id and exact split sizes.
ORDERED = PrepareConfig(whitespace="unicode", split_method="exact", carry=("created",))

# Deterministic without a position column: keep the oldest record per id, breaking ties by text.
LANDED = PrepareConfig(order_by=("created", "text"))

# For incremental input: keep the first record to arrive for each id.
ARRIVAL_ORDER = ("arrived_at", "record_no")
ARRIVING = PrepareConfig(order_by=ARRIVAL_ORDER)
