"""Turn large raw text corpora into fine-tuning datasets with Apache Spark."""

from threshline.config import (
    ARRIVING,
    EVAL_TEMPLATE,
    LANDED,
    ORDERED,
    REPRODUCIBLE,
    TRAIN_TEMPLATE,
    UNORDERED,
    PrepareConfig,
    Template,
)

__all__ = [
    "ARRIVING",
    "EVAL_TEMPLATE",
    "LANDED",
    "ORDERED",
    "REPRODUCIBLE",
    "TRAIN_TEMPLATE",
    "UNORDERED",
    "PrepareConfig",
    "Template",
]
