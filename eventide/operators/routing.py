"""Labelled routing: give each row every label whose rule it meets.

``route`` adds an ``array<string>`` of labels in one projection; ``by_label``
explodes it so one partitioned write sends each label's rows to its own
folder in a single pass over the input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rules: Mapping[str, Column], default: str | None = None,
          name: str = "labels") -> DataFrame:
    """Add ``name``: the labels (in rule order) whose predicate is true for the row.

    With ``default``, a row that meets no rule gets that label.
    """
    labels = F.array_compact(F.array(*[F.when(pred, F.lit(label)) for label, pred in rules.items()]))
    if default is not None:
        labels = F.when(F.size(labels) == 0, F.array(F.lit(default))).otherwise(labels)
    return df.withColumn(name, labels)


def by_label(routed: DataFrame, labels: str = "labels", name: str = "label") -> DataFrame:
    """One row per (row, label)."""
    return routed.withColumn(name, F.explode(labels)).drop(labels)


def parity_rules(value: str = "value") -> dict[str, Column]:
    """``even`` when divisible by 2, ``odd`` otherwise (negative odd numbers are odd)."""
    v = F.col(value)
    return {"even": v % 2 == 0, "odd": v % 2 != 0}


def number_rules(value: str = "value") -> dict[str, Column]:
    """Parity plus ``negative`` (below 0) and ``zero``."""
    v = F.col(value)
    rules = parity_rules(value)
    rules.update({"negative": v < 0, "zero": v == 0})
    return rules
