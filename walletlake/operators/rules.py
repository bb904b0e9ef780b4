"""Declarative validation rules: a mapping from each rejection reason to its failure condition.

A condition that evaluates to null does not reject the row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, lit, when

Rules = Mapping[str, Column]


def passes_rules(rules: Rules) -> Column:
    """Check that a row fails none of the rules."""
    return ~coalesce(reduce(or_, rules.values()), lit(False))


def failure_reasons(rules: Rules) -> Column:
    """Return an array with the names of all failed rules, in rule order."""
    # Unlike array_compact, array_remove supports Spark codegen.
    reasons = [
        when(condition, reason).otherwise("") for reason, condition in rules.items()
    ]
    return array_remove(array(*reasons), "")
