"""Ordered validation rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null if none is.

    A condition that evaluates to null does not count as a failure.
    """
    (name, condition), *remaining_checks = checks.items()
    failed_rule = F.when(condition, name)
    for name, condition in remaining_checks:
        failed_rule = failed_rule.when(condition, name)
    return failed_rule


def get_rule_message(rule: Column, messages: Mapping[str, Column | str]) -> Column:
    """Return the message for ``rule``, or null if there is none."""
    return F.coalesce(
        *(F.when(rule == name, message) for name, message in messages.items())
    )
