"""Expressions for assigning, ranking and aggregating Red/Amber/Green (RAG) grades."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, get, lit, when

from amberline.functions.text import ascii_lower

GREEN, AMBER, RED = GRADES = ("Green", "Amber", "Red")


def grade(value: Column, amber: Column | int, red: Column | int) -> Column:
    """Grade a value against inclusive thresholds. Higher is worse; null input returns null."""
    return (
        when(value >= red, RED)
        .when(value >= amber, AMBER)
        .when(value.isNotNull(), GREEN)
    )


class Thresholds(NamedTuple):
    """Amber and Red thresholds for a built-in check."""

    amber: int
    red: int

    def verdict(self, result: Column) -> dict[str, Column]:
        """Return the `rule_result` and `result_rag` columns as a mapping for `withColumns`."""
        return {
            "rule_result": result,
            "result_rag": grade(result, self.amber, self.red),
        }


def severity(rag: Column) -> Column:
    """Map Green to 0, Amber to 1, Red to 2 and anything else to null, so `max` gives the worst."""
    return when(rag == GREEN, 0).when(rag == AMBER, 1).when(rag == RED, 2)


def lenient_severity(rag: Column | str) -> Column:
    """Return the severity of a hand-edited grade, ignoring case and defaulting to Green."""
    lowercased = ascii_lower(rag)
    return (
        when(lowercased == RED.lower(), 2)
        .when(lowercased == AMBER.lower(), 1)
        .otherwise(0)
    )


def severity_to_grade(level: Column) -> Column:
    """Convert a severity level back to its grade (the inverse of `severity`)."""
    return get(lit(list(GRADES)), level)


def count_grades(rag: str, name_template: str) -> list[Column]:
    """Return aggregates counting the values of `rag` that are exactly Green, Amber and Red.

    `name_template` sets the aliases: "{}_rules" gives green_rules, amber_rules and red_rules.
    """
    return [
        count_if(col(rag) == label).alias(name_template.format(label.lower()))
        for label in GRADES
    ]


def worst_grade(name_template: str, *, needs_green: bool = False) -> Column:
    """Return the worst grade from the `count_grades` columns named by `name_template`.

    Defaults to Green when there is no Red or Amber. With `needs_green`, that default requires at
    least one Green, and the result is null otherwise.
    """
    worst = when(col(name_template.format("red")) > 0, RED).when(
        col(name_template.format("amber")) > 0, AMBER
    )
    if needs_green:
        return worst.when(col(name_template.format("green")) > 0, GREEN)
    return worst.otherwise(GREEN)
