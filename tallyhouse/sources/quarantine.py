"""Quarantine handling for malformed input lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.sources.versions import publish_version

# When present, these columns are stored with a rejected line to trace it back to its source.
ORIGIN_COLUMNS = ("src_pos", "file", "line")


class MalformedInputError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


class QuarantinePolicy(NamedTuple):
    """An optional quarantine path for malformed lines, and whether they fail the run."""

    quarantine: str | None = None
    strict: bool = False

    @classmethod
    def beside(
        cls, output: str, quarantine: str | None, strict: bool
    ) -> QuarantinePolicy:
        """Create a policy whose quarantine path defaults to ``<output>_quarantine``."""
        return cls(quarantine or f"{output.rstrip('/')}_quarantine", strict)


STRICT_POLICY = QuarantinePolicy(strict=True)


def get_origin_columns(df: DataFrame) -> list[str]:
    return [name for name in ORIGIN_COLUMNS if name in df.columns]


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records without their raw source text."""
    return parsed.where(~col("malformed")).drop("malformed", "file", "line")


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the origin columns of the lines that failed to parse."""
    return parsed.where("malformed").select(get_origin_columns(parsed))


def malformed_origin_columns(parsed: DataFrame) -> list[Column]:
    """Return the ``malformed`` flag and the origin columns, set to null for well-formed rows.

    A job can propagate these columns to its small result and extract the malformed lines from
    there, which avoids parsing the input a second time for the quarantine.
    """
    is_malformed = col("malformed")
    return [
        is_malformed,
        *(
            when(is_malformed, col(name)).alias(name)
            for name in get_origin_columns(parsed)
        ),
    ]


def apply_quarantine_policy(
    parsed: DataFrame, name: str, policy: QuarantinePolicy
) -> DataFrame:
    """Apply ``policy`` to the malformed lines of input ``name`` and return the valid records.

    Lines are written to ``<quarantine>/<name>`` before a strict run fails, so a single run reports
    every line that needs fixing.
    """
    rejected_df = malformed(parsed)
    if policy.quarantine is not None:
        rejected_df = publish_version(
            rejected_df.hint("rebalance"), f"{policy.quarantine}/{name}"
        )
    if policy.strict:
        first_rejected = rejected_df.orderBy("src_pos").first()
        if first_rejected is not None:
            raise MalformedInputError(
                f"Malformed line in {name}: {first_rejected.asDict()}"
            )
    return filter_well_formed(parsed)
