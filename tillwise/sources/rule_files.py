"""Load and save per-directory rules so all jobs and reports derive dates and clean line items consistently."""

from pyspark.sql import SparkSession

from tillwise.config import DEFAULT_RULES, Rules
from tillwise.sources import files

# File names for optional user-supplied rules (raw directory) and the rules saved by a load (processed directory).
_GIVEN, _APPLIED = "rules.json", "_rules.json"


class ConflictingRulesError(Exception):
    """Raised when a job's rules differ from those used to build the existing sales fact table."""


def load_rules(spark: SparkSession, folder: str) -> Rules:
    """Load user-supplied rules from `folder`, falling back to its sales fact table's rules, then the defaults."""
    return (
        _read(spark, folder, _GIVEN) or _read(spark, folder, _APPLIED) or DEFAULT_RULES
    )


def resolve_stored_rules(
    spark: SparkSession, folder: str, output: str, rules: Rules | None
) -> Rules:
    """Return the rules of the sales fact table in `output`. Raise if `rules` (default: those in `folder`) conflict."""
    requested = rules or _read(spark, folder, _GIVEN)
    applied = _read(spark, output, _APPLIED)
    if requested and applied and Rules.from_json(requested.to_json()) != applied:
        raise ConflictingRulesError(
            f"The sales fact in {output} was made with {applied.to_json()}, not with {requested.to_json()}. "
            "Leave the rules out, or load the fact again under the new ones."
        )
    return applied or requested or load_rules(spark, folder)


def save_rules(spark: SparkSession, folder: str, rules: Rules) -> None:
    """Save the rules used to build the sales fact table in `folder`."""
    files.write_metadata_file(spark, f"{folder}/{_APPLIED}", rules.to_json())


def _read(spark: SparkSession, folder: str, file_name: str) -> Rules | None:
    rules_json = files.read_metadata_file(spark, f"{folder}/{file_name}")
    return Rules.from_json(rules_json) if rules_json else None
