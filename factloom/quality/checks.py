"""The ordered catalogue of data quality checks, and helpers for the `verdict` column that records their outcome."""

import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.errors import ValidationError

logger = logging.getLogger(__name__)


class Check(NamedTuple):
    """A validation rule. A violation fails a strict load if `is_error` is true, and only logs a warning otherwise."""

    name: str
    is_error: bool
    rule: str


CHECKS = (
    Check("entity_uuid_null", True, "an entity must have an id"),
    Check("entity_name_null", True, "an entity must have a name"),
    Check("entity_uuid_repeated", False, "only the first entity with an id is kept"),
    Check("entity_name_repeated", False, "only the first entity with a name is kept"),
    Check("entity_uuid_malformed", True, "an entity's id must be a UUID"),
    Check("attribute_uuid_null", True, "an attribute must have an id"),
    Check("attribute_name_null", True, "an attribute must have a name"),
    Check(
        "attribute_uuid_repeated", False, "only the first attribute with an id is kept"
    ),
    Check(
        "attribute_name_repeated", False, "only the first attribute with a name is kept"
    ),
    Check("attribute_uuid_malformed", True, "an attribute's id must be a UUID"),
    Check(
        "record_key_null", True, "a record must have a time, an entity and an attribute"
    ),
    Check("record_value_missing", False, "records without a value are dropped"),
    Check(
        "record_key_repeated",
        True,
        "a time, entity and attribute may have only one record",
    ),
    Check(
        "record_datetime_malformed",
        True,
        "a time must read YYYY[-MM[-DD[ HH:MM[:SS]]]]",
    ),
    Check("record_uuid_malformed", True, "a record's ids must be UUIDs"),
    Check(
        "record_value_type",
        True,
        "a value must be a float, int, str, bool, bytes or list",
    ),
    Check("orphan_entity", True, "a record's entity must be in the entity table"),
    Check(
        "orphan_attribute", True, "a record's attribute must be in the attribute table"
    ),
    Check("unused_entity", True, "an entity must have a record"),
    Check("unused_attribute", False, "attributes without a record are kept"),
)
ERRORS = tuple(check.name for check in CHECKS if check.is_error)


def flag_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Set `verdict` on each unflagged row to the name of the first of `conditions` that it matches."""
    existing = ["verdict"] if "verdict" in df.columns else []
    return df.withColumn(
        "verdict",
        F.coalesce(
            *existing, *(F.when(cond, name) for name, cond in conditions.items())
        ),
    )


def passing(judged: DataFrame) -> DataFrame:
    """Return the rows that passed all checks, without the validation metadata columns."""
    return judged.filter(F.isnull("verdict")).drop(
        "verdict", "as_delivered", "kept_pos"
    )


def get_failed_rows(judged: DataFrame) -> DataFrame:
    """Return the rows that failed a check, with the check name in `verdict`."""
    return judged.filter(F.isnotnull("verdict"))


def enforce_checks(judged: DataFrame, tolerate: Collection[str] = ()) -> dict[str, int]:
    """Raise `ValidationError` for the first failed error-level check that is not in `tolerate`.

    All other violations are logged as warnings and returned as row counts per check.
    """
    counts = dict(get_failed_rows(judged).groupBy("verdict").count().collect())
    failed_checks = [check for check in CHECKS if check.name in counts]
    for check in failed_checks:
        if check.is_error and check.name not in tolerate:
            raise ValidationError(check.name, counts[check.name], check.rule)
        logger.warning("%s: %s (%d rows)", check.name, check.rule, counts[check.name])
    return {check.name: counts[check.name] for check in failed_checks}
