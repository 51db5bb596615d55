"""Type casts and field-level validation rules for delivered string values.

Spark's casts tolerate whitespace, alternative formats and exponents. Deliveries must use one exact
format, so each value is matched against a regex before it is cast.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.sources.schemas import DATE, TEXT, TIME, Field, TableSpec

# Accepted formats. Year 0 is invalid, and unlike $, \z does not allow a trailing newline.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Maps each rule to the rejection reason reported when it is violated, in order of precedence.
REJECTION_REASONS = {
    "not_null": "missing_value",
    "too_long": "too_long",
    "malformed": "malformed",
    "overflow": "overflow",
}


def cast_field(field: Field) -> Column:
    """Cast a delivered value to its declared type. Extra decimal places round half away from zero."""
    return F.col(field.name).try_cast(field.type.simpleString())


def build_column_casts(table: TableSpec) -> dict[str, Column]:
    """Return cast expressions for the non-string columns, for use with ``withColumns``."""
    return {
        field.name: cast_field(field) for field in table.fields if field.type != TEXT
    }


def build_violation_checks(field: Field) -> dict[str, Column]:
    """Map each rule that applies to the field to a condition that is true when it is violated."""
    raw_value = F.col(field.name)
    checks = {"not_null": raw_value.isNull()} if field.required else {}
    if field.type == TEXT:
        checks["too_long"] = F.length(raw_value) > field.max_length
    elif isinstance(field.type, NumericType):
        checks["malformed"] = ~raw_value.rlike(NUMBER_PATTERN)
        checks["overflow"] = (
            raw_value.rlike(NUMBER_PATTERN) & cast_field(field).isNull()
        )
    else:
        pattern = {DATE: DATE_PATTERN, TIME: TIMESTAMP_PATTERN}[field.type]
        checks["malformed"] = (
            raw_value.isNotNull()
            & F.when(raw_value.rlike(pattern), cast_field(field)).isNull()
        )
    return checks


def rejection_reason(table: TableSpec) -> Column:
    """Return the highest-precedence field-level rejection reason, or null if all values are valid."""
    field_checks = [build_violation_checks(field) for field in table.fields]
    reason_exprs = []
    for rule, reason in REJECTION_REASONS.items():
        if conditions := [checks[rule] for checks in field_checks if rule in checks]:
            reason_exprs.append(F.when(reduce(or_, conditions), reason))
    return F.coalesce(*reason_exprs)
