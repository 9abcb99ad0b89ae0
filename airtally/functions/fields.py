"""Column expressions for stages, result codes, fees and empty values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.schema import OTHER_STAGE, SUCCESS_CODE, Stage

MONEY_TYPE = "decimal(18,2)"
_FEE_PATTERN = r"^ *[+-]?\d{1,16}(?:\.\d\d?)? *\z"


def _stage_predicate_sql(stage: Stage) -> str:
    # The byte length check filters out most records cheaply, and excludes non-ASCII letters that
    # lowercase to ASCII ones.
    name = stage.service.lower()
    return (
        f"(octet_length(servicename) = {len(name)} AND lower(servicename) = '{name}')"
    )


def in_stage(*stages: Stage) -> Column:
    """Check whether ``servicename`` matches any of the stages, ignoring ASCII case."""
    return F.expr(" OR ".join(_stage_predicate_sql(stage) for stage in stages))


def stage_number() -> Column:
    """Return the record's stage number (1 to 5), or null if no stage matches."""
    cases = " ".join(
        f"WHEN {_stage_predicate_sql(stage)} THEN {stage.number}" for stage in Stage
    )
    return F.expr(f"CASE {cases} END")


def stage_name() -> Column:
    """Return the record's canonical stage name, or ``other`` if no stage matches."""
    cases = " ".join(
        f"WHEN {_stage_predicate_sql(stage)} THEN '{stage.service}'" for stage in Stage
    )
    return F.expr(f"CASE {cases} ELSE '{OTHER_STAGE}' END")


def is_success(field: str = "bussinessrst") -> Column:
    """Check whether a result field equals the success code; null counts as a failure."""
    return F.expr(f"{field} <=> '{SUCCESS_CODE}'")


def is_valid_fee(field: str) -> Column:
    """Check whether the field is a plain number with at most two decimal places; never null."""
    return F.expr(f"coalesce({field} RLIKE r'{_FEE_PATTERN}', false)")


def cast_fee(field: str) -> Column:
    """Cast an already validated fee to a decimal, keeping the log's currency unit."""
    return F.expr(f"try_cast({field} AS {MONEY_TYPE})")


def fee(field: str) -> Column:
    """Parse the field as a decimal fee, returning null if it is invalid."""
    return F.when(is_valid_fee(field), cast_fee(field))


def is_non_empty(field: str) -> Column:
    """Return a filter condition for rows whose field is neither null nor empty."""
    return F.expr(f"{field} <> ''")


def blank_to_null(field: str) -> Column:
    """Replace empty strings with null, keeping the column name."""
    return F.expr(f"nullif({field}, '') AS {field}")


def null_to_empty(field: str) -> Column:
    """Replace nulls with empty strings, keeping the column name."""
    return F.expr(f"coalesce({field}, '') AS {field}")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null if the denominator is null or zero."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")
