"""Validate request and notification records and build the typed facts that reports aggregate."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.fields import cast_fee, in_stage, is_success, is_valid_fee
from airtally.functions.times import (
    BUCKET_WIDTHS,
    bucket,
    checked_digits,
    is_valid_time,
    millis_between,
    with_timestamps,
)
from airtally.schema import Stage

# Record columns required to build facts.
FACT_INPUT_COLUMNS = (
    "servicename",
    "bussinessrst",
    "chargefee",
    "requestid",
    "endreqtime",
    "receivenotifytime",
    "provincecode",
)
REPORTED_STAGES = (Stage.REQUEST, Stage.NOTIFICATION)


def facts(records: DataFrame, *stages: Stage) -> DataFrame:
    """Return valid records for the given stages, with the :func:`with_measures` columns added."""
    is_fact = reduce(and_, _validation_rules().values(), in_stage(*stages))
    return with_measures(with_end_time(records, *stages).filter(is_fact))


def topups(records: DataFrame) -> DataFrame:
    """Return facts for completed top-ups (successful notifications)."""
    return facts(records.filter(is_success()), Stage.NOTIFICATION)


def validate_records(records: DataFrame, *stages: Stage) -> DataFrame:
    """Add a rejection ``reason`` for invalid rows in the given stages, or null otherwise.

    If the input has the decoder's ``is_readable`` column, unreadable rows are also rejected.
    """
    first_failure = F.coalesce(
        *(F.when(~check, reason) for reason, check in _validation_rules().items())
    )
    reason = F.when(in_stage(*stages), first_failure)
    if "is_readable" in records.columns:
        reason = F.when(F.col("is_readable"), reason).otherwise("unreadable")
    return with_end_time(records, *stages).withColumn("reason", reason)


def with_measures(validated: DataFrame) -> DataFrame:
    """Add time buckets, start and end timestamps, ``is_success``, ``amount`` and ``latency_ms``.

    Buckets are based on the order's start time. Failures count as orders with zero amount and
    latency. The input is not revalidated, so values for rejected rows are undefined.
    """
    succeeded = is_success()
    timestamped = with_timestamps(
        validated, checked_digits, start_ts="requestid", end_ts="end_time"
    )
    return timestamped.withColumns(
        {
            **{grain: bucket("requestid", grain) for grain in BUCKET_WIDTHS},
            "is_success": succeeded,
            "amount": F.when(succeeded, cast_fee("chargefee")).otherwise(0),
            "latency_ms": F.when(
                succeeded, millis_between("start_ts", "end_ts")
            ).otherwise(0),
        }
    )


def with_end_time(records: DataFrame, *stages: Stage) -> DataFrame:
    """Add ``end_time``: ``endreqtime`` for requests, ``receivenotifytime`` for other stages."""
    if Stage.REQUEST not in stages:
        end_time = F.col("receivenotifytime")
    elif len(stages) == 1:
        end_time = F.col("endreqtime")
    else:
        is_request = in_stage(Stage.REQUEST)
        end_time = F.when(is_request, F.col("endreqtime")).otherwise(
            F.col("receivenotifytime")
        )
    return records.withColumn("end_time", end_time)


def _validation_rules() -> dict[str, Column]:
    """Return the checks a record must pass, keyed by rejection reason in precedence order."""
    return {
        "bad_start": is_valid_time("requestid"),
        "bad_end": is_valid_time("end_time"),
        "bad_fee": ~is_success() | is_valid_fee("chargefee"),
    }
