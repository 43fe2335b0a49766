"""Retry policy, evaluated over a log of HTTP attempts.

Server errors, timeouts and connection errors are retryable. Any other result is terminal, including
every 4xx. The same rules apply to live fetching and to recorded logs, which may contain duplicate
rows or attempts beyond what the policy allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.operators.rows import first_row_per_key
from skyledger.schemas import ATTEMPT_KEY, REQUEST_KEY

MAX_ATTEMPTS = 3
BACKOFF_SECONDS = 5

IS_TRANSIENT = "coalesce(http_status BETWEEN 500 AND 599 OR error_kind IN ('timeout', 'connection'), false)"
IS_FINAL_ATTEMPT = f"(attempt = {MAX_ATTEMPTS} OR attempt BETWEEN 1 AND {MAX_ATTEMPTS} AND NOT {IS_TRANSIENT})"


def backoff_delay(attempt: int) -> int:
    """Return the linear backoff in seconds before an attempt. The first attempt has no delay."""
    return BACKOFF_SECONDS * (attempt - 1)


def request_outcomes(attempts: DataFrame) -> DataFrame:
    """Return each request's outcome: ``ok`` with a body, ``failed``, or ``exhausted`` after the last retry.

    An attempt missing from the log is treated as a transient failure.
    """
    response_struct = "struct(attempt, received_at, http_status, error_kind, body)"
    outcome_expr = (
        f"CASE WHEN attempt IS NULL OR {IS_TRANSIENT} THEN 'exhausted'"
        " WHEN http_status = 200 THEN 'ok' ELSE 'failed' END"
    )
    return (
        attempts.groupBy(*REQUEST_KEY)
        .agg(
            expr(
                f"min_by({response_struct}, IF({IS_FINAL_ATTEMPT}, attempt, NULL)) AS ending"
            )
        )
        .select(*REQUEST_KEY, "ending.*")
        .selectExpr(
            "*",
            f"coalesce(attempt, {MAX_ATTEMPTS}) AS attempts",
            f"{outcome_expr} AS outcome",
        )
        .selectExpr(
            *REQUEST_KEY,
            "attempts",
            f"int({BACKOFF_SECONDS} * attempts * (attempts - 1) div 2) AS wait_seconds",
            "outcome",
            "http_status",
            "error_kind",
            "IF(outcome = 'ok', body, NULL) AS body",
            "received_at",
        )
    )


def payloads(attempts: DataFrame) -> DataFrame:
    """Return each request's ``received_at`` and response ``body``, which is null unless the request succeeded."""
    return request_outcomes(attempts).select(*REQUEST_KEY, "received_at", "body")


def distinct_successful_attempts(attempts: DataFrame) -> DataFrame:
    """Return the deduplicated HTTP 200 attempts, including any that the retry policy would not have allowed."""
    successful_attempts = attempts.filter("http_status = 200").select(
        *ATTEMPT_KEY, "received_at", "body"
    )
    return first_row_per_key(successful_attempts, ATTEMPT_KEY, "received_at")
