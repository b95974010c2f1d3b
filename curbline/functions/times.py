"""Time-zone-independent arithmetic on ``timestamp_ntz`` and epoch values.

Spark's built-ins (``timestamp_micros``, ``date_trunc``, ``timestampdiff``) convert through the
session time zone and shift values that fall in a daylight saving gap. These functions do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    raise_error,
    try_multiply,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Exclusive upper bounds for inferring that a positive epoch value is in seconds, millis or micros.
_SCALE_LIMITS = {0: 10**10, 3: 10**13, 6: 10**16}


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding down. ``divisor`` must be positive."""
    dividend = _to_column(dividend)
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def epoch_micros(time: Column | str) -> Column:
    """Return microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return call_function("div", _to_column(time) - expr(_EPOCH), expr(_MICROSECOND))


def epoch_nanos(time: Column | str) -> Column:
    """Return nanoseconds since 1970-01-01 00:00:00, raising an error on 64-bit overflow."""
    time = _to_column(time)
    message = concat(lit("time does not fit 64-bit nanoseconds: "), time.cast("string"))
    nanos = try_multiply(epoch_micros(time), lit(1000))
    return when(time.isNotNull(), coalesce(nanos, raise_error(message)))


def from_epoch(epoch: Column | str, scale: int = 9) -> Column:
    """Convert an epoch value in ``10 ** -scale`` seconds to a timestamp, floored to micros."""
    if not 0 <= scale <= 9:
        raise ValueError(f"scale must be between 0 and 9, not {scale}")
    return expr(_EPOCH) + expr(_MICROSECOND) * _as_micros(_to_column(epoch), scale)


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp. The inverse of ``epoch_micros``."""
    return from_epoch(micros, scale=6)


def infer_epoch_scale(epoch: Column | str) -> Column:
    """Infer an epoch value's scale from its magnitude: 0, 3 or 6, defaulting to 9."""
    epoch = _to_column(epoch)
    scale = when(epoch <= 0, 9)
    for digits, limit in _SCALE_LIMITS.items():
        scale = scale.when(epoch < limit, digits)
    return scale.when(epoch.isNotNull(), 9)


def from_mixed_epoch(epoch: Column | str) -> Column:
    """Convert an epoch value to a timestamp, inferring its scale as ``infer_epoch_scale`` does."""
    epoch = _to_column(epoch)
    micros = _as_micros(epoch, 9)
    for digits, limit in reversed(_SCALE_LIMITS.items()):
        micros = when(epoch.between(1, limit - 1), _as_micros(epoch, digits)).otherwise(
            micros
        )
    return from_micros(micros)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return from_micros(unix_micros(timestamp))


def floor_time(time: Column | str, bucket_micros: int) -> Column:
    """Round ``time`` down to the start of its bucket of ``bucket_micros`` microseconds."""
    time = _to_column(time)
    return time - expr(_MICROSECOND) * pmod(epoch_micros(time), lit(bucket_micros))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return call_function("div", _to_column(end) - _to_column(start), expr(_MICROSECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, floored to whole seconds."""
    return floor_div(micros_between(start, end), SECOND)


def epoch_nanos_to_date(nanos: Column | str) -> Column:
    """Convert epoch nanoseconds to a date."""
    return date_from_unix_date(floor_div(nanos, DAY * 1000).cast("int"))


def _as_micros(epoch: Column, scale: int) -> Column:
    epoch = epoch.cast("bigint")
    if scale > 6:
        return floor_div(epoch, 10 ** (scale - 6))
    return epoch * 10 ** (6 - scale) if scale < 6 else epoch


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
