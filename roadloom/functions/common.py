"""Rounding, labelling and ordering helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT_INTEGER_LIMIT = 2**52

# `monotonically_increasing_id` keeps the partition number above this many bits of row position.
_POSITION_BITS = 33


def as_column(value: Column | str) -> Column:
    """Accept a column or its name."""
    return F.col(value) if isinstance(value, str) else value


def _nearest_integer(value: Column) -> Column:
    return (value + F.signum(value) * 0.5).cast("long")


def round_quotient(numerator: Column, denominator: Column | int, places: int) -> Column:
    """The exact quotient of two integers to `places`, halves away from zero; null when dividing by 0.

    Scaling before the division keeps a true half, such as 23/160 = 0.14375, from landing just below it.
    """
    scale = 10**places
    return (
        _nearest_integer(
            F.try_divide(numerator.cast("double") * scale, F.lit(denominator))
        )
        / scale
    )


def round_half_away(value: Column, places: int) -> Column:
    """`value` to `places`, without the per-row decimal conversion of the built-in. NaN and infinity pass."""
    scaled = value * 10**places
    return F.when(
        F.abs(scaled) < _EXACT_INTEGER_LIMIT, _nearest_integer(scaled) / 10**places
    ).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Limit a value to a range. Null stays null; NaN, which sorts above all numbers, becomes `high`."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def first_match(cases: Mapping[str, Column], default: str | None = None) -> Column:
    """The first label whose condition holds, else `default`."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in cases.items()],
        F.lit(default)
    )


def lookup_label(code: Column | str, labels: Mapping, default: str | None) -> Column:
    """Translate a code through a small fixed table."""
    code = as_column(code)
    return first_match(
        {label: code == value for value, label in labels.items()}, default
    )


def assign_band(
    value: Column, lower_bounds: Mapping[str, float], lowest: str
) -> Column:
    """The first band, from the highest down, whose lower bound `value` reaches."""
    return first_match(
        {band: value >= bound for band, bound in lower_bounds.items()}, lowest
    )


def descending(integer: Column | str) -> Column:
    """Reverse an integer's order inside a struct sort key. Unlike negation, this cannot overflow."""
    return F.bitwise_not(integer)


def evaluate_once(value: Column) -> Column:
    """Compute a costly expression once per row.

    A filter on an ordinary alias is pushed down with the expression copied into every mention of it;
    a filter on a generator's output stays where it is.
    """
    return F.explode(F.array(value))


def position_in_partition() -> Column:
    """The row's 0-based place among the rows of its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)


def single_bit(index: Column) -> Column:
    """A long in which only bit `index`, 0 to 63, is set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), index.cast("int"))


def count_set_bits(bits: Column) -> Column:
    """How many `1`s a string of bits has."""
    return F.length(F.replace(bits, F.lit("0"))).cast("long")


def inner_gap_lengths(bits: Column) -> Column:
    """The lengths of the runs of `0` that lie between two `1`s in a string of bits."""
    runs = F.regexp_extract_all(F.btrim(bits, F.lit("0")), F.lit("0+"), 0)
    return F.transform(runs, lambda run: F.length(run))
