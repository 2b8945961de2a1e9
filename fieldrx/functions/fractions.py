"""Recover the integer numerator and denominator of a double using continued fractions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on the relative error from rounding two amounts and their quotient to doubles.
TOLERANCE = 2.0**-51

# Convergent terms grow at least as fast as the Fibonacci numbers, so this many iterations always
# reach TOLERANCE.
MAX_CONVERGENTS = 48

_STATE_FIELDS = (
    "numerator",
    "denominator",
    "last_numerator",
    "last_denominator",
    "dividend",
    "divisor",
)


def lowest_terms(quotient: Column) -> Column:
    """Return the ``numerator`` and ``denominator`` of the first convergent within ``TOLERANCE``.

    Runs the Euclidean algorithm on ``abs(quotient)`` and 1; the remainders are exactly
    representable as doubles. Both terms are integer-valued doubles, or null for a null quotient.
    """

    def build_state(*values: Column | float) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for value, name in zip(values, _STATE_FIELDS))
        )

    def advance_state(state: Column, _: Column) -> Column:
        remainder = state.dividend % state.divisor
        coefficient = F.rint((state.dividend - remainder) / state.divisor)
        numerator = coefficient * state.numerator + state.last_numerator
        denominator = coefficient * state.denominator + state.last_denominator
        next_state = build_state(
            numerator,
            denominator,
            state.numerator,
            state.denominator,
            state.divisor,
            remainder,
        )
        return F.when(state.divisor <= TOLERANCE * state.numerator, state).otherwise(
            next_state
        )

    iterations = F.array_repeat(F.lit(0), MAX_CONVERGENTS)
    final_state = F.aggregate(
        iterations, build_state(1.0, 0.0, 0.0, 1.0, F.abs(quotient), 1.0), advance_state
    )
    return final_state.dropFields(*_STATE_FIELDS[2:])


def is_unique_fraction(fraction: Column, max_numerator: Column) -> Column:
    """Check that no other fraction with a numerator up to ``max_numerator`` yields the same double.

    Distinct fractions a/b and c/d have a relative difference of at least 1 / (a * d).
    """
    return fraction.denominator * max_numerator * (4 * TOLERANCE) < 1
