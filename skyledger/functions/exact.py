"""Deterministic rounded sums, means and percentages that do not depend on row order.

Means of one-decimal values often fall on a rounding tie, where the last bit of a floating-point sum would
decide the result. Decimal sums avoid this but are several times slower. Instead, each value is split into
digit groups that are summed as integers. Nearly every value needs only one group, which counts
thousandths.

The query fails rather than return an inexact result: for a value of 10^18 or more, for a total of 9 * 10^15 or more,
and if digits beyond the 18th decimal place could change the rounding. At most two decimal places are supported.
"""

from __future__ import annotations

_INEXACT_SUM_ERROR = "raise_error('these readings cannot be added exactly')"

# Maps each digit group to the base-10 exponent of its unit.
_DIGIT_GROUP_EXPONENTS = {"millions": 6, "thousandths": -3, "fine": -11, "finest": -18}
_MAX_EXPONENT = 18


def _sum_digit_groups(value: str) -> dict[str, str]:
    """Build named aggregates that sum each digit group and track the residual beyond the last group."""
    is_fast_path = f"abs({value}) < 1e6 AND rint({value} * 1000) / 1000 = {value} OR {value} IS NULL"
    as_decimal = f"coalesce(try_cast({value} AS decimal({2 * _MAX_EXPONENT}, {_MAX_EXPONENT})), {_INEXACT_SUM_ERROR})"
    parts = {
        name: f"({as_decimal} % 1e{upper_exponent}BD) div 1e{exponent}BD"
        for (name, exponent), upper_exponent in zip(
            _DIGIT_GROUP_EXPONENTS.items(),
            [_MAX_EXPONENT, *_DIGIT_GROUP_EXPONENTS.values()],
        )
    }
    parts["leaning"] = f"bigint(sign({value} - double({as_decimal})))"
    parts["longer"] = f"abs({parts['leaning']})"
    fast_parts = dict.fromkeys(parts, "0L") | {
        "thousandths": f"coalesce(bigint(rint({value} * 1000)), 0)"
    }
    agg_funcs = dict.fromkeys(parts, "sum") | {"millions": "try_sum"}
    sums = {
        name: f"{agg_funcs[name]}(IF({is_fast_path}, {fast_parts[name]}, {part}))"
        for name, part in parts.items()
    }
    return sums | {
        "readings": f"count({value})",
        "only_thousandths": f"bool_and({is_fast_path})",
    }


def _floor_div(value: str, divisor: int) -> str:
    return f"(({value} - pmod({value}, {divisor}L)) div {divisor}L)"


def _floor_to_thousandths(sign: str) -> str:
    """Floor the total (negated if ``sign`` is ``-``) to thousandths, carrying from the least significant group."""
    fine_sum = f"({sign}sums.fine + {_floor_div(f'{sign}quarters', 4 * 10**7)})"
    return f"({sign}(sums.millions * {10**9}L + sums.thousandths) + {_floor_div(fine_sum, 10**8)})"


def _round_half_up(total: str, negated_total: str, divisor: str, places: int) -> str:
    """Divide a total in thousandths by ``divisor`` and round half away from zero.

    Every tie is a whole number of thousandths, so truncating the total toward zero does not change the result.
    """
    step = f"({divisor} * {10 ** (3 - places)}L)"
    num_steps = f"IF({total} >= 0, {total} + {step} div 2, -({negated_total} + {step} div 2)) div {step}"
    return f"double(({num_steps}) * 1e-{places}BD)"


def _rounded_quotient(value: str, divide_by_count: bool, places: int) -> str:
    sums = _sum_digit_groups(value)
    rounded = _round_half_up(
        _floor_to_thousandths(""),
        _floor_to_thousandths("-"),
        "sums.readings" if divide_by_count else "1",
        places,
    )

    # A value with more than 18 decimals differs from its decimal cast by less than 1e-18, with the sign in "leaning".
    # This bounds the true total, in units of 1e-18 / 4; both bounds must round to the same result.
    midpoint = "4 * sums.finest + 2 * sums.leaning"
    error_margin = "greatest(2 * sums.longer - 1, 0)"
    overflow_checked = (
        f"IF(abs(sums.millions) < {9 * 10**9}L, {rounded}, {_INEXACT_SUM_ERROR})"
    )
    bounds = f"transform(array({midpoint} - {error_margin}, {midpoint} + {error_margin}), quarters -> {overflow_checked})"
    exact_result = f"transform(array({bounds}), ends -> IF(ends[0] = ends[1], ends[0], {_INEXACT_SUM_ERROR}))[0]"
    fields = ", ".join(f"{total} AS {name}" for name, total in sums.items())
    slow_path = f"transform(array(struct({fields})), sums -> {exact_result})[0]"

    # Carry propagation is slow, so skip it when only the thousandths group is used.
    total = sums["thousandths"]
    fast_path = _round_half_up(
        total, f"-{total}", sums["readings"] if divide_by_count else "1", places
    )
    return f"CASE WHEN {sums['readings']} > 0 THEN IF({sums['only_thousandths']}, {fast_path}, {slow_path}) END"


def rounded_sum(value: str, places: int) -> str:
    """Build an aggregate for the exact decimal sum of ``value``, rounded half away from zero."""
    return _rounded_quotient(value, False, places)


def rounded_mean(value: str, places: int) -> str:
    """Build an aggregate for the exact decimal mean of ``value``, rounded half away from zero."""
    return _rounded_quotient(value, True, places)


def percentage(numerator: str, denominator: str) -> str:
    """Return one count as a percentage of another, rounded half up to one decimal place."""
    return f"((2000 * {numerator} + {denominator}) div (2 * {denominator})) / 10D"
