"""Correlation p-values, which neither Spark nor NumPy provides."""

import math

MIN_P_VALUE = 1e-300
LARGE_DEGREES_OF_FREEDOM = 2_000_000
MAX_TERMS = 100_000


def correlation_p_value(r: float, n: int) -> float:
    """Return the two-sided Student's t p-value of a correlation ``r`` over ``n`` pairs, or 1 if ``n`` < 3."""
    dof, r_squared = n - 2, r * r
    if dof < 1 or r_squared == 0:
        return 1.0
    if r_squared >= 1:
        return 0.0
    if dof > LARGE_DEGREES_OF_FREEDOM:
        # At this size the gamma functions lose more precision than the normalizing transform of Hill (1970).
        p = math.erfc(math.sqrt(-(dof - 0.5) * math.log1p(-r_squared) / 2))
    else:
        half_dof = dof / 2
        log_beta = (
            math.lgamma(half_dof) + math.lgamma(0.5) - math.lgamma(half_dof + 0.5)
        )
        prefactor = math.exp(
            half_dof * math.log1p(-r_squared) + math.log(abs(r)) - log_beta
        )
        if r_squared * (half_dof + 2.5) > 1.5:
            p = prefactor * _beta_continued_fraction(half_dof, 0.5, 1 - r_squared)
        else:
            p = 1 - prefactor * _beta_continued_fraction(0.5, half_dof, r_squared)
    return p if p >= MIN_P_VALUE else 0.0


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) using Lentz's method."""
    value, c, d = 1.0, 1.0, 0.0
    for term in range(1, MAX_TERMS):
        m = term // 2
        numerator = (
            (-(a + m) * (a + b + m) if term % 2 else m * (b - m))
            * x
            / ((a + term - 1) * (a + term))
        )
        c = (1 + numerator / c) or MIN_P_VALUE
        d = 1 / ((1 + numerator * d) or MIN_P_VALUE)
        value *= c * d
        if term % 2 and abs(c * d - 1) < 1e-15:
            break
    return 1 / (a * value)
