"""Distribution functions for test statistics (no SciPy needed).

Tail probabilities are evaluated once per statistic on the driver; the
inverse normal CDF is also offered as a Spark column expression so that
normal scores of millions of ranked rows are computed inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _beta_fraction(a: float, b: float, x: float, terms: int) -> float:
    """The continued fraction 1 / (1 + d1 / (1 + d2 / ...)) of the incomplete beta function, from its last term up."""
    below = 1.0
    for k in range(terms, 0, -1):
        m = k // 2
        if k % 2:
            d = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            d = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        below = 1.0 + d / below
    return 1.0 / below


def _converged_beta_fraction(a: float, b: float, x: float) -> float:
    """The fraction with twice as many terms each time, until that changes nothing that matters."""
    terms, last, value = 32, math.inf, _beta_fraction(a, b, x, 16)
    while abs(value - last) > 1e-14 * abs(value) and terms < 1 << 20:
        last, value, terms = value, _beta_fraction(a, b, x, terms), 2 * terms
    return value


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _converged_beta_fraction(a, b, x) / a
    return 1.0 - front * _converged_beta_fraction(b, a, 1.0 - x) / b


def f_sf(x: float, d1: float, d2: float) -> float:
    """Upper tail P(F > x) of the F distribution with (d1, d2) degrees of freedom."""
    if not math.isfinite(x):
        return 0.0 if x > 0 else 1.0
    if x <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * x))


def gammainc_upper(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(100000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a)))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(x: float, df: float) -> float:
    """Upper tail P(X > x) of the chi-square distribution."""
    return gammainc_upper(df / 2.0, x / 2.0)


def norm_sf(x: float) -> float:
    """Upper tail of the standard normal distribution."""
    return 0.5 * math.erfc(x / math.sqrt(2.0))


# Rational approximation of the inverse normal CDF (P. J. Acklam), relative
# error below 1.2e-9: numerator and denominator coefficients of the central
# region (a, b) and of the tails (c, d), and the tail breakpoint.
_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
      1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
      6.680131188771972e01, -1.328068155288572e01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
      -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
      3.754408661907416e00)
_P_LOW = 0.02425


def _horner(coefs, x):
    acc = coefs[0]
    for c in coefs[1:]:
        acc = acc * x + c
    return acc


def norm_ppf(p: float) -> float:
    """Inverse standard normal CDF (driver-side scalar)."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    if p < _P_LOW:
        q = math.sqrt(-2 * math.log(p))
        return _horner(_C, q) / (_horner(_D, q) * q + 1)
    if p > 1 - _P_LOW:
        q = math.sqrt(-2 * math.log1p(-p))
        return -_horner(_C, q) / (_horner(_D, q) * q + 1)
    q = p - 0.5
    r = q * q
    return _horner(_A, r) * q / (_horner(_B, r) * r + 1)


def norm_ppf_col(p: Column) -> Column:
    """Inverse standard normal CDF as a Spark column expression (same approximation)."""
    q_low = F.sqrt(-2 * F.log(p))
    q_high = F.sqrt(-2 * F.log1p(-p))
    q = p - 0.5
    r = q * q
    low = _horner(_C, q_low) / (_horner(_D, q_low) * q_low + 1)
    high = -_horner(_C, q_high) / (_horner(_D, q_high) * q_high + 1)
    mid = _horner(_A, r) * q / (_horner(_B, r) * r + 1)
    return F.when(p < _P_LOW, low).when(p > 1 - _P_LOW, high).otherwise(mid)
