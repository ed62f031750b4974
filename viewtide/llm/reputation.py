"""Shrinking failure rates of hosts towards what is known of their surroundings.

A host with few labelled pages says little by itself.  Its failures are therefore read as
beta-binomial draws around a prior mean, and the prior's strength is estimated from how
much the rates of all groups really differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strength, in rows, of the priors that groups without differences and with only
#: differences would call for.
WEAKEST, STRONGEST = 1.0, 10_000.0


def prior_strength(groups: DataFrame) -> float:
    """How many rows the prior is worth, by the method of moments.

    ``groups`` has ``failed`` and ``n`` per group and the prior mean ``around``.  One row
    of sums reaches the driver.  Without data the prior is strongest.
    """
    rate = F.col("failed") / F.col("n")
    sums = (
        groups.where("n > 0")
        .agg(
            F.sum(F.col("n") * (rate - F.col("around")) ** 2).alias("spread"),
            F.sum(F.col("n") * F.col("around") * (1 - F.col("around"))).alias("chance"),
            F.sum("n").alias("n"),
            F.count("*").alias("groups"),
        )
        .first()
    )
    if not sums["chance"] or sums["n"] <= sums["groups"]:
        return STRONGEST
    noise = sums["groups"] / sums["n"]
    shared = (sums["spread"] / sums["chance"] - noise) / (1 - noise)
    return STRONGEST if shared <= 0 else min(max(1 / shared - 1, WEAKEST), STRONGEST)


def posterior_mean(strength: float) -> Column:
    """Mean failure rate of a group, given its rows and the prior mean ``around``."""
    return (F.col("failed") + strength * F.col("around")) / (F.col("n") + strength)


def surely_above(strength: float, limit: float, deviations: float = 1.645) -> Column:
    """Whether the group's failure rate exceeds ``limit`` with about 95 % certainty."""
    mean = posterior_mean(strength)
    return mean - deviations * F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1)) > limit
