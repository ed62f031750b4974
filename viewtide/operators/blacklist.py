"""Blacklist exclusion.

Two matching modes exist.  ``exact`` removes a record whose ``(domain, page)``
equals an entry; an entry with an empty page then matches only empty pages.
``domain`` also treats an entry with an empty page as covering its whole
domain.  Both compare the two columns exactly (case, spaces, Unicode form);
a concatenated ``domain + page`` name is never used as a key, because different
keys can share it.

Exclusion is a left anti join, applied to individual lines before summing.
``subtract`` would be wrong here: it would also remove repeated lines that
must be summed.  The entry table is broadcast only when its measured size is
small.  Otherwise its distinct keys are saved first and the anti join shuffles
on the key; adaptive execution can then split the lines of a very frequent key.
Reports avoid that shuffle of lines: they sum per page before they exclude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.sizing import broadcast_if_small
from viewtide.session import materialize

MATCH_MODES = ("exact", "domain")


def distinct_blacklist(keys: DataFrame) -> DataFrame:
    """The distinct ``(domain, page)`` entries."""
    return keys.select("domain", "page").distinct()


def _entries(keys: DataFrame) -> DataFrame:
    """Distinct keys to look up: broadcast when small, else saved before the join."""
    distinct = keys.distinct()
    side = broadcast_if_small(distinct)
    return materialize(distinct) if side is distinct else side


def exclude_blacklisted_pages(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove records whose exact ``(domain, page)`` is an entry."""
    entries = _entries(keys.select("domain", "page"))
    return records.join(entries, ["domain", "page"], "left_anti").select(*records.columns)


def exclude_blacklisted_domains(records: DataFrame, keys: DataFrame) -> DataFrame:
    """As ``exclude_blacklisted_pages``; an entry with an empty page removes its whole domain.

    Written as two equi anti joins: a single join with ``OR page = ''`` would
    hash on the domain alone and compare each record with all of its domain's
    entries.
    """
    kept = exclude_blacklisted_pages(records, keys)
    whole = _entries(keys.where(F.col("page") == F.lit("")).select("domain"))
    return kept.join(whole, ["domain"], "left_anti").select(*records.columns)


def exclude_blacklisted(records: DataFrame, keys: DataFrame, match: str = "exact") -> DataFrame:
    """Apply the blacklist in ``exact`` or ``domain`` mode."""
    if match == "exact":
        return exclude_blacklisted_pages(records, keys)
    if match == "domain":
        return exclude_blacklisted_domains(records, keys)
    raise ValueError(f"match must be one of {MATCH_MODES}, not {match!r}")


def flag_blacklisted(records: DataFrame, keys: DataFrame, match: str = "exact") -> DataFrame:
    """Keep every record and add ``blacklisted`` (true when the mode would remove it)."""
    entries = broadcast_if_small(
        distinct_blacklist(keys).withColumn("_exact_hit", F.lit(True))
    )
    flagged = records.join(entries, ["domain", "page"], "left")
    hit = F.coalesce(F.col("_exact_hit"), F.lit(False))
    if match == "domain":
        whole = broadcast_if_small(
            keys.where(F.col("page") == F.lit(""))
            .select("domain")
            .distinct()
            .withColumn("_domain_hit", F.lit(True))
        )
        flagged = flagged.join(whole, ["domain"], "left")
        hit = hit | F.coalesce(F.col("_domain_hit"), F.lit(False))
    elif match != "exact":
        raise ValueError(f"match must be one of {MATCH_MODES}, not {match!r}")
    return flagged.withColumn("blacklisted", hit).drop("_exact_hit", "_domain_hit")
