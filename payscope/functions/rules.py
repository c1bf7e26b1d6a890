"""Keyword rules that map free text to canonical categories.

A value is stripped and lower-cased; the rule with the lowest order having any
keyword contained in it gives the canonical value, and the field's default rule
catches everything else, missing values included. Rules are data, so the
expression is built from the (small, size-checked) rule table and evaluated as
one native ``CASE WHEN`` per row: no join and no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from payscope.functions.text import normalize
from payscope.sources.tables import CategoryRules

# Field names used by the rule table, keyed by the column they apply to.
FIELD_OF_COLUMN = {"Job_Title": "title", "Location": "location", "Education_Level": "education"}


def canonical_expr(value: Column, rules: CategoryRules, fld: str, normalized: bool = False) -> Column:
    """Canonical value of ``value`` under the rules of ``fld``.

    Keywords are matched as plain substrings (``contains``), never as regular
    expressions, so ``c++`` or ``m.s.`` mean what they say.
    """
    norm = value if normalized else normalize(value)
    default = F.lit(rules.defaults.get(fld))
    groups = rules.groups.get(fld, [])
    if not groups:
        return default.cast("string")
    expr = None
    for canon, keywords in groups:
        cond = reduce(lambda a, b: a | b, [norm.contains(F.lit(k)) for k in keywords])
        expr = F.when(cond, F.lit(canon)) if expr is None else expr.when(cond, F.lit(canon))
    return expr.otherwise(default)


def matches_no_keyword(value: Column, rules: CategoryRules, fld: str) -> Column:
    """True when no keyword of ``fld`` is a substring of the normalised value."""
    norm = normalize(value)
    keywords = [k for _, kws in rules.groups.get(fld, []) for k in kws]
    if not keywords:
        return F.lit(True)
    return ~reduce(lambda a, b: a | b, [norm.contains(F.lit(k)) for k in keywords])


def canonicalize_columns(df, rules: CategoryRules, columns=("Job_Title", "Location", "Education_Level")):
    """Replace each listed column by its canonical value."""
    return df.withColumns({c: canonical_expr(F.col(c), rules, FIELD_OF_COLUMN[c]) for c in columns})
