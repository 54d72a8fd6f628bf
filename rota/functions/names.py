"""Name matching and text escaping expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def trimmed(name: Column) -> Column:
    """``name`` without surrounding white space of any kind."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def match_key(name: Column) -> Column:
    """Key under which two spellings of a name denote the same person.

    Case and surrounding white space never matter; everything else does, so
    long and short forms of a name, or names sharing a prefix, stay apart.
    """
    return F.lower(trimmed(name))


def _fold_one(name: str | None) -> str | None:
    if name is None:
        return None
    collapsed = " ".join(name.split())
    decomposed = unicodedata.normalize("NFD", collapsed.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def folded_key(names: pd.Series) -> pd.Series:
    """Trimmed, inner white space collapsed, lower-cased, accents removed."""
    return names.map(_fold_one)


def html_escape(text: Column) -> Column:
    """Escape ``& < > " '`` for HTML; ``&`` first so nothing is escaped twice.

    ``%`` and braces stay as they are. A null renders as empty text.
    """
    out = F.coalesce(text, F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
