"""Word tokens of free text, and a key that is equal for the spellings of one name.

A token is a maximal run of letters of any script, Unicode numbers of any kind
(so ``x²`` and ``½`` stay whole), underscore and ASCII apostrophe. Everything else
separates: U+2019, hyphens, combining marks, emoji and all white space. Tokens
are lower-cased after splitting with full Unicode case mapping (Spark's
``lower``), so a final capital sigma becomes ``ς`` and ``İ`` becomes ``i`` + U+0307.
No normalisation is applied.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, numbers, underscore and the ASCII apostrophe form words.
WORD_PATTERN = r"[\p{L}\p{N}_']+"
# Unicode's white space, and the byte-order mark.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000\ufeff")


def word_tokens(text: Column) -> Column:
    """Array of the raw (not yet lower-cased) tokens of ``text``; [] for NULL."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def caseless_text(text: str) -> str:
    """``text`` without outer white space, case-folded and decomposed, so that canonical
    caseless matches as Unicode defines them become equal."""
    folded = unicodedata.normalize("NFD", text.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


def caseless_key(text: Column) -> Column:
    """``caseless_text`` of a column; NULL for NULL. Spark has no function that normalises, so
    texts go through Python: apply it to distinct ones."""

    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(caseless_text, na_action="ignore")

    return F.pandas_udf(keys, "string")(text)
