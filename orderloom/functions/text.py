"""String helpers for missing-value markers, whitespace trimming and column name normalization."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in exports. Matching is exact: case-sensitive and without trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property. By default, Spark's trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_NAME_SEPARATORS = "[^a-z0-9]+"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def null_if_marker(name: str) -> Column:
    """Replace missing-value markers in the string column ``name`` with null."""
    return F.expr(
        f"CASE WHEN {quoted(name)} NOT IN ({_MARKER_LIST}) THEN {quoted(name)} END"
    )


def strip(name: str) -> Column:
    """Trim leading and trailing whitespace from the column ``name``. Blank strings become empty, not null."""
    column = quoted(name)
    # Fast path: most values start and end with a visible ASCII character, and checking is much cheaper than trimming.
    is_trimmed = f"{column} BETWEEN '!' AND '~' AND substr(CAST({column} AS BINARY), -1) BETWEEN X'21' AND X'7E'"
    return F.expr(f"IF({is_trimmed}, {column}, btrim({column}, '{WHITE_SPACE}'))")


def normalize_name(name: str) -> str:
    """Convert a header to snake case: ``" Price (R$) "`` becomes ``price_r``."""
    return re.sub(_NAME_SEPARATORS, "_", name.lower()).strip("_")


def normalized_name(name: Column) -> Column:
    """Convert a column of header names to snake case, matching :func:`normalize_name`."""
    return F.btrim(F.regexp_replace(F.lower(name), _NAME_SEPARATORS, "_"), F.lit("_"))
