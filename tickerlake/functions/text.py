"""Column expressions for directory text: stripping, symbols, venues, types.

All of them are native Spark expressions, so they run inside whole-stage
codegen on every row of a feed instead of as per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java's White_Space class with the
# UNICODE_CHARACTER_CLASS flag), so no-break spaces at the edges go too while
# inner ones stay.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# One-letter venue codes of the other-exchange directory and their names.
EXCHANGE_CODES = {
    "A": "NYSE American",
    "N": "NYSE",
    "P": "NYSE Arca",
    "Z": "Cboe BZX",
    "V": "IEX",
}

SECURITY_TYPES = ("etf", "preferred", "unit", "warrant", "right", "note", "spac", "fund", "stock")


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def canonical_symbol(source_symbol: Column | str) -> Column:
    """Directory symbol -> vendor symbol.

    Strips and upper-cases, turns only the first ``$`` (preferred series) into
    ``-P`` and every ``.`` (class, unit, warrant) into ``-``:
    ``abc.a`` -> ``ABC-A``, ``ABC$D`` -> ``ABC-PD``, ``A$B$C`` -> ``A-PB$C``.
    """
    s = F.upper(strip(source_symbol))
    s = F.regexp_replace(s, r"^([^$]*)\$", "$1-P")
    return F.translate(s, ".", "-")


def decode_exchange(code: Column | str) -> Column:
    """Stripped venue code -> venue name; unknown codes pass through stripped."""
    stripped = strip(code)
    decoded = None
    for letter, venue in EXCHANGE_CODES.items():
        cond = stripped == F.lit(letter)
        decoded = F.when(cond, F.lit(venue)) if decoded is None else decoded.when(cond, F.lit(venue))
    return decoded.otherwise(stripped)


def is_flag(c: Column | str) -> Column:
    """True exactly when the directory flag is ``Y``; null and '' give false."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit("Y"))


def security_type(symbol: Column | str, name: Column | str, is_etf: Column | str) -> Column:
    """One of nine coarse security types; the first matching rule wins.

    Symbol rules look at the canonical symbol's suffix, name rules are plain
    substrings of the lower-cased name with no word boundaries, so
    "Fundamental" reads as a fund and depositary shares as preferred.
    """
    s = F.upper(F.coalesce(F.col(symbol) if isinstance(symbol, str) else symbol, F.lit("")))
    n = F.lower(F.coalesce(F.col(name) if isinstance(name, str) else name, F.lit("")))
    etf = F.col(is_etf) if isinstance(is_etf, str) else is_etf

    def has(*words: str) -> Column:
        out = None
        for w in words:
            cond = n.contains(w)
            out = cond if out is None else (out | cond)
        return out

    return (
        F.when(F.coalesce(etf, F.lit(False)), F.lit("etf"))
        .when(s.rlike(r"-P.?$") | has("preferred", "pfd", "depositary"), F.lit("preferred"))
        .when(s.endswith("-U") | has("units") | n.endswith(" unit"), F.lit("unit"))
        .when(s.rlike(r"-WS?$") | has("warrant"), F.lit("warrant"))
        .when(s.rlike(r"-RT?$") | has("rights"), F.lit("right"))
        .when(has("notes", "debenture", "subordinated", "% "), F.lit("note"))
        .when(has("acquisition corp", "acquisition company"), F.lit("spac"))
        .when(has("fund"), F.lit("fund"))
        .otherwise(F.lit("stock"))
    )


def is_footer(first_field: Column | str) -> Column:
    """The trailing ``File Creation Time`` line of a directory file; null is not a footer."""
    c = F.col(first_field) if isinstance(first_field, str) else first_field
    return F.coalesce(c.startswith("File Creation Time"), F.lit(False))
