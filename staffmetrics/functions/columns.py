"""Column expressions shared by every KPI family.

All cleaning is expressed as native Spark column expressions (no Python UDF),
so it is evaluated inside whole-stage code generation and can be pushed into
any projection.  Each function takes and returns a ``Column``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffmetrics.functions.textfold import folding_tables

# Characters Python's str.strip() treats as white space: \s, the information
# separators U+001C-U+001F, NEL and every Unicode space or line/paragraph separator.
UNICODE_BLANK = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_EDGE_BLANKS = rf"^{UNICODE_BLANK}+|{UNICODE_BLANK}+$"

# Text renderings of a missing value that id columns carry after spreadsheet exports.
MISSING_ID_TOKENS = ("", "nan", "NaN", "None", "NaT")
# Text renderings of a missing value in label columns.
MISSING_LABEL_TOKENS = ("", "nan", "NaN")

# Optional sign, digits, optional fraction; surrounding blanks allowed.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
# Optional time-of-day suffix accepted after a date.
_TIME_SUFFIX = r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"
# The whole of any text: group 1 is an ISO date, groups 2 to 4 are the parts of one with slashes.
DATE_PATTERN = (rf"^{UNICODE_BLANK}*(?:([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})|([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}))"
                rf"{_TIME_SUFFIX}{UNICODE_BLANK}*$|^[\s\S]*$")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Strip Unicode white space at both ends (``trim`` only strips spaces)."""
    text = col_(c).cast("string")
    # Most text begins and ends with a visible ASCII character, and needs no search for blanks.
    clean = F.substring(text, 1, 1).between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(clean, text).otherwise(F.regexp_replace(text, _EDGE_BLANKS, ""))


def _null_tokens(c: Column, tokens: Sequence[str]) -> Column:
    return F.when(~c.isin(*tokens), c)


def normalize_id(c: str | Column) -> Column:
    """Employee id: trimmed text, case kept; empty and nan/None/NaT spellings are NULL."""
    return _null_tokens(trim_unicode(c), MISSING_ID_TOKENS)


def clean_label(c: str | Column) -> Column:
    """Label: trimmed text; empty, ``nan`` and ``NaN`` are NULL."""
    return _null_tokens(trim_unicode(c), MISSING_LABEL_TOKENS)


def to_number(c: str | Column) -> Column:
    """Lenient decimal: plain ``[+-]digits[.digits]`` text, else NULL (decimal commas too)."""
    text = col_(c).cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).cast("double"))


def whole_number_to_int(c: str | Column) -> Column:
    """Integer from text such as ``2023``, `` 2023`` or ``2023.0``; NULL unless whole."""
    num = to_number(c)
    return F.when(num == F.floor(num), num.try_cast("int"))


def parse_date(c: str | Column, slash_order: str = "day_first") -> Column:
    """Date from ISO ``yyyy-MM-dd`` text, else ``d/M/yyyy`` (or ``M/d/yyyy``).

    An optional time part is accepted.  Impossible dates (31 February) and any
    other text give NULL.  ``slash_order`` is ``day_first`` or ``month_first``.

    One replacement writes either form as year, month and day, and other text as
    no date at all, so each text is searched only once.
    """
    parts = "$4-$3-$2 $1" if slash_order == "day_first" else "$4-$2-$3 $1"
    written = F.regexp_replace(col_(c).cast("string"), DATE_PATTERN, parts)
    return F.ltrim(written, F.lit("- ")).try_cast("date")


def month_start(c: str | Column) -> Column:
    return F.trunc(col_(c), "month")


def months_diff(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from start to end (days ignored), floored at 0; NULL stays NULL."""
    s, e = col_(start), col_(end)
    diff = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return F.when(diff < 0, F.lit(0)).otherwise(diff)


def clip(c: str | Column, lower: float | None = 0.0, upper: float | None = 1.0) -> Column:
    """Clamp into [lower, upper]; NULL stays NULL (unlike greatest/least)."""
    x = col_(c)
    out = x
    if upper is not None:
        out = F.when(x > F.lit(upper), F.lit(upper)).otherwise(out)
    if lower is not None:
        out = F.when(x < F.lit(lower), F.lit(lower)).otherwise(out)
    return out


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL unless the denominator is strictly positive."""
    d = col_(denominator)
    return col_(numerator) / F.when(d > 0, d)


def nonzero_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    d = col_(denominator)
    return col_(numerator) / F.when(d != 0, d)


def pct_change(first: str | Column, last: str | Column) -> Column:
    """(last - first) / first x 100; NULL if first is 0 or either side is NULL."""
    f = col_(first)
    return (col_(last) - f) / F.when(f != 0, f) * 100.0


def normalize_text(c: str | Column) -> Column:
    """Compatibility-fold to ASCII, lower-case, one space per non-alphanumeric run, trim.

    NULL gives the empty string.  Characters without an ASCII decomposition
    (curly apostrophe, ``œ``, em dash) are deleted, ASCII punctuation separates words.
    """
    text = F.coalesce(col_(c).cast("string"), F.lit(""))
    single, *longer = folding_tables()
    folded = F.translate(text, *single)
    # What is still not ASCII stands for several characters, or for none.
    spelled = F.array_join(F.transform(F.split(folded, ""), lambda ch: F.when(
        ch > F.lit("\x7f"), F.concat(*(F.translate(ch, *table) for table in longer))).otherwise(ch)), "")
    other = r"[^\x00-\x7F]"
    text = F.when(~text.rlike(other), text).when(~folded.rlike(other), folded).otherwise(
        F.regexp_replace(spelled, other, ""))
    text = F.regexp_replace(F.lower(text), r"[^a-z0-9]+", " ")
    return F.trim(text)


def starts_with_flag(normalized: str | Column, prefix: str) -> Column:
    """1 if already-normalised text starts with the prefix, else 0."""
    return col_(normalized).startswith(prefix).cast("int")


# Delayed-survey answers after normalize_text: full agreement scores 1, partial 0.5, any "non" 0.
ANSWER_FULL_EXACT = "oui"
ANSWER_FULL_PREFIX = "oui tout a fait"
ANSWER_PARTIAL_PREFIX = "oui en partie"
ANSWER_NONE_PREFIX = "non"


def answer_score(normalized: str | Column) -> Column:
    """Score an already-normalised delayed-survey answer: 1, 0.5, 0 or NULL for anything else."""
    n = col_(normalized)
    return (
        F.when((n == ANSWER_FULL_EXACT) | n.startswith(ANSWER_FULL_PREFIX), F.lit(1.0))
        .when(n.startswith(ANSWER_PARTIAL_PREFIX), F.lit(0.5))
        .when(n.startswith(ANSWER_NONE_PREFIX), F.lit(0.0))
    )


def row_mean(cols: Iterable[str | Column]) -> Column:
    """Mean of the non-NULL values of a row; NULL if none."""
    arr = F.array_compact(F.array(*[col_(c).cast("double") for c in cols]))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


# Review country codes: FR is France; LU, LUX and INT (the review system's code for
# the Luxembourg population) are Luxembourg.
FRANCE_CODES = ("FR",)
LUXEMBOURG_CODES = ("LU", "LUX", "INT")


def resolve_country(
    code: str | Column,
    employer: str | Column,
    luxembourg_keywords: Sequence[str] = ("luxembourg",),
    france_keywords: Sequence[str] = ("france",),
) -> Column:
    """Country of a review line from its code, else from its legal employer's name.

    ``employer`` must already be normalised with normalize_text.
    """
    upper = F.upper(F.trim(col_(code)))
    emp = col_(employer)
    lux = None
    for kw in luxembourg_keywords:
        cond = emp.contains(kw)
        lux = cond if lux is None else (lux | cond)
    fra = None
    for kw in france_keywords:
        cond = emp.contains(kw)
        fra = cond if fra is None else (fra | cond)
    out = F.when(upper.isin(*FRANCE_CODES), F.lit("France")).when(
        upper.isin(*LUXEMBOURG_CODES), F.lit("Luxembourg")
    )
    if lux is not None:
        out = out.when(lux, F.lit("Luxembourg"))
    if fra is not None:
        out = out.when(fra, F.lit("France"))
    return out


def weighted_mean_agg(value: str | Column, weight: str | Column) -> Column:
    """Weighted mean over rows with a value and a weight >= 0.

    Falls back to the plain mean of those rows when their weights sum to 0,
    and to the mean of all present values when no row qualifies.
    """
    v, w = col_(value), col_(weight)
    ok = v.isNotNull() & w.isNotNull() & (w >= 0)
    wsum = F.sum(F.when(ok, w))
    weighted = F.sum(F.when(ok, v * w)) / F.when(wsum > 0, wsum)
    return F.coalesce(weighted, F.avg(F.when(ok, v)), F.avg(v))


def share_of(predicate: Column) -> Column:
    """Share of rows where predicate holds; every row counts in the denominator."""
    return F.avg(F.when(predicate, F.lit(1.0)).otherwise(F.lit(0.0)))
