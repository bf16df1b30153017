"""String helpers for missing values, casing, zip codes, lengths and fingerprints."""

from collections.abc import Sequence
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in raw fields. Matching is exact and case-sensitive.
MISSING_TOKENS = (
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

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
# Matches any uncased character except a space. The first class is a fast path for ASCII text.
_UNCASED = f"[[^{ascii_letters} ]&&[^{_CASED}]]"
_WORD_BREAK = "\0 "


def null_if_missing(col_name: str) -> Column:
    """Replace missing-value tokens in a string column with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return F.expr(f"CASE WHEN `{col_name}` NOT IN ({tokens}) THEN `{col_name}` END")


def title_case(text: Column) -> Column:
    """Capitalise each run of cased letters: ``COOK'S 5TH`` becomes ``Cook'S 5Th``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted after each non-space
    uncased character. An uncased NUL prefix distinguishes these from spaces in the input.
    """
    capitalised = F.initcap(F.regexp_replace(text, _UNCASED, f"$0{_WORD_BREAK}"))
    return F.replace(capitalised, F.lit(_WORD_BREAK))


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name for matching across records."""
    return F.trim(F.lower(name))


def strip_float_artifacts(code: Column) -> Column:
    """Remove every ``.0``, an artifact of tools that parse codes as floats."""
    return F.replace(code, F.lit(".0"), F.lit(""))


def stored_length(text: Column) -> Column:
    """Count the code points subject to a column's length limit, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def words(text: Column) -> Column:
    """Tokenize text into case-folded words, also splitting between cased and uncased scripts."""
    return F.regexp_extract_all(
        F.lower(F.upper(text)), F.lit(r"[\p{Ll}\p{M}]+|[\p{Lo}\p{M}]+"), 0
    )


def most_frequent(value: str, count: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by lowest value."""
    return F.min(
        F.when(F.isnotnull(value), F.struct((-F.col(count)).alias("_order"), value))
    )[value]


def fingerprint(col_names: Sequence[str]) -> Column:
    """Return the first 16 bytes of a SHA-256 hash of string columns, for comparing rows.

    Lengths are included so that nulls and commas cannot make column boundaries ambiguous.
    The probability of any collision among a trillion rows is about one in 10**15.
    """
    quoted = [f"`{name}`" for name in col_names]
    lengths = [f"coalesce(octet_length({column}), -1)" for column in quoted]
    return F.expr(
        f"unhex(left(sha2(concat_ws(',', {', '.join(lengths + quoted)}), 256), 32))"
    )
