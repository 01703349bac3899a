"""Column helpers: lookups, ids, dates, hashing and array scaling.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Element symbols and their atomic numbers, used as the atom kind code.
ELEMENT_CODES = {"H": 1, "C": 6, "N": 7, "O": 8, "F": 9}

# Coupling types: the number of feature slots (endpoints included) per type.
TYPE_WIDTHS = {"1JHC": 10, "1JHN": 7, "2JHC": 9, "2JHH": 9, "2JHN": 9,
               "3JHC": 9, "3JHH": 10, "3JHN": 10}

# Coupling types: the numeric code used as a model feature.
TYPE_CODES = {"1JHC": 0, "2JHH": 1, "1JHN": 2, "2JHN": 3, "2JHC": 4,
              "3JHH": 5, "3JHC": 6, "3JHN": 7}

COUPLING_TYPES = sorted(TYPE_WIDTHS)

# Reference date for the number of days a restaurant has been open.
OPENING_ANCHOR = "2015-04-27"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Recode values through a fixed map; unlisted values give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), col_of(c))
    return found if default is None else F.coalesce(found, F.lit(default))


def normalized_symbol(c: str | Column) -> Column:
    """An element symbol with surrounding white space removed, upper-cased."""
    return F.upper(F.trim(col_of(c)))


def element_code(c: str | Column, default: int | None = 0) -> Column:
    """Atomic number of a (possibly untidy) element symbol."""
    return lookup(normalized_symbol(c), ELEMENT_CODES, default)


def strip_prefix_id(c: str | Column, prefix: str) -> Column:
    """``'molgen_000123'`` with prefix ``'molgen_'`` gives 123; NULL unless only digits are left."""
    rest = F.replace(col_of(c), F.lit(prefix), F.lit(""))
    return F.when(rest.rlike(r"\A[0-9]+\z"), rest).try_cast("int")


def suffix_id(c: str | Column, digits: int = 6) -> Column:
    """The last ``digits`` characters of a name as an integer."""
    return F.substring(col_of(c), -digits, digits).try_cast("int")


def parse_date(c: str | Column, formats: Sequence[str] = ("MM/dd/yyyy", "yyyy-MM-dd")) -> Column:
    """Parse a date written in any of ``formats``; unreadable text gives NULL."""
    text = F.trim(col_of(c))
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def days_to_anchor(c: str | Column, anchor: str = OPENING_ANCHOR) -> Column:
    """Signed days from a date to the anchor date (negative after it)."""
    return F.datediff(F.to_date(F.lit(anchor)), col_of(c))


def log_target(c: str | Column) -> Column:
    """Natural log of a positive label; NULL for labels that are not positive."""
    v = col_of(c).cast("double")
    return F.when(v > 0, F.log(v))


def stable_hash(seed: int | str, key: str | Column) -> Column:
    """A portable uniform 60-bit hash of ``'<seed>:<key>'``.

    The first 15 hex digits of the MD5 digest, read as a non-negative long.
    It depends only on the seed and the key, never on partitioning or row
    order, so splits and samples built on it are reproducible anywhere.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


HASH_SPACE = 2 ** 60


def scale_array(c: str | Column, divisor: float = 256.0) -> Column:
    """Divide every element of a numeric array by ``divisor``."""
    return F.transform(col_of(c), lambda v: v.cast("double") / F.lit(divisor))


def family_size(siblings: str | Column, parents: str | Column) -> Column:
    return col_of(siblings) + col_of(parents) + F.lit(1)


def ceil_share(share: float, n: Column) -> Column:
    """``ceil(share * n)`` computed without binary rounding surprises."""
    return F.ceil(F.round(F.lit(share) * n, 9)).cast("long")
