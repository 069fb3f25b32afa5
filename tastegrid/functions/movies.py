"""Column expressions for movie catalog fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.sources.schemas import GENRES

MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
RELEASE_DATE_PATTERN = r"\A([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})\z"


def genre_bits() -> Column:
    """Encode a catalog row's genre flags as a bitmask, where bit ``i`` represents ``GENRES[i]``."""
    return F.expr(
        " | ".join(
            f"if(genre_{genre} = 1, {1 << bit}, 0)" for bit, genre in enumerate(GENRES)
        )
    )


def genre_names(bitmask: Column) -> Column:
    """Decode a ``genre_bits`` bitmask into an array of genre names."""
    return F.filter(F.lit(list(GENRES)), lambda _, bit: F.getbit(bitmask, bit) == 1)


def parse_release_date(text: Column) -> Column:
    """Parse a date such as ``4-Feb-1971`` (case-insensitive), returning null if it is invalid."""
    day, month, year = (
        F.regexp_extract(text, RELEASE_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month_number = F.array_position(F.lit(MONTHS), F.lower(month))
    return F.when(
        year > "0000", F.concat_ws("-", year, month_number, day).try_cast("date")
    )


def title_key(title: Column) -> Column:
    """Normalise a title by trimming, collapsing repeated spaces and lowercasing."""
    return F.lower(F.regexp_replace(F.trim(title), " +", " "))
