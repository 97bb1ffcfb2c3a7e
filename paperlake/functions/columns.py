"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never cross into Python. None depends on session settings such as
ANSI mode, the time-parser policy or the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A published timestamp is accepted when, after optional leading white space, it starts
# with year-month-dayThour:minute:second and a literal Z. Fields may be unpadded and
# trailing text is allowed; offsets, fractions and bare dates are rejected.
PUBLISHED_STAMP = r"^\s*(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})Z"
PUBLISHED_FORMAT = "yyyy-M-d'T'H:m:s"


def clean_text(c: Column) -> Column:
    """Each run of LF, CR or TAB becomes one space, then spaces are trimmed at both ends.

    Interior runs of ordinary spaces are kept, because the paper id hashes this text.
    """
    return F.trim(F.regexp_replace(c, r"[\n\r\t]+", " "))


def parse_publish_date(c: Column) -> Column:
    """Calendar date of a published timestamp, or NULL when it does not parse.

    The time of day is dropped and the Z is literal, so no time-zone shift happens.
    Impossible days such as 30 February give NULL.
    """
    stamp = F.regexp_extract(c, PUBLISHED_STAMP, 1)
    return F.try_to_date(F.nullif(stamp, F.lit("")), PUBLISHED_FORMAT)


def split_authors(c: Column) -> Column:
    """Split a byline at each comma and the white space after it, keeping empty pieces."""
    return F.split(c, r",\s*")


def word_count(c: Column) -> Column:
    """Pieces of the text split at white-space runs; the empty string counts as one."""
    return F.array_size(F.split(c, r"\s+"))


def paper_id(c: Column) -> Column:
    """Lower-case hex SHA-256 of the cleaned title (UTF-8)."""
    return F.sha2(c, 256)


def date_key(c: Column) -> Column:
    """The yyyyMMdd integer of a date."""
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def key_year(k: Column) -> Column:
    """Year of a yyyyMMdd key."""
    return F.floor(k / 10000).cast("int")


def key_month(k: Column) -> Column:
    """Month of a yyyyMMdd key."""
    return F.pmod(F.floor(k / 100), F.lit(100)).cast("int")


def key_month_start(k: Column) -> Column:
    """First day of the month of a yyyyMMdd key (built from the key, valid or not)."""
    return F.make_date(key_year(k), key_month(k), F.lit(1))


def trimmed_names(arr: Column) -> Column:
    """Author names of an array: each trimmed of spaces, empty and NULL ones removed."""
    return F.filter(F.transform(arr, lambda x: F.trim(x)), lambda x: x.isNotNull() & (x != ""))


def unwrap_text(c: Column) -> Column:
    """Strip Unicode white space at both ends, then turn each LF into one space."""
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")
    return F.translate(stripped, "\n", " ")


def join_names(names: Column) -> Column:
    """Names in feed order joined with ', '; no names gives ''."""
    return F.coalesce(F.array_join(names, ", "), F.lit(""))


def last_pdf_href(links: Column) -> Column:
    """The href of the last link titled exactly 'pdf', or ''."""
    pdfs = F.filter(links, lambda link: link["_title"] == "pdf")
    return F.coalesce(F.try_element_at(pdfs, F.lit(-1))["_href"], F.lit(""))
