"""Extract the data year from a source file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrangle.schema import FeedSpec


def file_year(file_name: Column | str, feed: FeedSpec) -> Column:
    """Return the data year, or null if the name lacks four digits at the feed's year position."""
    digits = F.substring(file_name, -feed.year_from_end, 4)
    has_year = (F.length(file_name) >= feed.year_from_end) & digits.rlike("^[0-9]{4}")
    return F.when(has_year, digits.try_cast("int") + feed.year_offset).cast("smallint")
