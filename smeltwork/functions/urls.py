"""URL builders for monthly release notes pages and their sections."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def page_url(base_url: Column, month: Column) -> Column:
    """Build a monthly page URL, such as `base/2025/march`. The base URL is not normalized."""
    return F.concat(base_url, F.lower(F.date_format(month, "/yyyy/MMMM")))


def section_url(url: Column, anchor: Column) -> Column:
    """Append a section anchor to a page URL."""
    return F.concat(url, F.lit("#"), anchor)
