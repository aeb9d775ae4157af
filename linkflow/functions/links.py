"""Names of road links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def link_name(link: Column) -> Column:
    """The link that a value means: a few are padded or written in upper case."""
    return F.lower(F.trim(link))
