"""Text functions that treat only ASCII characters specially."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves all other letters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def strip_ascii(text: Column) -> Column:
    """The text without white space at both ends."""
    return F.btrim(text, F.lit(SPACES))
