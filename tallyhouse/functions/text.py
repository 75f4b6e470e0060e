"""Text expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this never makes distinct non-ASCII characters collide."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
