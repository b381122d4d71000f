"""Amount parsing for uploaded text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific literal with an optional sign.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_amount(col: Column) -> Column:
    """A plain literal as it is; otherwise keep only digits, '.' and '-' and read what is left.

    '$1,200.50' is 1200.5, 'Rs. 500' is 0.5, '12d' is 12; '1.2.3', 'inf' and 'NaN' are null.
    """
    stripped = F.regexp_replace(col, r"[^0-9.\-]", "")
    return (F.when(col.rlike(PLAIN_NUMBER), col.try_cast("double"))
            .when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast("double")))
