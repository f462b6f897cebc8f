"""Symbol expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_symbol(col: Column) -> Column:
    """Trim spaces and tabs at both ends and upper-case; nothing else.

    Full-width letters and other Unicode variants are left alone on purpose,
    so ``ＡＢＣ`` does not match ``ABC``.
    """
    return F.upper(F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
