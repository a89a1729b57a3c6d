"""Small builders shared by the tests."""

from __future__ import annotations

import datetime

from clientflow.schemas import BRONZE

LOADED = datetime.datetime(2026, 2, 1, 3, 0, 0)


def bronze_rows(spark, rows, source_file="sample.csv", received_at=LOADED):
    """Raw rows from tuples of the eight text columns; lines numbered from 2."""
    data = [tuple(r) + (source_file, i + 2, received_at) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, BRONZE)


def gold_rows(spark, rows):
    """Gold rows from (client, month, reg, active) tuples; money columns zero."""
    from decimal import Decimal

    from clientflow.schemas import GOLD

    z = Decimal("0.00")
    return spark.createDataFrame([(c, m, r, z, z, z, z, a) for c, m, r, a in rows], GOLD)


def as_set(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()} if cols else {tuple(r) for r in df.collect()}
