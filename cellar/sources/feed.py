"""The segmentation feed and the example load query over it.

The standard load takes the monthly segmentation snapshot, keeps one segment
code, joins the four key parts into a composite row key and renames the
columns to the qualifier names the target table uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.keys import composite_key
from cellar.schema import FEED_QUALIFIERS, KEY_PARTS, KEY_SEPARATOR, QUALIFIERS, ROWKEY


def with_composite_key(feed: DataFrame, key: str = ROWKEY) -> DataFrame:
    """The feed with its composite row key added as ``key``."""
    return feed.withColumn(key, composite_key(KEY_PARTS, KEY_SEPARATOR))


def segment_extract(feed: DataFrame, segment: str | None = "2", key: str = ROWKEY) -> DataFrame:
    """Rows of one segment code, keyed and renamed to qualifiers.

    The segment code must match exactly (``' 2'`` and ``'02'`` do not), so
    the filter reaches the Parquet scan as a pushed equality.  Repeated rows
    stay repeated; values are not changed.  Columns: ``key`` and the qualifiers
    in name order.
    """
    rows = feed if segment is None else feed.where(F.col("cod_segmentacao_im") == F.lit(segment))
    by_qualifier = {q: c for c, q in FEED_QUALIFIERS.items()}
    return rows.select(
        composite_key(KEY_PARTS, KEY_SEPARATOR).alias(key),
        *[F.col(by_qualifier[q]).alias(q) for q in QUALIFIERS],
    )
