"""Keep each key's newest rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str | list[str], ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the largest ``ts`` of their key; ties are all kept.

    Written as a max aggregate plus a semi-join on ``(key, ts)`` instead of a window:
    the aggregate combines map-side, and the join spreads one key's many fetches over
    tasks by timestamp, so a key holding a large share of the rows stays harmless.
    """
    keys = [key] if isinstance(key, str) else list(key)
    newest = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(newest, on=[*keys, ts], how="left_semi").select(*df.columns)
