"""Regional trending searches on Spark.

From a table or stream of geo-tagged search events the package assigns every
search to a geohash cell, drops repeated searches inside cell-wide dedup
epochs, counts keywords over sliding event-time windows, scores each count
against an exponential moving average of longer windows, and publishes a
ranked list per cell that marks each keyword as new, up, down or unchanged.

Batch jobs use the DataFrame API; live jobs use Structured Streaming.
"""

from geotrend.config import TrendParams

__all__ = ["TrendParams"]
