"""fleetlake: vehicle and road-sensor telemetry on Spark.

Ingests five sensor feeds (vehicle, GPS, traffic camera, weather, emergency)
from a topic log into a checkpointed Parquet lake, aligns them by event time,
tracks journeys, audits delivery and loads warehouse tables, all as
DataFrame jobs that Catalyst plans and the cluster runs.
"""

from .feeds import FEEDS, Feed, feed

__all__ = ["FEEDS", "Feed", "feed"]
__version__ = "0.1.0"
