"""Service status as 0/1 gauges, named as the status script exports them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gauge_name(service: Column) -> Column:
    """``kafka-server`` becomes ``kafka_server_up``."""
    return F.concat(F.translate(service, "-", "_"), F.lit("_up"))


def gauge_value(state: Column) -> Column:
    """1 when the state is exactly ``active``; 0 otherwise, a null state included."""
    return F.when(state == "active", F.lit(1)).otherwise(F.lit(0))
