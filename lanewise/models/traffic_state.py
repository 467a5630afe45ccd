"""Compare each segment's speed with its baseline for the time of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.domain import CARRIAGEWAY_KEYS, SEGMENT_KEYS
from lanewise.functions.arithmetic import as_long
from lanewise.functions.clock import day_start, hour_of_day
from lanewise.functions.road import direction_sign
from lanewise.models.training import leave_one_day_out_mean

# Free-flow speed: the reference for deviations, and the default when there is no data.
OPEN_ROAD_SPEED = 65.0

_STRETCH_SEGMENTS = 5


def with_usual_speed(traffic: DataFrame, test_day: int) -> DataFrame:
    """Decompose ``mean_speed`` into baseline effects estimated from other days before ``test_day``.

    Three effects are subtracted in order: ``rush_effect`` per road stretch and hour across all
    expressways, ``local_effect`` for the same per expressway, and ``segment_effect`` per segment
    across all hours. ``surprise`` is the residual. ``mile`` increases in the direction of travel.
    """
    effects = {
        "rush_effect": (["dir", "stretch", "hour_of_day"], 10),
        "local_effect": ([*CARRIAGEWAY_KEYS, "stretch", "hour_of_day"], 20),
        "segment_effect": (SEGMENT_KEYS, 10),
    }
    traffic = traffic.select(
        "*",
        day_start("slot_start"),
        hour_of_day("slot_start"),
        F.floor(F.col("seg") / _STRETCH_SEGMENTS).alias("stretch"),
        (as_long("seg") * F.coalesce(direction_sign(), F.lit(1))).alias("mile"),
        (F.col("slot_start") < test_day).alias("is_training"),
        (F.col("mean_speed") - OPEN_ROAD_SPEED).alias("surprise"),
    )
    for name, (keys, prior_weight) in effects.items():
        traffic = traffic.withColumn(
            name, leave_one_day_out_mean(F.col("surprise"), keys, prior_weight)
        )
        traffic = traffic.withColumn("surprise", F.col("surprise") - F.col(name))
    return traffic
