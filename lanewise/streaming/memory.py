"""Per-vehicle state storage for streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.joins import with_keys_of
from lanewise.sinks.batches import ChangeLog
from lanewise.sources.tables import column_names
from lanewise.storage import materialize
from lanewise.streaming.job import Feed


def _get_latest_state(versions: DataFrame) -> DataFrame:
    return versions.groupBy("vid").agg(
        F.max("batch_id").alias("batch_id"), F.max_by("rows", "batch_id").alias("rows")
    )


class VehicleStateStore:
    """Stores a few ``schema`` rows per vehicle. A batch shuffles and writes only its vehicles."""

    def __init__(self, feed: Feed, name: str, schema: str):
        self._columns = column_names(schema)
        log_schema = f"vid bigint, batch_id bigint, rows array<struct<{schema}>>"
        self._log = ChangeLog(
            feed.spark, feed.folder(name), log_schema, _get_latest_state
        )

    def recall(self, batch_id: int, batch: DataFrame | None = None) -> DataFrame:
        """Load ``vid`` and state from before ``batch_id``, for the vehicles in ``batch`` or all."""
        versions = self._log.before(batch_id)
        if batch is not None:
            versions = with_keys_of(batch, versions, ["vid"])
        state = _get_latest_state(versions).select("vid", F.inline("rows"))
        # Materialize because the state is read several times and each lookup would rescan the batch.
        return (
            state if batch is None or batch_id == 0 else materialize(state, "recalled")
        )

    def remember(self, state: DataFrame, batch_id: int) -> None:
        """Upsert the state of each vehicle in ``state``, replacing all of its previous rows."""
        packed = state.groupBy("vid").agg(
            F.collect_list(F.struct(*self._columns)).alias("rows")
        )
        self._log.append(packed.withColumn("batch_id", F.lit(batch_id)), batch_id)
