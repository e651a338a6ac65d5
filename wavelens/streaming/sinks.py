"""A changelog sink for streaming aggregates, and reading its latest state.

The changelog (``changes``) and the stream's checkpoint (``checkpoint``) lie in one
folder, since neither is of use without the other.

Each micro-batch writes the rows it updated into its own ``epoch=N`` folder,
overwriting that folder if the batch is replayed after a failure, so a replay
never duplicates rows. The current state of a key is its row from the highest
epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def changelog_writer(path: str, report: Callable[[int], None] | None = None):
    """A ``foreachBatch`` function appending each epoch's updated rows under ``path``, then calling ``report`` with its number."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")
        if report is not None:
            report(epoch_id)

    return write


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return False
    return True


def update_changelog(counts: DataFrame, folder: str, report: Callable[[int], None] | None = None) -> None:
    """Runs the streaming aggregate ``counts`` over all new input and appends its changes to the changelog in ``folder``.

    ``report`` is called after each batch, and again if the batch is repeated after a stop.

    Fails when only the checkpoint or only the changelog is there: going on would lose rows or mix
    old counts with new ones. Remove what is left of the folder to count from the beginning.
    """
    spark, changes, checkpoint = counts.sparkSession, f"{folder}/changes", f"{folder}/checkpoint"
    logged, begun, committed = (_exists(spark, p) for p in (changes, f"{checkpoint}/metadata", f"{checkpoint}/commits/*"))
    if committed and not logged:
        raise RuntimeError(f"the stream's checkpoint {checkpoint} has no changelog {changes}")
    if logged and not begun:
        raise RuntimeError(f"the changelog {changes} has no checkpoint {checkpoint}")
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(changes, report))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest row of every key in the changelog in ``path`` (``schema`` gives the columns when nothing has arrived yet)."""
    try:
        log = spark.read.parquet(f"{path}/changes")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Unable to infer schema" not in str(e):
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
