"""Tables that a stream stores batch by batch, with stored batches merged from time to time.

Each micro-batch writes a folder of its own, ``batch_id=7``, and replaces it if
the batch is replayed. A merge combines the last merged folder and all newer
batches into ``through=7`` beside them, which from then on stands for every
batch up to 7. A folder counts only once Spark has marked it complete. So a
merge that stopped half-way has no effect, the next one repeats its work, and
a replayed batch that was merged already isn't counted again.

A reader settles on its folders when it begins. They stay for ``KEPT_MERGES``
further merges, and then those that this process wrote are removed. Folders
of earlier processes are left alone; :func:`unused_folders` names them for
whoever looks after the storage.

A table belongs to one stream checkpoint, and one merge runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Merges that a reader can outlast.
KEPT_MERGES = 2
#: Newer batches that start a merge.
MERGE_EVERY = 60

_written: set[str] = set()  # folders that this process wrote


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _complete(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of the complete folders ``name=n`` in ``path``, in order."""
    fs, pattern = _file_system(spark, f"{path}/{name}=*/_SUCCESS")
    return sorted(int(s.getPath().getParent().getName().removeprefix(f"{name}=")) for s in fs.globStatus(pattern) or [])


def _batch(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _merged(path: str, through: int) -> str:
    return f"{path}_merged/through={through}"


def _write(rows: DataFrame, folder: str) -> None:
    _written.add(folder)
    rows.write.mode("overwrite").parquet(folder)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Stores one batch's rows, in place of an earlier try of the same batch."""
    _write(rows, _batch(path, batch_id))


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(_batch(path, batch_id))


def _newer(spark: SparkSession, path: str) -> tuple[int | None, list[int]]:
    """The last merged batch, and the complete batches after it."""
    through = max(_complete(spark, f"{path}_merged", "through"), default=None)
    return through, [n for n in _complete(spark, path, "batch_id") if through is None or n > through]


def read_batches(spark: SparkSession, path: str, last_batch: int | None = None) -> DataFrame:
    """The rows of all complete batches, or of those up to ``last_batch``, with their ``batch_id``; merged ones as they were combined."""
    through, newer = _newer(spark, path)
    if last_batch is not None:
        if through is not None and through > last_batch:
            raise ValueError(f"batches up to {through} are merged, so those up to {last_batch} can't be read alone")
        newer = [n for n in newer if n <= last_batch]
    parts = []
    if newer:
        rows = spark.read.option("basePath", path).parquet(*[_batch(path, n) for n in newer])
        parts.append(rows.withColumn("batch_id", F.col("batch_id").cast("long")))
    if through is not None:
        parts.append(spark.read.parquet(_merged(path, through)))
    if not parts:
        raise FileNotFoundError(f"no complete batch at {path}")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def unused_folders(spark: SparkSession, path: str, kept_merges: int = KEPT_MERGES) -> list[str]:
    """Folders that no reader uses any more, except one that began over ``kept_merges`` merges ago."""
    merges = _complete(spark, f"{path}_merged", "through")
    if len(merges) <= kept_merges:
        return []
    oldest = merges[-1 - kept_merges]
    return ([_merged(path, n) for n in merges if n < oldest]
            + [_batch(path, n) for n in _complete(spark, path, "batch_id") if n <= oldest])


def merge_batches(spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame], at_least: int = 1,
                  kept_merges: int = KEPT_MERGES) -> bool:
    """Merges the stored batches if ``at_least`` so many are new, and says whether it did.

    ``combine`` gets rows as :func:`read_batches` gives them and returns fewer with the same columns and the same meaning.
    """
    _, newer = _newer(spark, path)
    if len(newer) < max(1, at_least):
        return False
    _write(combine(read_batches(spark, path, newer[-1])), _merged(path, newer[-1]))
    for folder in unused_folders(spark, path, kept_merges):
        if folder in _written:
            fs, target = _file_system(spark, folder)
            fs.delete(target, True)
            _written.discard(folder)
    return True
