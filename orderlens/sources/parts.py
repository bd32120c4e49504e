"""Order tables kept in parts by a hash of the order id, so that a merge rewrites only the parts it touches.

Every merge adds a folder with the new contents of the parts that it changed.  A
part's rows are those of the newest complete merge that holds it: a merge counts
as a whole once Spark has marked its folder, and one that stopped halfway is
never read.  Nothing is overwritten, so readers of older contents are not
disturbed; folders whose parts all have newer contents can be deleted at any
quiet time.  One writer at a time merges into a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.session import prunable_timestamps

PARTS = 256
_MERGE = re.compile(r"merge-(\d+)-of-(\d+)-[0-9a-f]{32}$")


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on any storage that Spark reaches."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().toString() for status in found)


def complete_merges(spark: SparkSession, path: str) -> dict[int, tuple[int, str]]:
    """Number of parts and folder of each complete merge, by merge number."""
    folders = [mark.rpartition("/")[0] for mark in list_paths(spark, f"{path.rstrip('/')}/merge-*/_SUCCESS")]
    named = [(_MERGE.search(folder), folder) for folder in folders]
    return {int(name[1]): (int(name[2]), folder) for name, folder in reversed(named) if name}


def part_count(spark: SparkSession, path: str) -> int:
    """Into how many parts the table at ``path`` is divided."""
    merges = complete_merges(spark, path)
    if not merges:
        raise FileNotFoundError(f"no table with parts at {path}")
    return merges[min(merges)][0]


def part_of(order_id: str | Column, parts: int) -> Column:
    """The part that an order id belongs to."""
    return F.pmod(F.xxhash64(order_id), F.lit(parts)).cast("int")


def touched_parts(ids: DataFrame, parts: int) -> list[int]:
    """Parts that hold any of the ids in the column ``order_id``: at most ``parts`` numbers."""
    return sorted(r[0] for r in ids.select(part_of("order_id", parts)).distinct().collect())


def part_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Where the current rows of each part lie; parts without rows are missing."""
    merges = complete_merges(spark, path)
    number = {folder: n for n, (_, folder) in merges.items()}
    found: dict[int, tuple[int, str]] = {}
    for folder in list_paths(spark, f"{path.rstrip('/')}/merge-*/part=*"):
        merge, _, part = folder.rpartition("/part=")
        if merge in number:
            found[int(part)] = max(found.get(int(part), (-1, "")), (number[merge], folder))
    return {part: folder for part, (_, folder) in found.items()}


def read_parts(spark: SparkSession, path: str, schema: StructType, parts: Iterable[int] | None = None) -> DataFrame:
    """Current rows of the table, or of some of its parts."""
    folders = part_folders(spark, path)
    chosen = folders.values() if parts is None else [folders[p] for p in parts if p in folders]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, path: str, parts: int, number: int) -> None:
    """Write the whole new contents of some parts as merge ``number``; later numbers count before earlier ones."""
    rows = rows.withColumn("part", part_of("order_id", parts))
    with prunable_timestamps(rows.sparkSession):
        # Adaptive execution joins small parts in one task and divides large ones.
        rows.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(
            f"{path.rstrip('/')}/merge-{number:08d}-of-{parts}-{uuid.uuid4().hex}"
        )
