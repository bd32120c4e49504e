"""Documents by ascending id, in ranges of about the same amount of text, one task each.

The ranges are cut by running sums over all documents, so they stay level however
ids and lengths are spread, and their number grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 32 << 20


def id_bounds(docs: DataFrame, range_bytes: int = RANGE_BYTES, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """The first id of each range but the first one, ascending.

    Only these and one sum per task reach the driver: a few bytes for each range.
    Rows with a null id don't count; equal ids always fall in one range.
    """
    sizes = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("size"))
    sizes = sizes.where("id is not null").repartitionByRange("id").sortWithinPartitions("id").withColumn("task", F.spark_partition_id()).checkpoint()
    totals = {r["task"]: r["size"] for r in sizes.groupBy("task").agg(F.sum("size").alias("size")).collect()}
    tasks = sorted(totals)
    before = dict(zip(tasks, np.cumsum([0, *(totals[t] for t in tasks)]).tolist()))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = None
        for batch in batches:
            if batch.num_rows:
                running = before[batch["task"][0].as_py()] if running is None else running
                size = batch["size"].to_numpy()
                found, first = np.unique((running + np.cumsum(size) - size) // range_bytes, return_index=True)
                running += int(size.sum())
                yield pa.record_batch({"range": found, "id": batch["id"].take(pa.array(first))})

    firsts = sizes.mapInArrow(cut, "range long, id long").where("range > 0").groupBy("range").agg(F.min("id").alias("id"))
    return np.unique(np.array([r["id"] for r in firsts.collect()], np.int64))
