"""Records of delimited text files whose quoted values may hold line breaks, read by many tasks.

A task that starts in the middle of a file cannot tell from its own lines
whether it is inside quotes. It depends on the number of quotes before, so a
first pass counts them for every part of every file. Later passes join the
lines of each record. Records that go on from one part into the next come out in
pieces, at most two for each part, which are put together at the end.

Quotes may only enclose values or stand doubled inside them, as in all files
written by `revscope.sources.delimited`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_FOUND = "file string, part long, place int, opens boolean, record string"


def records(spark: SparkSession, path: str) -> DataFrame:
    """(record): every record of the files but their headers and empty lines, without its last line break."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"), "value")
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum("quotes").alias("quotes")).select(
        "file", "part", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("inside"))
    # A row for each part is little, and this join leaves the lines in their order.
    found = lines.join(F.broadcast(parts), ["file", "part"]).select("file", "part", "inside", "quotes", "value").mapInArrow(_join_lines, _FOUND)
    whole = found.where("place is null").select("record")
    # Read again for the pieces, which are few: nothing but them is moved.
    pieces = found.where("place is not null")
    record = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file").orderBy("part", "place"))
    text = F.transform(F.array_sort(F.collect_list(F.struct("part", "place", "record"))), lambda p: p["record"])
    joined = pieces.withColumn("number", record).groupBy("file", "number").agg(F.array_join(text, "\n").alias("record"))
    return whole.union(joined.select("record")).where("record <> ''")


def _join_lines(batches):
    """Lines in order -> whole records, and pieces of those that lie in several parts (place 0 or 1 in theirs)."""
    at, inside, waiting, opens = None, 0, [], False

    def rest():
        return [(*at, int(opens), opens, "\n".join(waiting))] if waiting else []

    for batch in batches:
        file, part = batch.column("file"), batch.column("part").to_numpy()
        names = file.dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero(np.diff(part, prepend=-1) | np.diff(names, prepend=-1)).tolist() if len(batch) else []
        for low, high in zip(cuts, [*cuts[1:], len(batch)]):
            here, out, first = (file[low].as_py(), int(part[low])), [], False
            if here != at:
                out += rest()
                at, inside, waiting, opens, first = here, batch.column("inside")[low].as_py(), [], False, part[low] == 0
            lines = batch.column("value").slice(low, high - low)
            after = (inside + np.cumsum(batch.column("quotes").to_numpy()[low:high])) % 2
            before = np.concatenate([[inside], after[:-1]])
            alone = (before == 0) & (after == 0)
            for i in np.flatnonzero(~alone).tolist():
                if before[i] == 0:
                    waiting, opens = [], True
                waiting.append(lines[i].as_py())
                if after[i] == 0:
                    out.append((None, None, None, None, "\n".join(waiting)) if opens else (*at, 0, False, "\n".join(waiting)))
                    waiting, opens = [], False
            inside = int(after[-1])
            if first:
                alone[0] = False
            single = lines.filter(pa.array(alone))
            yield _found(out)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(single), t) for t in (pa.string(), pa.int64(), pa.int32(), pa.bool_())] + [single],
                                             ["file", "part", "place", "opens", "record"])
    yield _found(rest())


def _found(rows):
    types = (pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["file", "part", "place", "opens", "record"])
