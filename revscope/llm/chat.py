"""Training examples from conversations: each assistant turn, with all turns before it as context.

Turns are written as

    [SYS]text[/SYS]   [INST]text[/INST]   text</s>   [ROLE]name[/ROLE]text[/TURN]

for system, user, assistant and other turns. A backslash goes before every
control string and backslash of a text, so the texts can be read back exactly.

An example is a prefix of its conversation that ends with one assistant turn,
and only that turn's text is trained on. Written out, the examples of a
conversation of n turns would repeat about n * n / 2 turns. So the formatted
turns are stored once, and each example as three places in the conversation's
text: it is text[0:end], of which [loss_start:loss_end] is trained on.
`example_texts` writes examples out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL = r"\\|\[/?(?:SYS|INST|ROLE|TURN)\]|</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def write_examples(turns: DataFrame, path: str, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> None:
    """Format all conversations and write the folders `turns` and `examples` under a new path.

    Turns go by number, then role and text where numbers are equal; repeated
    rows all stay. A null text or role is empty; a null turn number comes
    first; rows without a conversation form one of their own. A conversation
    without an assistant turn has no example. Other columns are not read. The
    turns of a conversation are sorted and numbered as a stream that can spill.
    """
    filled = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                          F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    head = F.concat(F.lit(OTHER[0]), escape(F.col("role")), F.lit(OTHER[1]))
    tail = F.lit(OTHER[2])
    for name, (start, end) in MARKS.items():
        head, tail = (F.when(F.col("role") == name, F.lit(x)).otherwise(y) for x, y in ((start, head), (end, tail)))
    in_order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    body = escape(F.col("text"))
    (filled.select("conversation", F.row_number().over(in_order).alias("place"), F.concat(head, body, tail).alias("formatted"),
                   F.sum(F.length(head) + F.length(body) + F.length(tail)).over(so_far).alias("end"))
     .write.parquet(f"{path}/turns"))
    written = turns.sparkSession.read.parquet(f"{path}/turns")
    close = len(MARKS["assistant"][1])
    (written.where(_is_reply(F.col("formatted")))
     .select("conversation", "place", (F.col("end") - F.length("formatted")).alias("loss_start"),
             (F.col("end") - close).alias("loss_end"), "end").write.parquet(f"{path}/examples"))


def _is_reply(formatted: Column) -> Column:
    starts = [m[0] for m in MARKS.values() if m[0]] + [OTHER[0]]
    return ~F.greatest(*(formatted.startswith(s) for s in starts))


def read_turns(spark: SparkSession, path: str) -> DataFrame:
    """(conversation, place, role, text, trained, formatted): the turns read back, and what is trained on in each.

    `trained` is the part of the turn's text that its example's loss covers, null without an example.
    """
    formatted = F.col("formatted")
    # Every escaped sign is covered up, so the first mark that is left closes the role.
    closing = F.instr(F.regexp_replace(formatted, r"(?s)\\.", "--"), OTHER[1])
    opened = len(OTHER[0])
    role = unescape(F.substring(formatted, F.lit(opened + 1), closing - opened - 1))
    start = closing - 1 + len(OTHER[1])
    end = F.lit(len(OTHER[2]))
    reply = _is_reply(formatted)
    for name, (head, tail) in MARKS.items():
        this = formatted.startswith(head) if head else reply
        role, start, end = (F.when(this, F.lit(x)).otherwise(y) for x, y in ((name, role), (len(head), start), (len(tail), end)))
    text = unescape(F.substring(formatted, start + 1, F.length(formatted) - start - end))
    turns, examples = (spark.read.parquet(f"{path}/{name}") for name in ("turns", "examples"))
    began = F.col("turns.end") - F.length(formatted)
    trained = unescape(F.substring(formatted, (F.col("loss_start") - began + 1).cast("int"),
                                   (F.col("loss_end") - F.col("loss_start")).cast("int")))
    same = F.col("turns.conversation").eqNullSafe(F.col("examples.conversation")) & (F.col("turns.place") == F.col("examples.place"))
    return turns.alias("turns").join(examples.alias("examples"), same, "left").select(
        "turns.conversation", "turns.place", role.alias("role"), text.alias("text"), trained.alias("trained"), "formatted")


def example_texts(spark: SparkSession, path: str, chosen: Column | None = None) -> DataFrame:
    """(conversation, place, text, loss_start, loss_end): examples written out, all or those that `chosen` keeps.

    Each text is as long as its conversation up to that place: choose examples of long conversations with care.
    """
    examples = spark.read.parquet(f"{path}/examples").withColumnRenamed("place", "last")
    examples = examples if chosen is None else examples.where(chosen)
    turns = spark.read.parquet(f"{path}/turns").select(F.col("conversation").alias("c"), "place", "formatted")
    parts = examples.join(turns, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("place") <= F.col("last")))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "formatted"))), lambda x: x["formatted"]), "")
    return (parts.groupBy("conversation", "last", "loss_start", "loss_end").agg(text.alias("text"))
            .select("conversation", F.col("last").alias("place"), "text", "loss_start", "loss_end"))


def running_digests(rows: DataFrame, key: str, order: str, texts: Sequence[str]) -> DataFrame:
    """(key, <text>_sha256, ...): for each key the SHA-256 of each text column's values in order, nulls left out.

    Rows stream through in sorted order, so a key may have any number of them.
    """
    kind = rows.schema[key].dataType.simpleString()

    def run(batches):
        last, sums, done = None, None, []

        def out():
            return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)

        for batch in batches:
            schema = pa.schema([batch.schema.field(0), *((n, pa.string()) for n in names[1:])])
            for value, *found in zip(*(c.to_pylist() for c in batch.columns)):
                if sums is None or value != last:
                    if sums is not None:
                        done.append([last, *(s.hexdigest() for s in sums)])
                    last, sums = value, [hashlib.sha256() for _ in texts]
                for total, text in zip(sums, found):
                    if text is not None:
                        total.update(text.encode())
            if done:
                yield out()
                done = []
        if sums is not None:
            done.append([last, *(s.hexdigest() for s in sums)])
            yield out()

    names = [key, *(f"{t}_sha256" for t in texts)]
    return (rows.select(key, order, *texts).repartition(key).sortWithinPartitions(key, order).select(key, *texts)
            .mapInArrow(run, ", ".join([f"`{key}` {kind}", *(f"`{n}` string" for n in names[1:])])))
