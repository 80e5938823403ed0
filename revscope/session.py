"""Where jobs keep lineage cuts, saved models and streaming progress.

Jobs write intermediate tables, models and streaming checkpoints under the
shared folder the cluster names in `spark.checkpoint.dir`. A local session
without that setting gets a fresh folder of its own; a cluster session without
it is an error, since a machine-local folder would not survive losing an
executor.
"""

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; set it to a shared folder the executors can reach")
        root = tempfile.mkdtemp(prefix="revscope-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, so reruns resume in place.

    The library version is part of the key: a new version, whose state or
    outputs may be laid out differently, starts afresh instead of resuming
    from an older version's checkpoint.
    """
    from revscope import __version__
    tag = hashlib.sha1("\x00".join((__version__,) + inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}/{tag}"
