"""Where the ledger keeps its tables.

A :class:`Warehouse` is a folder on shared storage holding the detail layer
(``ds``), the marts (``dm``), the logs, the quarantine of rejected lines and a
staging area. By default it lives under the folder the cluster names in
``spark.checkpoint.dir``; ``spark.ledgerbook.warehouse`` overrides that.

A table without partitions has two slots, of which a numbered commit record names
the current one. Other tables are Parquet folders partitioned by their period column. A refresh
overwrites exactly the periods it covers: periods with rows by dynamic partition
overwrite, which puts new files in place only once all are written, and periods
left empty by a static overwrite of that one partition, so stale rows never survive.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.ledgerbook.warehouse"
#: Name of a commit record before its number; readers of Parquet folders skip such names.
COMMIT = "_commit-"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a local session without one gets its own folder; a cluster session
    must name shared storage in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            root = sc_dir
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        root = tempfile.mkdtemp(prefix="ledgerbook-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_fs(spark, path)
    return fs.exists(p)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created."""
    p, fs = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def side_by_side(work: Callable[[str], object], tables: list[str], parallel: bool = True) -> list:
    """The results of ``work`` on each table; Spark runs their jobs at the same time."""
    with ThreadPoolExecutor(max_workers=max(len(tables), 1) if parallel else 1) as pool:
        return list(pool.map(work, tables))


class Warehouse:
    """Tables of one ledger: detail layer, marts, logs, quarantine, staging."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]
        self._staged: list[str] = []

    @classmethod
    def for_input(cls, spark: SparkSession, input_dir: str) -> "Warehouse":
        """The warehouse of one input folder.

        With ``spark.ledgerbook.warehouse`` set, tables live in a folder under
        it named for the input, and reruns update them in place. Without it, a
        job works in a fresh folder under the session's checkpoint folder, so
        one-off runs never see tables left by other runs."""
        folder, fs = _hadoop_fs(spark, input_dir)
        tag = hashlib.sha1(fs.makeQualified(folder).toString().encode()).hexdigest()[:12]
        base = spark.conf.get(WAREHOUSE_CONF, None)
        ckpt = checkpoint_root(spark)
        if base:
            return cls(spark, f"{base.rstrip('/')}/{tag}")
        return cls(spark, f"{ckpt}/ledgerbook/{tag}-{uuid.uuid4().hex[:12]}")

    def handle(self) -> "Warehouse":
        """The same tables and run, with staged copies of its own to release."""
        other = Warehouse(self.spark, self.root)
        other.run_id = self.run_id
        return other

    # ------------------------------------------------------------ paths
    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _slots(self, layer: str, name: str) -> list[str]:
        return [f"{self.table_path(layer, name)}/slot-{s}" for s in "ab"]

    def _commit(self, slot: str) -> int:
        """The number of the commit record in a slot; 0 for a complete slot without one, -1 for none at all."""
        folder, fs = _hadoop_fs(self.spark, slot)
        if not fs.exists(folder):
            return -1
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        numbers = [int(n.removeprefix(COMMIT)) for n in names if n.startswith(COMMIT)]
        return max(numbers, default=0 if "_SUCCESS" in names else -1)

    def live_path(self, layer: str, name: str) -> str:
        """Where the rows of a table are: the slot with the latest commit
        record, or the table's own folder if it has no complete slot."""
        number, slot = max((self._commit(slot), slot) for slot in self._slots(layer, name))
        return slot if number >= 0 else self.table_path(layer, name)

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def new_stage_path(self) -> str:
        p = f"{self.root}/_staging/{self.run_id}-{uuid.uuid4().hex[:8]}"
        self._staged.append(p)
        return p

    def release_staging(self) -> None:
        """Drop staging folders this warehouse object wrote."""
        while self._staged:
            _remove_own(self.spark, self._staged.pop())

    # ------------------------------------------------------------ I/O
    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back.

        The result no longer depends on the tables ``df`` was computed from,
        so it can safely replace rows of those same tables."""
        p = self.new_stage_path()
        df.write.mode("overwrite").parquet(p)
        return self.spark.read.schema(df.schema).parquet(p)

    def read(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        p = self.live_path(layer, name)
        if not path_exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(p)

    def overwrite(self, layer: str, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace a whole table.

        A table without partitions has two slots. The new rows go to the one
        that isn't read, and count once the commit record is there. So a write
        that fails leaves the table as it was."""
        if partition_by:
            df = rebalanced(df, partition_by)
            df.write.mode("overwrite").partitionBy(partition_by).parquet(self.table_path(layer, name))
        else:
            used = self.live_path(layer, name)
            free = next(s for s in self._slots(layer, name) if s != used)
            number = self._commit(used) + 1 if used != self.table_path(layer, name) else 1
            df.write.mode("overwrite").parquet(free)
            record, fs = _hadoop_fs(self.spark, f"{free}/{COMMIT}{number}")
            fs.create(record).close()

    def clear(self, layer: str, name: str, schema: T.StructType, partition_by: str | None = None) -> None:
        """Empty a table, keeping its schema."""
        self.overwrite(layer, name, self.spark.createDataFrame([], schema), partition_by)

    def create_if_absent(self, layer: str, name: str, schema: T.StructType, partition_by: str | None = None) -> None:
        """Create an empty table with this schema unless the table exists; an
        existing table is left alone."""
        if not path_exists(self.spark, self.table_path(layer, name)):
            self.clear(layer, name, schema, partition_by)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.table_path(layer, name))

    def replace_periods(
        self,
        layer: str,
        name: str,
        rows: DataFrame,
        period_col: str,
        periods: list[dt.date],
        gathered: bool = False,
    ) -> int:
        """Make the table hold exactly ``rows`` for the given periods; returns their number.

        ``rows`` must only hold rows of those periods, and may be computed from
        the table itself. Other periods are left as they are. ``gathered`` rows
        already lie in few tasks per period, and aren't shuffled again."""
        path = self.table_path(layer, name)
        seen = Observation()
        # Observed after the exchange: adaptive execution drops what lies below an empty one.
        counted = (rows if gathered else rebalanced(rows, period_col)).observe(seen, F.count("*").alias("rows"), F.collect_set(period_col).alias("present"))
        (
            counted.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(period_col)
            .parquet(path)
        )
        present = set(seen.get["present"] or ())  # bounded by the number of periods, not by the data
        empty_schema = T.StructType([f for f in rows.schema.fields if f.name != period_col])
        empty = self.spark.createDataFrame([], empty_schema)
        for p in sorted(set(periods) - present):
            period = f"{path}/{period_col}={p.isoformat()}"
            if path_exists(self.spark, period):  # else there is nothing to clear
                empty.write.mode("overwrite").parquet(period)
        return seen.get["rows"] or 0


def rebalanced(df: DataFrame, partition_col: str) -> DataFrame:
    """Gather each period's rows into few tasks before a partitioned write.

    The rebalance exchange lets adaptive execution size the output: small
    periods share a task and a large period is split over several tasks, so a
    write produces a few files per period of a sensible size instead of one
    file per (task, period) pair."""
    return df.hint("rebalance", partition_col)
