"""Layered Parquet tables of one shop: raw, staging, marts, checks and state.

Every write of a table goes to a new version folder
(``<root>/<layer>/<name>/v<time>-<random>``) through Spark's normal commit
protocol; the table's current contents are its newest *committed* version
(the one with the newest name that has a ``_SUCCESS`` marker). That gives
what plain ``mode("overwrite")`` on one folder does not:

* a job can compute a table's next state from its current state without
  Spark refusing to overwrite a path it is reading;
* a job that dies half-way leaves the previous version current, so a rerun
  or a resumed run starts from a consistent table, and readers never see a
  half-written table;
* nothing is ever deleted or rewritten in place. Old versions stay until the
  storage's own retention rules remove them.

A version can also be made of parts: folders of its own and folders of earlier
versions that it shares. Then an append writes only the new rows, and a change to
one month writes only that month. Retention has to spare what current versions share.

A version may carry a short label (``tag``), written into the version folder
before its data, so the label becomes visible in the same commit as the data.
There is no Delta or Iceberg jar in the target environment; this is the
smallest layout that keeps replaces safe on any Hadoop-compatible store.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid
import warnings
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAKE_ROOT_CONF = "orderlake.lake.root"
_TAG_FILE = "_TAG"
_BUCKETS_FILE = "_BUCKETS"
_PARTS_FILE = "_PARTS"


def lake_root(spark: SparkSession) -> str:
    """Root folder of all lakes: the ``orderlake.lake.root`` setting, else a
    folder in the session's warehouse directory.

    On a cluster all machines must share it. A path of the local file system may
    be such a folder, mounted on every machine, so it is used, with a warning.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        local = warehouse.startswith("file:") or "://" not in warehouse
        if local and not spark.sparkContext.master.startswith("local"):
            warnings.warn(
                f"tables go to {warehouse}, which all machines share only if it is mounted on each; "
                f"{LAKE_ROOT_CONF} can name another folder"
            )
        root = warehouse.rstrip("/") + "/orderlake"
    return root.rstrip("/")


def new_version() -> str:
    """A version folder name that sorts by creation time."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Written:
    """A committed table, the number of rows the write produced, any
    aggregates observed while writing, and the name of the version."""

    table: DataFrame
    rows: int
    metrics: dict = field(default_factory=dict)
    version: str = ""


class Lake:
    """The layered tables under one root folder (``<root>/<layer>/<name>``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Lake":
        """The lake that holds everything derived from one source folder."""
        absolute = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
        digest = hashlib.sha1(absolute.encode()).hexdigest()[:10]
        name = os.path.basename(absolute.rstrip("/")) or "source"
        return cls(spark, f"{lake_root(spark)}/{name}-{digest}")

    # -- file system helpers (driver-side metadata calls only) ---------------
    def _path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def _create_text(self, path: str, text: str) -> None:
        """Write a new small file; an existing file is never replaced."""
        fs, p = self._path(path)
        out = fs.create(p, False)
        try:
            out.writeUTF(text)
        finally:
            out.close()

    def _create_json(self, path: str, value) -> None:
        fs, p = self._path(path)
        out = fs.create(p, False)
        try:
            out.write(json.dumps(value).encode())
        finally:
            out.close()

    def _read_json(self, path: str):
        fs, p = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _read_text(self, path: str) -> str | None:
        fs, p = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return stream.readUTF()
        finally:
            stream.close()

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    # -- tables ---------------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        """Folder of table ``layer.name`` (holding its versions)."""
        return f"{self.root}/{layer}/{name}"

    def _current_version(self, layer: str, name: str) -> str | None:
        base = self.path(layer, name)
        for version in sorted(self._list_dirs(base), reverse=True):
            if version.startswith("v") and self._exists(f"{base}/{version}/_SUCCESS"):
                return version
        return None

    def committed_version(self, layer: str, name: str, prefix: str) -> str | None:
        """The committed version whose name starts with ``prefix``, if any.

        Folders that a stopped attempt left behind have no commit marker and are
        passed over.
        """
        fs, pattern = self._path(f"{self.path(layer, name)}/{prefix}*/_SUCCESS")
        found = sorted(status.getPath().getParent().getName() for status in fs.globStatus(pattern) or [])
        return found[-1] if found else None

    def read_version(self, layer: str, name: str, version: str) -> DataFrame:
        """One committed version of the table, read without listing the others."""
        return self._open(f"{self.path(layer, name)}/{version}")

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table has a committed version."""
        return self._current_version(layer, name) is not None

    def current_path(self, layer: str, name: str) -> str:
        """Folder of the table's newest committed version."""
        version = self._current_version(layer, name)
        if version is None:
            raise FileNotFoundError(f"table {layer}.{name} has not been written in {self.root}")
        return f"{self.path(layer, name)}/{version}"

    def tag(self, layer: str, name: str) -> str | None:
        """The label stored with the current version (e.g. a batch id or a cursor)."""
        version = self._current_version(layer, name)
        if version is None:
            return None
        return self._read_text(f"{self.path(layer, name)}/{version}/{_TAG_FILE}") or ""

    def read(self, layer: str, name: str) -> DataFrame:
        """The table's current contents."""
        return self._open(self.current_path(layer, name))

    def _open(self, path: str, schema=None) -> DataFrame:
        """Read a version folder; a bucketed version is read through a catalog
        entry that carries its bucket spec, so joins on the bucket column
        can skip the shuffle."""
        made_of = self._read_json(f"{path}/{_PARTS_FILE}")
        if made_of:
            return self._open_parts(made_of, list(made_of["parts"]))
        spec = self._read_text(f"{path}/{_BUCKETS_FILE}")
        if not spec:
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.parquet(path)
        column, n = spec.split("\t")
        ident = _table_ident(path)
        if not self.spark.catalog.tableExists(ident):
            fields = (schema or self.spark.read.parquet(path).schema).fields
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {ident} ({columns}) USING parquet "
                f"CLUSTERED BY (`{column}`) SORTED BY (`{column}`) INTO {int(n)} BUCKETS LOCATION '{path}'"
            )
        return self.spark.table(ident)

    def replace(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        tag: str = "",
        metrics: dict[str, Column] | None = None,
        bucket_by: tuple[str, int] | None = None,
        version: str | None = None,
    ) -> Written:
        """Make ``df`` the table's contents (a new version); returns the committed table.

        ``metrics`` are aggregates (e.g. data-quality counts) evaluated in the
        same pass as the write, so they cost no extra scan. ``bucket_by``
        (column, buckets) hash-partitions and sorts the files by that column:
        two tables bucketed alike on a join key are joined later without
        shuffling either side. Bucketed versions carry no tag. ``version``
        names the new version explicitly (it must sort after the existing
        ones and not exist yet); by default it is derived from the clock.
        """
        version = version or new_version()
        target = f"{self.path(layer, name)}/{version}"
        if bucket_by is None:
            self._create_text(f"{target}/{_TAG_FILE}", tag)
            values = _write_observed(df, target, metrics or {})
        else:
            column, n = bucket_by
            values = _write_observed(df, target, metrics or {}, bucket_by=(column, int(n)))
            self._create_text(f"{target}/{_BUCKETS_FILE}", f"{column}\t{int(n)}")
        rows = values.pop("_rows")
        return Written(self._open(target, df.schema), rows, values, version)

    def _open_parts(self, made_of: dict, names: list[str]) -> DataFrame:
        fields = StructType.fromJson(made_of["schema"])
        folders = [made_of["parts"][name] for name in names]
        return self.spark.read.schema(fields).parquet(*folders) if folders else self.spark.createDataFrame([], fields)

    def parts(self, layer: str, name: str) -> dict[str, str]:
        """Folders of the table's parts by name; empty if it is not stored in parts."""
        version = self._current_version(layer, name)
        made_of = self._read_json(f"{self.path(layer, name)}/{version}/{_PARTS_FILE}") if version else None
        return made_of["parts"] if made_of else {}

    def read_parts(self, layer: str, name: str, names: list[str]) -> DataFrame:
        """The rows of some parts of the table."""
        return self._open_parts(self._read_json(f"{self.current_path(layer, name)}/{_PARTS_FILE}"), names)

    def replace_parts(self, layer: str, name: str, df: DataFrame, part: Column, kept: dict[str, str], tag: str = "") -> DataFrame:
        """Make the table consist of ``df``, with one part for each value of ``part``,
        and of the ``kept`` folders, which are neither read nor written. A column
        ``_part`` of ``df`` can serve as ``part`` and is not stored.

        The version is committed by its marker, after the list of its parts.
        """
        target = f"{self.path(layer, name)}/{new_version()}"
        # A part that stays and new rows for it lie side by side.
        label = uuid.uuid4().hex[:8]
        df.withColumn("_part", part).write.partitionBy("_part").parquet(f"{target}/rows")
        folders = [d for d in self._list_dirs(f"{target}/rows") if d.startswith("_part=")]
        written = {f"{d.removeprefix('_part=')}+{label}": f"{target}/rows/{d}" for d in folders}
        made_of = {"schema": df.drop("_part").schema.jsonValue(), "parts": {**kept, **written}}
        self._create_text(f"{target}/{_TAG_FILE}", tag)
        self._create_json(f"{target}/{_PARTS_FILE}", made_of)
        self._create_text(f"{target}/_SUCCESS", "")
        return self._open_parts(made_of, list(made_of["parts"]))

    def append(self, layer: str, name: str, df: DataFrame, part: Column | None = None) -> DataFrame:
        """Add ``df``'s rows to the table; nothing is de-duplicated or copied. The rows
        appear all at once, when the new version is committed."""
        kept = self.parts(layer, name)
        if not kept and self.exists(layer, name):
            kept = {"all": self.current_path(layer, name)}
        return self.replace_parts(layer, name, df, F.lit("added") if part is None else part, kept)

    # -- run log ----------------------------------------------------------------
    def log_step(self, run_id: str, row: dict) -> None:
        """Record a finished step of a run: one small JSON file per step,
        written from the driver (no Spark job). It gets its name once it is
        complete, so a stop never leaves half a record."""
        path = f"{self.root}/runs/{run_id}/{row['layer']}.{row['table_name']}"
        unfinished = f"{path}.{uuid.uuid4().hex}"
        self._create_text(unfinished, json.dumps(row, sort_keys=True))
        fs, source = self._path(unfinished)
        if not fs.rename(source, self._path(f"{path}.json")[1]):
            raise FileExistsError(f"{path}.json: another attempt of run {run_id} has finished this step")

    def logged_steps(self, run_id: str) -> list[dict]:
        """Rows recorded by ``log_step`` for a run."""
        fs, p = self._path(f"{self.root}/runs/{run_id}")
        if not fs.exists(p):
            return []
        steps = []
        for status in fs.listStatus(p):
            if status.getPath().getName().endswith(".json"):
                steps.append(json.loads(self._read_text(status.getPath().toString())))
        return steps


def _table_ident(path: str) -> str:
    return "orderlake_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def _write_observed(
    df: DataFrame, path: str, metrics: dict[str, Column], bucket_by: tuple[str, int] | None = None
) -> dict:
    """Write Parquet into a fresh version folder, counting the rows and
    evaluating ``metrics`` in the same pass. The folder holds at most the
    label file, so appending adds the data files next to it and the commit
    adds ``_SUCCESS``. A bucketed write registers the folder as an external
    catalog table (only the catalog entry is created; files stay where they
    are)."""
    observation = Observation()
    exprs = [F.count(F.lit(1)).alias("_rows")] + [e.alias(k) for k, e in metrics.items()]
    if bucket_by is not None:
        # one task per bucket, so each bucket is one file however many input tasks there are
        df = df.repartition(bucket_by[1], bucket_by[0])
    writer = df.observe(observation, *exprs).write.mode("append")
    if bucket_by is None:
        writer.parquet(path)
    else:
        column, n = bucket_by
        writer.format("parquet").bucketBy(n, column).sortBy(column).option("path", path).saveAsTable(_table_ident(path))
    return dict(observation.get)
