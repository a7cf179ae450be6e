"""A folder of committed table versions, published in one step.

Each run writes its datasets into a new folder ``v=<n>`` with Spark's own
file committer and then creates the marker file ``_COMMITTED`` in it. Readers
only look at versions that carry the marker, so they see either the previous
complete version or the new complete one, never a partial or empty table. A
run that stops before the marker leaves a folder that no reader ever uses.

Versions can carry a tag (a streaming batch id, for example) so that a
restarted writer recognises work it already committed and does not repeat it.
Datasets written as deltas are read back as the union over all committed
versions; snapshots are read from the latest committed version.

File checks go through Hadoop's FileSystem API, the one Spark itself uses for
its files, so the store works on any storage Spark can read and write.

Nothing here deletes: earlier versions stay until an operator expires them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetcube.session import checkpoint_folder

MARKER = "_COMMITTED"


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, for jobs that go on in rounds.

    Like a checkpoint this cuts the lineage, so a lost executor costs no earlier round. The files
    also tell their true size; estimates carried from round to round would grow beyond all bounds.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/fleetcube/rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Version:
    number: int
    tag: str
    path: str
    note: str = ""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(conf)

    def _version_dirs(self) -> list[tuple[int, str]]:
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                try:
                    out.append((int(name[2:]), status.getPath().toString()))
                except ValueError:
                    continue
        return sorted(out)

    def _marker_lines(self, jvm, fs, marker) -> tuple[str, str]:
        stream = fs.open(marker)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine() or "", reader.readLine() or ""
        finally:
            stream.close()

    def _committed(self, newest_first: bool = False):
        jvm, fs = self._fs()
        dirs = self._version_dirs()
        for number, path in (reversed(dirs) if newest_first else dirs):
            marker = jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKER}")
            if fs.exists(marker):
                tag, note = self._marker_lines(jvm, fs, marker)
                yield Version(number, tag, path, note)

    def committed_newest_first(self):
        """Committed versions from the newest back; stop iterating to avoid looking at old ones."""
        return self._committed(newest_first=True)

    def versions(self) -> list[Version]:
        """Committed versions, oldest first."""
        return list(self._committed())

    def latest(self) -> Version | None:
        """The newest committed version; only versions newer than it are looked at."""
        return next(self._committed(newest_first=True), None)

    def snapshot_and_deltas(self, snapshot: str, delta: str) -> tuple[Version | None, list[Version]]:
        """The newest committed version holding dataset ``snapshot``, and the committed
        versions after it holding ``delta``, oldest first. Older versions are not looked at."""
        jvm, fs = self._fs()
        deltas = []
        for version in self._committed(newest_first=True):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{version.path}/{snapshot}")):
                return version, deltas[::-1]
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{version.path}/{delta}")):
                deltas.append(version)
        return None, deltas[::-1]

    def _tag_folder(self, tag: str) -> str:
        return f"{self.root}/_tags/{uuid.uuid5(uuid.NAMESPACE_URL, tag).hex}"

    def has_tag(self, tag: str) -> bool:
        """Whether a committed version carries ``tag``, without listing every version.

        Each attempt to commit a tagged version first leaves a pointer named
        after its version in the tag's own folder. A pointer only counts when
        the version it names carries the marker, so an attempt stopped before
        publishing is retried.
        """
        jvm, fs = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(self._tag_folder(tag))
        if not fs.exists(folder):
            return False
        for status in fs.listStatus(folder):
            version = status.getPath().getName()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{version}/{MARKER}")):
                return True
        return False

    def read(self, name: str, schema: T.StructType, version: Version | None = None) -> DataFrame | None:
        """Dataset ``name`` of the latest (or the given) committed version, or None."""
        version = version or self.latest()
        if version is None:
            return None
        return self.spark.read.schema(schema).parquet(f"{version.path}/{name}").select(*schema.names)

    def _glob_parents(self, pattern: str) -> set[str]:
        jvm, fs = self._fs()
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}"))
        return {status.getPath().getParent().getName() for status in (found or [])}

    def read_all(self, name: str, schema: T.StructType) -> DataFrame:
        """Union of dataset ``name`` over every committed version that has it.

        Two listings (committed markers and dataset folders) find the versions,
        however many there are.
        """
        versions = sorted(self._glob_parents(f"v=*/{MARKER}") & self._glob_parents(f"v=*/{name}"))
        if not versions:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{v}/{name}" for v in versions]
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def commit(self, datasets: dict[str, tuple], tag: str = "", note: str = "") -> Version:
        """Write every dataset into a new version, then publish it with the marker.

        ``datasets`` maps a name to (DataFrame, partition columns) or to
        (DataFrame, partition columns, format), Parquet by default. The marker is
        written to a unique name and renamed into place, which is one atomic
        step on HDFS-like file systems and one object write on object stores.
        ``note`` is a short text kept in the marker (a batch's arrival clock, for example).
        """
        existing = self._version_dirs()
        number = (existing[-1][0] + 1) if existing else 1
        path = f"{self.root}/v={number:08d}"
        for name, spec in datasets.items():
            df, partition_by = spec[0], spec[1]
            fmt = spec[2] if len(spec) > 2 else "parquet"
            writer = df.write.mode("errorifexists").format(fmt)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.save(f"{path}/{name}")
        jvm, fs = self._fs()
        if tag:
            fs.create(jvm.org.apache.hadoop.fs.Path(f"{self._tag_folder(tag)}/v={number:08d}"), False).close()
        pending = jvm.org.apache.hadoop.fs.Path(f"{path}/_pending-{uuid.uuid4().hex}")
        out = fs.create(pending, False)
        try:
            out.write(bytearray((tag + "\n" + note + "\n").encode("utf-8")))
        finally:
            out.close()
        marker = jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKER}")
        if not fs.rename(pending, marker):
            raise RuntimeError(f"could not publish version {path}")
        return Version(number, tag, path, note)
