"""Keyed tables stored as versions of immutable Parquet folders.

Plain Parquet has no MERGE and a path cannot safely be overwritten while it is read, so
a keyed table is a folder of versions:

* ``<root>/v<version>-<id>/`` holds the rows a version wrote, as Parquet;
* ``<root>/_commits/<version>.json`` publishes that version. It is created exclusively,
  only after the data folder is complete, so a version is either fully visible or not
  at all. Folders of a failed run have no commit record and are never read.

A commit is a *snapshot* (the whole table), an *upsert* (only the keys that changed),
an *add* (values to add per key) or an *append* (new rows). Reading a version takes the
latest snapshot at or before it and folds the later layers onto it. Streams commit one
layer per micro-batch, so a batch costs as much as the keys it touches, not the size of
the table; ``compact`` folds the layers into a new snapshot.

Two writers that claim the same version number conflict; the loser gets
``CommitConflict`` and retries on top of the winner's version. Old versions stay
readable. Each commit may carry ids (batch ids, file ids) recorded as applied, so that
reruns can skip work already in the table.

File-system calls go through Hadoop's ``FileSystem`` of the session, so a root may be
any file system the cluster can reach. Exclusive creation is atomic on HDFS; on local
paths an ``O_EXCL`` open provides it.
"""

from __future__ import annotations

import json
import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYED_SCHEMA = "word STRING, cnt BIGINT"
COMMITS = "_commits"


class CommitConflict(RuntimeError):
    """Another writer committed the version this writer tried to claim."""


class _FS:
    """The few Hadoop file-system calls the store needs."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark._jvm
        conf = spark._jsc.hadoopConfiguration()
        self.root_path = self.jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self.root_path.getFileSystem(conf)
        self.local = urlparse(root).scheme in ("", "file")

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [st.getPath().getName() for st in self.fs.listStatus(self.path(p))]

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_exclusive(self, p: str, text: str) -> bool:
        """Publish ``p`` holding ``text`` in one step; False when it already exists.

        The text is written under a name of its own first, so readers never see half of it
        and a crash leaves nothing that looks like a record.
        """
        folder, _, name = p.rpartition("/")
        draft, data = f"{folder}/.{name}.{uuid.uuid4().hex}", text.encode("utf-8")
        if self.local:
            local, own = (urlparse(x).path if x.startswith("file:") else x for x in (p, draft))
            os.makedirs(os.path.dirname(local), exist_ok=True)
            with open(own, "wb") as f:
                f.write(data)
                f.flush()
                os.fsync(f.fileno())
            try:
                os.link(own, local)  # refuses to replace an existing record
            except FileExistsError:
                return False
            finally:
                os.unlink(own)
            return True
        self.fs.mkdirs(self.path(folder))
        out = self.fs.create(self.path(draft), False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        if not self.exists(p) and self.fs.rename(self.path(draft), self.path(p)):
            return True
        self.fs.delete(self.path(draft), False)
        return False

    def delete(self, p: str) -> None:
        self.fs.delete(self.path(p), True)


class VersionedTable:
    """A keyed table kept as committed versions under ``root``.

    ``key`` names the key columns and ``schema`` the full row schema (DDL string).
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str] | None = None,
                 schema: str = KEYED_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key or ["word"]
        self.schema = schema
        self._fs = _FS(spark, self.root)
        self._infos: dict[int, dict] = {}  # commit records never change once written

    # -- metadata -------------------------------------------------------------------
    def versions(self) -> list[int]:
        names = self._fs.list_names(f"{self.root}/{COMMITS}")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def commit_info(self, version: int) -> dict:
        if version not in self._infos:
            self._infos[version] = json.loads(self._fs.read_text(self._commit_path(version)))
        return self._infos[version]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/{COMMITS}/{version:020d}.json"

    # -- reading --------------------------------------------------------------------
    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest); empty when nothing is committed.

        The latest snapshot at or before ``version`` is combined with the later layers:
        ``upsert`` layers replace the rows of their keys, ``add`` layers add their values
        to the stored ones, and ``append`` layers add rows. Layers after a snapshot must
        all be of one kind.
        """
        versions = [v for v in self.versions() if version is None or v <= version]
        if not versions:
            return self.empty()
        infos = {v: self.commit_info(v) for v in versions}
        start = max((v for v in versions if infos[v]["kind"] == "snapshot"), default=None)
        layers = [v for v in versions if start is None or v > start]
        frames = [self._read_data(infos[start]["data"])] if start is not None else []
        kinds = {infos[v]["kind"] for v in layers}
        if len(kinds) > 1:
            raise ValueError(f"{self.root} mixes {sorted(kinds)} layers after its last snapshot")
        kind = kinds.pop() if kinds else "append"
        if kind == "upsert":
            frames = [f.withColumn("_v", F.lit(-1)) for f in frames]
            frames += [self._read_data(infos[v]["data"]).withColumn("_v", F.lit(v)) for v in layers]
        else:
            frames += [self._read_data(infos[v]["data"]) for v in layers]
        if not frames:
            return self.empty()
        return self._fold(frames, kind)

    def _fold(self, frames: list[DataFrame], kind: str) -> DataFrame:
        """Combine a base and later layers of one ``kind`` (upsert frames carry ``_v``)."""
        stacked = frames[0]
        for f in frames[1:]:
            stacked = stacked.unionByName(f)
        if kind == "append" or len(frames) == 1:
            return stacked.drop("_v") if "_v" in stacked.columns else stacked
        values = [c for c in stacked.columns if c not in self.key and c != "_v"]
        if kind == "add":  # a key whose values have all been taken back is gone
            total = stacked.groupBy(*self.key).agg(*[F.sum(c).cast("bigint").alias(c) for c in values])
            return total.where(F.greatest(*[F.col(c) != 0 for c in values], F.lit(False)))
        latest = F.max_by(F.struct(*values), F.col("_v")).alias("_row")
        return stacked.groupBy(*self.key).agg(latest).select(*self.key, "_row.*")

    def layers_since_snapshot(self) -> int:
        count = 0
        for v in reversed(self.versions()):
            if self.commit_info(v)["kind"] == "snapshot":
                break
            count += 1
        return count

    def _read_data(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{folder}")

    def applied_ids(self, version: int | None = None, schema: str = "id BIGINT", job: str | None = None) -> DataFrame:
        """Rows recorded as applied by every commit up to ``version`` (default one ``id`` column).

        With ``job``, only by commits whose ``meta`` names that job.
        """
        out = self.spark.createDataFrame([], schema)
        for v in self.versions():
            if version is not None and v > version:
                break
            info = self.commit_info(v)
            if job and info.get("meta", {}).get("job") != job:
                continue
            if info.get("ids"):
                out = out.unionByName(self.spark.read.schema(schema).parquet(f"{self.root}/{info['ids']}"))
            if info.get("inline_ids") and schema == "id BIGINT":
                out = out.unionByName(self.spark.createDataFrame([(i,) for i in info["inline_ids"]], schema))
        return out

    def applied_inline_ids(self, version: int | None = None) -> set[int]:
        """Small id sets recorded inline in commit records (batch ids)."""
        out: set[int] = set()
        for v in self.versions():
            if version is not None and v > version:
                break
            out.update(self.commit_info(v).get("inline_ids", []))
        return out

    # -- writing --------------------------------------------------------------------
    def commit(self, df: DataFrame, version: int, kind: str = "snapshot",
               ids: DataFrame | None = None, inline_ids: list[int] | None = None,
               meta: dict | None = None, meta_after_write=None, fold_every: int | None = None) -> int:
        """Write ``df`` and publish it as ``version``; raise CommitConflict if taken.

        ``kind`` is ``snapshot`` (``df`` is the whole table), ``upsert`` (the changed keys
        with their new rows), ``add`` (values to add per key) or ``append`` (new rows).
        ``ids`` (a DataFrame, by default of one ``id`` column) or ``inline_ids`` (a small
        list of integers) are recorded as applied with this version. ``meta_after_write``
        is called once the data is written; the dict it returns (for example metrics
        observed while writing) joins ``meta`` in the commit record. With ``fold_every``,
        a layer that would make that many layers since the last snapshot is written as a
        snapshot of the folded table instead, so reads never stack more than
        ``fold_every`` layers. A layer on top of layers of another kind becomes one as well.
        """
        latest = self.latest()
        below = self.commit_info(latest)["kind"] if latest is not None else "snapshot"
        if latest is not None and kind != "snapshot" and (
                below not in ("snapshot", kind) or fold_every and self.layers_since_snapshot() + 1 >= fold_every):
            base = self.read(latest)
            if kind == "upsert":
                df = self._fold([base.withColumn("_v", F.lit(0)), df.withColumn("_v", F.lit(1))], kind)
            else:
                df = self._fold([base, df], kind)
            kind = "snapshot"
        if self._fs.exists(self._commit_path(version)):
            raise CommitConflict(f"version {version} of {self.root} is already committed")
        tag = uuid.uuid4().hex[:12]
        data = f"v{version:06d}-{tag}"
        written = [data]
        df.select(*[F.col(c) for c in self._columns()]).write.mode("errorifexists") \
            .parquet(f"{self.root}/{data}")
        record = {"version": version, "kind": kind, "data": data, "meta": meta or {}}
        if ids is not None:
            ids_folder = f"i{version:06d}-{tag}"
            ids.write.mode("errorifexists").parquet(f"{self.root}/{ids_folder}")
            written.append(ids_folder)
            record["ids"] = ids_folder
        if meta_after_write is not None:
            record["meta"].update(meta_after_write())
        if inline_ids:
            record["inline_ids"] = sorted(int(i) for i in inline_ids)
        if not self._fs.create_exclusive(self._commit_path(version), json.dumps(record)):
            for folder in written:
                self._fs.delete(f"{self.root}/{folder}")
            raise CommitConflict(f"version {version} of {self.root} was committed by another writer")
        return version

    def compact(self) -> int:
        """Fold every layer into a new snapshot version; returns its number."""
        latest = self.latest()
        if latest is None:
            return self.commit(self.empty(), 0)
        return self.commit(self.read(latest), latest + 1, meta={"compacted": latest})

    def _columns(self) -> list[str]:
        return [f.name for f in self.empty().schema.fields]


def open_keyed_table(spark: SparkSession, root: str) -> DataFrame:
    """Open the keyed word table at ``root``: its latest version, or no rows if it is new."""
    return VersionedTable(spark, root).read()
