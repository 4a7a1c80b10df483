"""Bulk decompression of landed ZIP archives into the raw zone, on the executors.

Archives arrive as a table of (path, content). Each task opens its archives with
``zipfile`` and writes every member under ``out_dir`` through ``pyarrow.fs``, so the raw
zone can be any filesystem the executors share (local, HDFS, object stores). Members are
written under a temporary name and then moved into place, so a rerun, or a task retried
after a lost executor, rewrites the same files instead of leaving partial ones.

Per archive the outcome is one row per written member, or one row with ``member`` NULL
and an ``error`` when nothing could be written: content that is not a ZIP, a truncated
archive, an empty file, or a member whose name would leave ``out_dir``. A broken archive
never stops the others.
"""

from __future__ import annotations

import functools
import hashlib
import io
import posixpath
import re
import sys
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.workspace import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_SCHEMA = "archive string, member string, bytes bigint, error string"
_CHUNK = 8 * 1024 * 1024


def _safe_member(name: str) -> str | None:
    """The member's path relative to the output folder, or None if it would escape it."""
    if not name or name.startswith(("/", "\\")) or "\\" in name or ":" in name.split("/")[0]:
        return None
    norm = posixpath.normpath(name)
    if norm in (".", "") or norm.startswith("../") or norm == "..":
        return None
    return norm


def _targets(zf: zipfile.ZipFile) -> list[tuple[zipfile.ZipInfo, str]]:
    """The files of an archive and their paths below the output folder."""
    targets = []
    for info in zf.infolist():
        if info.is_dir():
            continue
        rel = _safe_member(info.filename)
        if rel is None:
            raise ValueError(f"member path leaves the output folder: {info.filename!r}")
        targets.append((info, rel))
    if not targets:
        raise ValueError("archive holds no file")
    return targets


def _write_members(fs, root: str, zf: zipfile.ZipFile) -> list[tuple[str, int]]:
    """Streams every member to a temporary file, then moves all into place.

    Member names are checked before anything is written. If any member fails (a
    truncated archive fails its CRC check), the temporary files written so far are
    removed and nothing appears under their final names.
    """
    targets = _targets(zf)
    staged = []
    written = []
    try:
        for info, rel in targets:
            parent = posixpath.dirname(f"{root}/{rel}")
            if parent != root:
                fs.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{posixpath.basename(rel)}.{uuid.uuid4().hex}.tmp"
            written.append(tmp)
            size = 0
            with zf.open(info) as src, fs.open_output_stream(tmp) as out:
                while chunk := src.read(_CHUNK):
                    out.write(chunk)
                    size += len(chunk)
            staged.append((tmp, f"{root}/{rel}", rel, size))
    except BaseException:
        for tmp in written:
            fs.delete_file(tmp)
        raise
    for tmp, final, _rel, _size in staged:
        fs.move(tmp, final)
    return [(rel, size) for _tmp, _final, rel, size in staged]


def _extract_one(fs, root: str, archive: str, opener) -> list[tuple]:
    try:
        with opener() as handle, zipfile.ZipFile(handle) as zf:
            return [(archive, rel, size, None) for rel, size in _write_members(fs, root, zf)]
    except Exception as exc:
        return [(archive, None, None, f"{type(exc).__name__}: {exc}")]


def _from_content(content: bytes):
    if not content:
        raise ValueError("empty file")
    return io.BytesIO(content)


def open_filesystem(uri: str):
    """The file system of an address as Spark writes it, and the path within it."""
    from pyarrow import fs as pafs

    local = re.match("file:/+(?=/)|file:(?=/)", uri)
    if local or "://" not in uri:
        return pafs.LocalFileSystem(), uri[local.end() :] if local else uri
    # Hadoop's names for S3 differ from everyone else's.
    return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def _extractor(out_dir: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_filesystem(out_dir)
        root = root.rstrip("/")
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            rows = []
            for archive, content in zip(batch["path"], batch["content"]):
                rows.extend(_extract_one(filesystem, root, archive, functools.partial(_from_content, content)))
            yield pd.DataFrame(rows, columns=["archive", "member", "bytes", "error"]).astype({"bytes": "Int64"})

    return run


def extract_archives(archives: DataFrame, out_dir: str) -> DataFrame:
    """Extracts every archive of a (path, content) table under ``out_dir``; returns the outcomes.

    Archives are dealt out evenly first, since a listing of many may lie in one file. The
    result is lazy: store it before using it twice, so the archives are extracted once.
    """
    spread = archives.select("path", "content").repartition(4 * archives.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(_extractor(out_dir), STATUS_SCHEMA)


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The files in each archive's directory, or why there are none."""
    for batch in batches:
        rows = []
        for archive in batch["path"]:
            try:
                filesystem, path = open_filesystem(archive)
                with filesystem.open_input_file(path) as handle, zipfile.ZipFile(handle) as zf:
                    rows += [(archive, target.filename, rel, None) for target, rel in _targets(zf)]
            except Exception as exc:
                rows.append((archive, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=["archive", "name", "member", "error"])


def _temporary(root: str, archive: str, member: str) -> str:
    """Where a member is written first; a task that runs again writes to the same place."""
    mark = hashlib.sha256(f"{archive}\0{member}".encode()).hexdigest()[:32]
    return f"{root}/{posixpath.dirname(member)}".rstrip("/") + f"/.{posixpath.basename(member)}.{mark}.tmp"


def _unpacked(batches: Iterator[pd.DataFrame], out_dir: str) -> Iterator[pd.DataFrame]:
    """Writes each member to its temporary place."""
    filesystem, root = open_filesystem(out_dir.rstrip("/"))
    for batch in batches:
        sizes, errors = [], []
        for archive, name, member in zip(batch["archive"], batch.pop("name"), batch["member"]):
            size, error, target = 0, None, _temporary(root, archive, member)
            try:
                source_fs, path = open_filesystem(archive)
                filesystem.create_dir(posixpath.dirname(target), recursive=True)
                with source_fs.open_input_file(path) as handle, zipfile.ZipFile(handle) as zf:
                    with zf.open(name) as source, filesystem.open_output_stream(target) as out:
                        while chunk := source.read(_CHUNK):
                            out.write(chunk)
                            size += len(chunk)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            sizes.append(size)
            errors.append(error)
        yield batch.assign(bytes=sizes, error=errors)


def _put_in_place(batches: Iterator[pd.DataFrame], out_dir: str) -> Iterator[pd.DataFrame]:
    """Moves the members of whole archives to their names and removes what others left behind."""
    filesystem, root = open_filesystem(out_dir.rstrip("/"))
    for batch in batches:
        for archive, member, broken in zip(batch["archive"], batch["member"], batch["broken"]):
            target = _temporary(root, archive, member)
            # A task that runs again finds its file moved already.
            if filesystem.get_file_info(target).type.name == "File":
                filesystem.delete_file(target) if broken else filesystem.move(target, f"{root}/{member}")
        yield batch[["archive", "member", "bytes", "broken"]]


def extract_archive_files(paths: DataFrame, out_dir: str) -> DataFrame:
    """Like ``extract_archives`` for archives named by a ``path`` column and read by the tasks.

    Use this for large archives. Each archive's directory is read first, and its members are
    then unpacked by different tasks, in chunks, so neither memory nor one task bears a whole
    archive. Members appear under their names once all of their archive are complete.
    """
    tasks = 4 * paths.sparkSession.sparkContext.defaultParallelism
    listed = paths.select("path").repartition(tasks).mapInPandas(_listed, "archive string, name string, member string, error string")
    listed = stored(listed, "archives")
    members = listed.where("error is null").select("archive", "name", "member").repartition(tasks)
    schema = "archive string, member string, bytes bigint, error string"
    unpacked = stored(members.mapInPandas(functools.partial(_unpacked, out_dir=out_dir), schema), "archives")
    broken = unpacked.where("error is not null").groupBy("archive").agg(F.min("error").alias("error"))
    marked = unpacked.drop("error").join(broken, "archive", "left").select("archive", "member", "bytes", F.isnotnull("error").alias("broken"))
    placed = marked.mapInPandas(
        functools.partial(_put_in_place, out_dir=out_dir), "archive string, member string, bytes bigint, broken boolean"
    )
    placed = stored(placed, "archives").where("not broken").select("archive", "member", "bytes", F.lit(None).cast("string").alias("error"))
    failed = listed.where("error is not null").select("archive", "error").unionByName(broken)
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("member", "string"), ("bytes", "bigint"))]
    return placed.unionByName(failed.select("archive", *nothing, "error"))


def archive_failures(status: DataFrame) -> DataFrame:
    """The archives that could not be extracted, one row each, with their error."""
    return status.where(F.col("error").isNotNull()).groupBy("archive").agg(F.first("error").alias("error"))


def write_failures(failures: DataFrame, path: str) -> None:
    """Writes the failure list as a delimited file (a folder of part files) with a header."""
    failures.write.mode("overwrite").option("header", True).csv(path)
