"""List, hash, copy and move files with Arrow, which unlike Hadoop's API is available in Python tasks."""

import hashlib
import itertools
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _split_uri(uri: str) -> tuple[str, str | None, str]:
    return re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL).groups()


def resolve_arrow_paths(uris: Sequence[str]) -> tuple[fs.FileSystem, list[str]]:
    """Resolve fully qualified Hadoop URIs on a single file system to an Arrow file system and paths."""
    scheme, authority, _ = _split_uri(uris[0])
    if any(_split_uri(uri)[:2] != (scheme, authority) for uri in uris):
        raise ValueError(f"not all files are on the file system of {uris[0]}")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return filesystem, [root.rstrip("/") + _split_uri(uri)[2] for uri in uris]


def list_folder(uri: str) -> tuple[dict[str, int], list[str]]:
    """Return a folder's file sizes by name and its subfolder names. A missing folder is treated as empty."""
    filesystem, [path] = resolve_arrow_paths([uri])
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    subfolders = [
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    ]
    return {
        entry.base_name: entry.size for entry in entries if entry.is_file
    }, subfolders


def add_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's `uri` with the file's `sha256`, computed by streaming its raw bytes."""
    for batch in filter(len, batches):
        filesystem, paths = resolve_arrow_paths(batch["uri"].to_pylist())
        digests = []
        for path in paths:
            with filesystem.open_input_stream(path, compression=None) as stream:
                digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
        yield batch.drop_columns("uri").append_column("sha256", pa.array(digests))


def copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each row's `source` to its `target` via a temporary file, so the target is never partially written."""
    for batch in batches:
        for row in batch.to_pylist():
            (source_fs, [source]), (target_fs, [target]) = resolve_arrow_paths(
                [row["source"]]
            ), resolve_arrow_paths([row["target"]])
            temp_path = f"{target}.{uuid4().hex}"
            target_fs.create_dir(target.rpartition("/")[0])
            fs.copy_files(
                source,
                temp_path,
                source_filesystem=source_fs,
                destination_filesystem=target_fs,
            )
            target_fs.move(temp_path, target)
        yield batch


def _move_idempotently(filesystem: fs.FileSystem, source: str, target: str) -> None:
    """Move a file unless it was already moved. An existing `target` is backed up as `target.1`, `.2`, ..."""
    target_exists, source_exists = (
        entry.is_file for entry in filesystem.get_file_info([target, source])
    )
    if target_exists and not source_exists:
        return
    if target_exists:
        backup_paths = (f"{target}.{version}" for version in itertools.count(1))
        filesystem.move(
            target,
            next(
                path
                for path in backup_paths
                if not filesystem.get_file_info(path).is_file
            ),
        )
    filesystem.create_dir(target.rpartition("/")[0])
    filesystem.move(source, target)


def move_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move each row's `source` to its `target`. Idempotent, so task retries are safe."""
    for batch in filter(len, batches):
        filesystem, paths = resolve_arrow_paths(
            batch["source"].to_pylist() + batch["target"].to_pylist()
        )
        for source, target in zip(
            paths[: len(batch)], paths[len(batch) :], strict=True
        ):
            _move_idempotently(filesystem, source, target)
        yield batch
