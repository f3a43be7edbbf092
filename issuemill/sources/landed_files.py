"""Executor-side I/O for landed files, covering cases that Spark's built-in readers and writers do not support.

Spark cannot set output file names, skips names that start with a dot or an underscore, and either fails the whole job
on a corrupt file or silently truncates it. Its readers also collect the entire file listing on the driver.
All file names here are relative to the landing folder at ``root_uri``.
"""

import io
import posixpath
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import groupby, islice, starmap
from operator import itemgetter
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_files

SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"
LISTING_SCHEMA = "name string, written_millis bigint, length bigint"
LINE_SCHEMA = "source_file string, part bigint, start bigint, line binary"

# Maps file name patterns to codecs. Arrow's gzip codec also reads the zlib streams in ``.deflate`` files.
CODECS = {
    r"\.bz2$": "bz2",
    r"\.(deflate|gz|(?i:gzip))$": "gzip",
    r"\.(zst|(?i:zstd))$": "zstd",
}

_BUFFER_BYTES = 1 << 20
_FILES_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


def list_files(
    root_uri: str, folders: list[str], share_count: int, batches: Batches
) -> Batches:
    """List non-empty files under ``folders``. Top-level entries are hashed into shards, selected by column ``id``."""
    file_system, root = open_root(root_uri)
    shard_ids = {shard_id for batch in batches for shard_id in batch["id"].to_pylist()}

    def walk() -> Iterator[arrow_files.FileInfo]:
        for folder in folders:
            for entry in file_system.get_file_info(
                arrow_files.FileSelector(f"{root}/{folder}")
            ):
                if crc32(entry.path.encode()) % share_count in shard_ids:
                    selector = arrow_files.FileSelector(entry.path, recursive=True)
                    yield from (
                        [entry]
                        if entry.is_file
                        else file_system.get_file_info(selector)
                    )

    files = (entry for entry in walk() if entry.is_file and entry.size)
    while file_batch := list(islice(files, _FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "name": file.path[len(root) + 1 :],
                    "written_millis": file.mtime_ns // 1_000_000,
                    "length": file.size,
                }
                for file in file_batch
            ]
        )


def find_read_errors(root_uri: str, names: pa.Array) -> pa.Array:
    """Return the error from opening or fully decompressing each file, or null for a readable file or a null name."""
    file_system, root = open_root(root_uri)

    def get_read_error(name: str) -> str | None:
        try:
            with _open_decompressed(file_system, f"{root}/{name}") as stream:
                while _detect_codec(name) and stream.read(_BUFFER_BYTES):
                    pass
        except (OSError, pa.ArrowException) as error:
            return ascii(error)
        return None

    return pa.array(
        [name and get_read_error(name) for name in names.to_pylist()], pa.string()
    )


def read_lines(root_uri: str, batches: Batches) -> Batches:
    """Read each ``line`` that begins between ``start`` and ``end`` in the file ``name``, as bytes without the newline.

    Each line carries its split's ``source_file``, ``part`` and ``start``. Lines from small files are batched together.
    """
    file_system, root = open_root(root_uri)
    for splits in list(batches):
        metadata = splits.select(["source_file", "part", "start"])
        split_indices = []
        lines = []
        buffered_bytes = 0
        for split_index, split in enumerate(splits.to_pylist()):
            for line in _read_lines_in_range(
                file_system, f"{root}/{split['name']}", split["start"], split["end"]
            ):
                split_indices.append(split_index)
                lines.append(line.removesuffix(b"\n"))
                buffered_bytes += len(line)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield metadata.take(split_indices).append_column(
                        "line", pa.array(lines, pa.binary())
                    )
                    split_indices, lines, buffered_bytes = [], [], 0
        if split_indices:
            yield metadata.take(split_indices).append_column(
                "line", pa.array(lines, pa.binary())
            )


def write_files(root_uri: str, drafts: str, batches: Batches) -> Batches:
    """Stage the ``content`` of consecutive rows with the same ``name`` in ``drafts``, then move the file into place."""
    file_system, root = open_root(root_uri)
    if (
        file_system.get_file_info(f"{root}/{drafts}").type
        != arrow_files.FileType.Directory
    ):
        raise FileNotFoundError(
            f"This executor does not share the landing folder {root_uri}."
        )

    def write_file(name: str, chunks: Iterator[tuple[str, bytes]]) -> str:
        staging_path = f"{root}/{drafts}/{uuid4().hex}"
        target_path = f"{root}/{name}"
        with file_system.open_output_stream(
            staging_path, "gzip" if name.endswith(".gz") else None
        ) as stream:
            for _, content in chunks:
                stream.write(content)
        file_system.create_dir(posixpath.dirname(target_path))
        file_system.move(staging_path, target_path)
        return name

    written_names = starmap(
        write_file, groupby(_concat_content_by_file(batches), key=itemgetter(0))
    )
    while names := list(islice(written_names, _FILES_PER_BATCH)):
        yield pa.record_batch({"name": names})


def open_root(uri: str) -> tuple[arrow_files.FileSystem, str]:
    if uri.startswith("file:"):
        return arrow_files.LocalFileSystem(), re.sub(SCHEME_AND_HOST, "", uri)
    return arrow_files.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _detect_codec(name: str) -> str | None:
    return next(
        (codec for pattern, codec in CODECS.items() if re.search(pattern, name)), None
    )


def _open_decompressed(file_system: arrow_files.FileSystem, path: str) -> pa.NativeFile:
    return file_system.open_input_stream(path, _detect_codec(path) or "detect")


def _concat_content_by_file(batches: Batches) -> Iterator[tuple[str, bytes]]:
    """Concatenate the ``content`` of consecutive rows with the same ``name`` per batch, to avoid per-line overhead."""
    for batch in batches:
        runs = pc.run_end_encode(batch["name"])
        contents = batch["content"]
        grouped = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], contents)
        yield from zip(
            runs.values.to_pylist(),
            pc.binary_join(grouped, pa.scalar(b"", contents.type)).to_pylist(),
        )


def _read_lines_in_range(
    file_system: arrow_files.FileSystem, path: str, start: int, end: int | None
) -> Iterator[bytes]:
    """Yield complete lines that begin at or after ``start`` and before ``end``, if given. Strip a leading UTF-8 BOM."""
    source = (
        file_system.open_input_file(path)
        if start
        else _open_decompressed(file_system, path)
    )
    with io.BufferedReader(source, _BUFFER_BYTES) as stream:
        offset = stream.seek(start - 1) + len(stream.readline()) if start else 0
        while (end is None or offset < end) and (line := stream.readline()):
            yield line if offset else line.removeprefix(BOM_UTF8)
            offset += len(line)
