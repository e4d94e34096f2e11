"""I/O for raw files with exact names and contents, which Spark's built-in writers cannot produce.

Tasks write each file under a hidden temporary name and then rename it, so a failed or retried task
never leaves a partial file at the target path.
"""

from __future__ import annotations

import codecs
import hashlib
import itertools
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from petrilake.schemas import BYTES, LONG, TEXT, schema
from petrilake.sources.storage import Folder

# Serialize this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Large text files are staged in chunks so that no single task writes the whole file:
# ``a/b.csv`` continues in ``a/~volume-1/b.csv``, ``a/~volume-2/b.csv`` and so on.
_CHUNK_FOLDER_PREFIX = "~volume-"
_CHUNK_PATTERN = rf"(?<=/){_CHUNK_FOLDER_PREFIX}([0-9]+)/(?=[^/]*\z)"
_LINES_PER_CHUNK = 32_768

_FILES_PER_BATCH = 64

# File extensions that Spark's line reader treats as compressed.
_COMPRESSED_PATTERN = r"(?i:\.(gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)$)"

# Paths and lines are untrusted input, so they are escaped with a Unicode private-use character
# and unescaped on read. The code after the escape character identifies the original character.
_ESCAPE_CHAR = "\uf000"
_ESCAPE_CODES = {_ESCAPE_CHAR: "e", ":": "c", "\0": "0", "\r": "r", "\n": "n"}

# These markers are stripped on read. _GUARD wraps names that would allow path traversal, be hidden
# from Spark, or be mistaken for a chunk folder or compressed file. _FOLDER distinguishes a folder
# from a file of the same name. _CONTINUED splits an overlong name across directory levels.
_GUARD, _FOLDER, _CONTINUED = (_ESCAPE_CHAR + code for code in "_d/")
_UNSAFE_NAME_PATTERN = re.compile(
    rf"^([._]|{_CHUNK_FOLDER_PREFIX}|$)|\._COPYING_$|{_COMPRESSED_PATTERN}"
)
_NAME_BYTES, _PIECE_CHARS = 255, 56


def escape_line(line: Column) -> Column:
    """Escape text so it occupies one physical line. Reversed by :func:`unescape`."""
    escaped, needs_escaping = line, lit(False)
    for character in (_ESCAPE_CHAR, "\r", "\n"):
        escaped = replace(
            escaped, lit(character), lit(_ESCAPE_CHAR + _ESCAPE_CODES[character])
        )
        needs_escaping |= line.contains(character)
    # Few lines need escaping, and this check is much cheaper than a no-op replace.
    return when(needs_escaping, escaped).otherwise(line)


def unescape(escaped: Column) -> Column:
    decoded = escaped
    for marker in (_GUARD, _FOLDER, _CONTINUED):
        decoded = replace(decoded, lit(marker))
    for character, code in reversed(_ESCAPE_CODES.items()):
        decoded = replace(decoded, lit(_ESCAPE_CHAR + code), lit(character))
    return when(escaped.contains(_ESCAPE_CHAR), decoded).otherwise(escaped)


def is_compressed() -> Column:
    """Return whether a row's source file has a compression extension."""
    return col("_metadata.file_name").rlike(_COMPRESSED_PATTERN)


def _percent_decode(uri: Column) -> Column:
    """Percent-decode a URI component. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def stored_file_name() -> Column:
    """Return a row's source file name, or only its last segment if :func:`has_split_name`."""
    return unescape(_percent_decode(col("_metadata.file_name")))


def has_split_name() -> Column:
    uri = col("_metadata.file_path")
    return uri.contains(_CONTINUED) | uri.contains(quote(_CONTINUED))


def original_path(uri: Column, folder: Folder) -> Column:
    """Return the original path, relative to ``folder``, of the file or chunk at ``uri``."""
    root_pattern = rf"\A[^/]*+(?://[^/]*+)?(?:/[^/]*+){{{folder.depth}}}/"
    return unescape(
        _percent_decode(regexp_replace(uri, f"{root_pattern}|{_CHUNK_PATTERN}", ""))
    )


def lines_before(uri: Column) -> Column:
    """Return the line number offset of the chunk at ``uri``."""
    chunk_index = concat(lit("0"), regexp_extract(uri, _CHUNK_PATTERN, 1))
    return chunk_index.cast("bigint") * _LINES_PER_CHUNK


def open_storage(location: str) -> tuple[FileSystem, str]:
    """Resolve an absolute location to a PyArrow file system and path for use on executors."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def require_arrow_location(folder: Folder) -> str:
    """Validate and return the location for PyArrow, which supports fewer schemes than Spark."""
    try:
        open_storage(folder.location)
    except (OSError, pa.ArrowException) as exc:
        raise OSError(
            f"raw files need PyArrow to reach {folder.location}: {exc}"
        ) from exc
    return folder.location


def put_file(files: FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically."""
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    try:
        stream = files.open_output_stream(temp_path, compression=None)
    except FileNotFoundError:
        files.create_dir(parent)
        stream = files.open_output_stream(temp_path, compression=None)
    with stream:
        for chunk in chunks:
            stream.write(chunk)
    files.move(temp_path, path)


def _read_bytes_if_exists(files: FileSystem, path: str) -> bytes | None:
    try:
        with files.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def _encode_name(name: str, suffix: str) -> str:
    def escape_part(part: str) -> str:
        part = part.translate(
            {ord(char): _ESCAPE_CHAR + code for char, code in _ESCAPE_CODES.items()}
        )
        return f"{_GUARD}{part}{_GUARD}" if _UNSAFE_NAME_PATTERN.search(part) else part

    encoded_name = escape_part(name) + suffix
    if len(encoded_name.encode()) <= _NAME_BYTES:
        return encoded_name
    parts = (
        name[start : start + _PIECE_CHARS]
        for start in range(0, len(name), _PIECE_CHARS)
    )
    return _CONTINUED.join(map(escape_part, parts)) + suffix


def _encode_path(path: str, chunk_index: int, staged: bool) -> str:
    """Return the storage path for one chunk of a file. Reversed by :func:`original_path`."""
    *parents, name = path.split("/")
    folders = [_encode_name(parent, _FOLDER if staged else "") for parent in parents]
    if chunk_index:
        folders.append(f"{_CHUNK_FOLDER_PREFIX}{chunk_index}")
    return "/".join([*folders, _encode_name(name, "")])


def _runs(
    batches: Iterable[pa.RecordBatch], staged: bool
) -> Iterator[tuple[str, bytes]]:
    """Yield the target path and concatenated bytes of consecutive rows in the same file chunk."""
    for batch in batches:
        paths, chunk_ids, content = batch.columns
        key_changed = pc.or_(
            *(pc.not_equal(key[1:], key[:-1]) for key in (paths, chunk_ids))
        )
        offsets = [0, *pc.add(pc.indices_nonzero(key_changed), 1).to_pylist()]
        runs = pa.ListArray.from_arrays([*offsets, len(batch)], content)
        for start, data in zip(
            offsets, pc.binary_join(runs, pa.scalar(b"", content.type))
        ):
            yield _encode_path(
                paths[start].as_py(), chunk_ids[start].as_py(), staged
            ), data.as_py()


def chunk_number() -> Column:
    """Return the index of the fixed-size chunk that contains a row's ``line_no``."""
    return expr(f"(greatest(line_no, 1) - 1) div {_LINES_PER_CHUNK}")


def write_text_files(lines_df: DataFrame, folder: Folder, staged: bool = False) -> None:
    """Write one file per ``file_path``, with its ``line_text`` ordered by ``line_no``.

    Text readers strip one leading byte order mark (BOM), so text starting with one gets a second.
    A ``staged`` folder uses an internal layout: large files are written in chunks, and folder
    names are suffixed to avoid collisions with file names.
    """
    location = require_arrow_location(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_storage(location)
        for target, runs in itertools.groupby(
            _runs(batches, staged), key=lambda run: run[0]
        ):
            chunks = (content for _, content in runs)
            first_chunk = next(chunks)
            bom = codecs.BOM_UTF8 if first_chunk.startswith(codecs.BOM_UTF8) else b""
            put_file(
                fs, f"{root}/{target}", itertools.chain([bom + first_chunk], chunks)
            )
        return iter(())

    sorted_df = (
        lines_df.withColumn("volume", chunk_number() if staged else lit(0))
        .repartition("file_path", "volume")
        # Sort by hash first: most paths share a prefix, and Spark sorts distinct prefixes faster.
        .withColumn("path_hash", xxhash64("file_path"))
        .sortWithinPartitions("path_hash", "file_path", "volume", "line_no")
        .select("file_path", "volume", concat("line_text", lit("\n")).cast("binary"))
    )
    sorted_df.mapInArrow(write_partition, schema(file_path=TEXT)).write.format(
        "noop"
    ).mode("append").save()


def _repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Balance rows across cores. Spark sizes tasks by bytes, but file opens dominate the cost."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "target")


def write_if_absent(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write each row's binary ``content`` to its ``target`` file unless that file already exists.

    Files are written lazily, when the result is evaluated. The result contains the remaining
    columns plus the ``size_bytes`` and SHA-256 ``checksum`` of each file as read back from storage.
    """
    location = require_arrow_location(folder)
    passthrough = {
        field.name: field.dataType for field in rows.drop("target", "content").schema
    }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_storage(location)
        for batch in batches:
            sizes, checksums = [], []
            for target, content in zip(batch["target"].to_pylist(), batch["content"]):
                path = f"{root}/{target}"
                if (stored_bytes := _read_bytes_if_exists(fs, path)) is None:
                    put_file(fs, path, [content.as_py()])
                    stored_bytes = _read_bytes_if_exists(fs, path)
                sizes.append(len(stored_bytes))
                checksums.append(hashlib.sha256(stored_bytes).hexdigest())
            yield (
                batch.drop_columns(["target", "content"])
                .append_column("size_bytes", pa.array(sizes, pa.int64()))
                .append_column("checksum", pa.array(checksums, pa.string()))
            )

    return _repartition_across_cores(rows).mapInArrow(
        write_partition, schema(**passthrough, size_bytes=LONG, checksum=TEXT)
    )


def read_target_files(rows: DataFrame, folder: Folder) -> DataFrame:
    """Add each ``target`` file's ``content`` (null if missing) without listing the folder."""
    location = require_arrow_location(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_storage(location)
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                sub_batch = batch.slice(start, _FILES_PER_BATCH)
                contents = [
                    _read_bytes_if_exists(fs, f"{root}/{name}")
                    for name in sub_batch["target"].to_pylist()
                ]
                yield sub_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )

    return _repartition_across_cores(rows).mapInArrow(
        read_partition, StructType([*rows.schema, *schema(content=BYTES)])
    )
