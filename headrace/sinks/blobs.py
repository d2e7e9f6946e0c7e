"""Write the values of a binary column as individual files. Writes run on executors."""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from headrace.session import register_pickle_by_value_once
from headrace.storage.folders import Location

register_pickle_by_value_once(__name__)

_MAX_SEGMENT_LENGTH = 200


def path_segment(text: str) -> str:
    """Return a SQL expression that encodes source text as a single path segment, preventing path traversal."""
    escaped = f"regexp_replace(url_encode({text}), r'^\\.', '%2E')"
    return f"IF(length({escaped}) BETWEEN 1 AND {_MAX_SEGMENT_LENGTH}, {escaped}, sha2({text}, 256))"


def write_files(files_df: DataFrame, folder: Location) -> DataFrame:
    """Return each row's ``path`` and ``file_size``, writing non-null ``content`` when the result is evaluated.

    Paths are relative and built with :func:`path_segment`. A path must uniquely identify its content, because
    existing files are not overwritten.
    """
    with_size_df = files_df.selectExpr(
        "path", "bigint(length(content)) AS file_size", "content"
    )
    return with_size_df.mapInArrow(
        partial(_write_batches, folder.uri()), "path string, file_size bigint"
    )


def _write_batches(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(folder_uri)
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            target_path = posixpath.join(root, path)
            if not content.is_valid or file_system.get_file_info(target_path).is_file:
                continue
            file_system.create_dir(posixpath.dirname(target_path))
            # Write to a temporary file first, so a failed task cannot leave a partial file at the target path.
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid.uuid4().hex}.draft"
            )
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, target_path)
        yield batch.select(["path", "file_size"])
