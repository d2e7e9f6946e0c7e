"""Zip archive extraction, which Spark has no built-in function for. This module runs on executors."""

import io
import zipfile
import zlib

import pyarrow as pa

from headrace.session import register_pickle_by_value_once

register_pickle_by_value_once(__name__)

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def first_json_members(archives: pa.Array) -> pa.Array:
    """Return the bytes of each archive's first ``.json`` member, or null if the archive has none or is corrupt."""
    return pa.array(
        (_read_first_json_member(archive.as_py()) for archive in archives), pa.binary()
    )


def _read_first_json_member(archive: bytes | None) -> bytes | None:
    try:
        with zipfile.ZipFile(io.BytesIO(archive or b"")) as zip_file:
            member = next(
                (
                    entry
                    for entry in zip_file.infolist()
                    if entry.filename.endswith(".json")
                ),
                None,
            )
            return zip_file.read(member) if member else None
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
