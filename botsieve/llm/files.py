"""Binary files that tasks write and read themselves, on any store that pyarrow can open."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def task_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its real name once it is whole.

    A task that is lost half-way leaves nothing that readers see, and its retry writes the same
    rows under the same name.
    """
    store, path = _resolve_filesystem(folder)
    store.create_dir(path)
    draft = f"{path}/_draft-{uuid.uuid4().hex}"
    with store.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    store.move(draft, f"{path}/{name}")


def open_input(path: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    store, location = _resolve_filesystem(path)
    return store.open_input_file(location)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """``path`` is qualified the way Hadoop prints it: with a scheme, and without escapes."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
