"""Binary files in a shared folder, as tasks see them."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


class SharedFolder:
    """A folder named by a full URI, on any file system that Arrow has a client for."""

    def __init__(self, uri: str) -> None:
        uri = re.sub(r"^s3[an]:", "s3:", quote(uri, safe=":/@"))
        self._files, self._path = FileSystem.from_uri(uri)

    def open(self, name: str) -> pa.NativeFile:
        """A file for reading at any position."""
        return self._files.open_input_file(f"{self._path}/{name}")

    def publish(self, name: str, content: bytes) -> None:
        """Write a file under a hidden name first, so that a lost task leaves no half of it."""
        self._files.create_dir(self._path)
        draft = f"{self._path}/.{name}.{uuid.uuid4().hex}"
        with self._files.open_output_stream(draft) as stream:
            stream.write(content)
        self._files.move(draft, f"{self._path}/{name}")
