"""Files that tasks write to and read from shared storage themselves.

File names are unique to the attempt that wrote them, and only files named in a manifest
count, so a repeated task or a lost executor leaves nothing that is read twice.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
from pyarrow import fs

MAGIC = b"QARR"


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path behind a folder's URI or absolute path."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder)


def attempt_name(prefix: str, suffix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}{suffix}"


def write_file(folder: str, name: str, content: bytes) -> None:
    """Write under a temporary name, then rename."""
    system, path = storage(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/_{name}.tmp", compression=None) as out:
        out.write(content)
    system.move(f"{path}/_{name}.tmp", f"{path}/{name}")


def read_file(folder: str, name: str) -> bytes:
    system, path = storage(folder)
    with system.open_input_stream(f"{path}/{name}", compression=None) as source:
        return source.read()


def pack_arrays(arrays: dict[str, np.ndarray], **meta: int) -> bytes:
    """Named arrays behind one JSON header."""
    header = json.dumps({"meta": meta, "arrays": [[k, a.dtype.str, list(a.shape)] for k, a in arrays.items()]}).encode()
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *(np.ascontiguousarray(a).tobytes() for a in arrays.values())])


def unpack_arrays(content: bytes) -> tuple[dict[str, np.ndarray], dict[str, int]]:
    if content[:4] != MAGIC:
        raise ValueError("not a file of named arrays")
    at = 8 + int.from_bytes(content[4:8], "little")
    header = json.loads(content[8:at])
    arrays = {}
    for name, kind, shape in header["arrays"]:
        n = int(np.prod(shape))
        arrays[name] = np.frombuffer(content, kind, n, at).reshape(shape)
        at += n * np.dtype(kind).itemsize
    return arrays, header["meta"]
