"""Reader and writer for the token shard file format.

    header   magic bytes, bytes per token id, and the SHA-256 of the compression dictionary
    frames   one checksummed zstandard frame per document, containing its little-endian token ids
    index    one `INDEX_ENTRY` per document, sorted by `doc_id` ascending, nulls last
    footer   the byte offset of the index

Any document can be read with a single seek, without decompressing the others.
"""

from __future__ import annotations

import hashlib
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from zstandard import ZstdCompressionDict, ZstdCompressor, ZstdDecompressor

from upkeep.functions.arrays import vector

MAGIC = b"TOKZSTD1"
HEADER = "<8sB32s"
FOOTER = "<Q"
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
COMPRESSION_LEVEL = 3


def create_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


class ShardWriter:
    """Appends documents to an open shard file. Call `finish` to write the index and footer."""

    def __init__(self, file: pa.NativeFile, dictionary: bytes, id_bytes: int) -> None:
        self.file = file
        self.id_bytes = id_bytes
        self.entries = []
        self.compressor = ZstdCompressor(
            COMPRESSION_LEVEL,
            ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        file.write(
            struct.pack(HEADER, MAGIC, id_bytes, hashlib.sha256(dictionary).digest())
        )

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        packed_ids = token_ids.astype(f"<u{self.id_bytes}")
        frames = [
            self.compressor.compress(packed_ids[start:stop].tobytes())
            for start, stop in pairwise(offsets)
        ]
        sizes = np.array([len(frame) for frame in frames])
        entries = np.empty(len(frames), INDEX_ENTRY)
        entries["doc_id"], entries["has_id"] = vector(doc_ids.fill_null(0)), vector(
            doc_ids.is_valid()
        )
        entries["offset"], entries["size"] = (
            self.file.tell() + np.cumsum(sizes) - sizes,
            sizes,
        )
        entries["n_tokens"] = np.diff(offsets)
        self.file.write(b"".join(frames))
        self.entries.append(entries)

    def finish(self) -> np.ndarray:
        index = np.concatenate(self.entries)
        self.file.write(index.tobytes() + struct.pack(FOOTER, self.file.tell()))
        return index


class ShardReader:
    """Loads the `index` of an open shard and provides random access to its documents' token ids."""

    def __init__(self, file: pa.NativeFile, dictionary: bytes) -> None:
        magic, self.id_bytes, digest = struct.unpack(
            HEADER, file.read_at(struct.calcsize(HEADER), 0)
        )
        if magic != MAGIC:
            raise ValueError("This is not a token shard")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("This shard was written with another dictionary")
        index_end = file.size() - struct.calcsize(FOOTER)
        (index_start,) = struct.unpack(
            FOOTER, file.read_at(struct.calcsize(FOOTER), index_end)
        )
        self.index = np.frombuffer(
            file.read_at(index_end - index_start, index_start), INDEX_ENTRY
        )
        self.file = file
        self.decompressor = ZstdDecompressor(ZstdCompressionDict(dictionary))

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and document offsets for the index entries in [`start`, `stop`)."""
        frame_offsets = np.cumsum([0, *self.index["size"][start:stop].tolist()])
        compressed = self.file.read_at(
            int(frame_offsets[-1]), int(self.index["offset"][start])
        )
        frames = [
            self.decompressor.decompress(compressed[lo:hi])
            for lo, hi in pairwise(frame_offsets)
        ]
        token_offsets = np.cumsum([0, *map(len, frames)]) // self.id_bytes
        return np.frombuffer(b"".join(frames), f"<u{self.id_bytes}"), token_offsets
