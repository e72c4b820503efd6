"""Utilities for operators that run NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import NamedTuple
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

import tallyhouse
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import scratch_root

# Bytes of text a task processes at once. The derived words, hashes and IDs use about 20x as much.
_SLICE_BYTES = 4 << 20

_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those added later."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(tallyhouse.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        scratch_dir = Folder(spark, scratch_root(spark))
        zip_name = f"tallyhouse-{uuid4().hex}.zip"
        scratch_dir.create(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(scratch_dir.url(zip_name))
        _shipped_contexts.add(spark.sparkContext)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of a few megabytes, without splitting any individual text."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


class DictionaryEncodedWords(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split non-null texts into dictionary-encoded words so each distinct word is processed once."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = (flat if is_word.all() else flat.filter(is_word)).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return DictionaryEncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which the JVM treats as opaque."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column produced by ``to_binary`` into its values and offsets."""
    packed = column.cast(pa.large_binary()).combine_chunks()
    if not packed.total_values_length:
        return np.zeros(0, dtype), np.zeros(len(packed) + 1, np.int64)
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[packed.offset :][
        : len(packed) + 1
    ]
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
