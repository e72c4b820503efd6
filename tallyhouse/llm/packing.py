"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). Each bin is a
context window. The packer counts the partially filled windows at each fill level and assigns each
document to the level that minimizes the sum of squared counts. This keeps gaps of all sizes
available, so most documents find an exact fit.

Each input partition is packed as a single stream, so neither text nor token IDs are shuffled.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.encoding import ID_TYPE, shared_encoder
from tallyhouse.llm.workers import ship_library, iter_text_slices

ID_BYTES = ID_TYPE.itemsize

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOWS_SCHEMA = pa.schema(
    {
        "ids": pa.binary(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_IDS_PER_BATCH = 1 << 20
# Flush and reset the packer when the total token capacity of its open windows exceeds this limit.
_MAX_BUFFERED_IDS = 1 << 24


class Piece(NamedTuple):
    """A contiguous slice of a document's token IDs, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    max_padding: float = 0.005,
) -> DataFrame:
    """Return one row per packed window: ``sequence_id``, ``ids``, ``n_tokens`` and ``pieces``.

    Each document is tokenized and terminated with ``end_id``, so null or empty text yields only
    that token. Duplicate rows and null doc_ids are preserved. Empty input produces no windows.

    ``ids`` holds little-endian uint32 token IDs, padded to ``capacity`` unless ``n_tokens`` is a
    power of two. Each entry in ``pieces`` has doc_id, start (within the document), length,
    doc_tokens and offset (within the window). Sequence IDs are unique but not consecutive.

    Documents longer than a window are split. A few more are split at the end of a stream, until
    the unused fraction of its capacity is at most ``max_padding`` or the window count is minimal.

    Each partition is first sorted by hash, so task retries produce the same windows regardless of
    input row order. The result does depend on the partitioning.
    """
    if capacity < 1:
        raise ValueError("a window holds at least one token")
    ship_library(docs.sparkSession)
    pack = partial(
        _pack_partition,
        definition=docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        end_id=end_id,
        capacity=capacity,
        pad_id=pad_id,
        max_padding=max_padding,
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.sortWithinPartitions(xxhash64("doc_id"), "text")
    windows = texts.mapInArrow(pack, from_arrow_schema(_WINDOWS_SCHEMA))
    return windows.select(monotonically_increasing_id().alias("sequence_id"), "*")


class SumOfSquaresPacker:
    """Online bin packer that places pieces one at a time and yields each window once it is full."""

    def __init__(self, capacity: int, max_padding: float):
        self._capacity = capacity
        self._max_padding = max_padding
        self._reset()

    def pack(self, documents: Iterable[Piece]) -> Iterator[Window]:
        for document in documents:
            for start in range(0, document.length, self._capacity):
                if full_window := self._place(
                    document.part(start, start + self._capacity)
                ):
                    yield full_window
            if self._open * self._capacity > _MAX_BUFFERED_IDS:
                yield from self._close()
        yield from self._close()

    def _reset(self) -> None:
        self._at_level: list[list[Window]] = [[] for _ in range(self._capacity)]
        self._open = self._tokens = 0
        # Change in the sum of squares when a window leaves or reaches each fill level. Empty and
        # full windows are not counted. Leaving a level that has no windows has infinite cost.
        self._leaving = np.full(self._capacity + 1, np.inf)
        self._reaching = np.ones(self._capacity + 1)
        self._leaving[0] = self._reaching[self._capacity] = 0

    def _place(self, piece: Piece) -> Window | None:
        """Place a piece and return its window if it is now full. Ties favor the fuller window."""
        length = piece.length
        max_level = self._capacity - length
        costs = self._leaving[: max_level + 1] + self._reaching[length:]
        level = max_level - int(costs[::-1].argmin())
        window = self._at_level[level].pop() if level else []
        window.append(piece)
        self._tokens += length
        if level:
            self._recount(level, -1)
        if level == max_level:
            return window
        self._at_level[level + length].append(window)
        self._recount(level + length, +1)
        return None

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._at_level[level])
        self._open += delta
        self._leaving[level] = 1 - 2 * count if count else np.inf
        self._reaching[level] = 1 + 2 * count

    def _close(self) -> Iterator[Window]:
        """Flush all windows, splitting the emptiest across the largest gaps to limit padding."""
        windows = deque(window for level in self._at_level for window in level)
        unused = sum(map(self._gap, windows))
        while unused >= self._capacity and unused > self._max_padding * (
            self._tokens + unused
        ):
            unused -= self._capacity
            for piece in windows.popleft():
                while piece.length:
                    gap = self._gap(windows[0])
                    windows[0].append(piece.part(0, gap))
                    if piece.length >= gap:
                        yield windows.popleft()
                    piece = piece.part(gap, piece.length)
        yield from windows
        self._reset()

    def _gap(self, window: Window) -> int:
        return self._capacity - sum(piece.length for piece in window)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    capacity: int,
    pad_id: int,
    max_padding: float,
) -> Iterator[pa.RecordBatch]:
    documents = _tokenize_batches(batches, definition.value, end_id)
    windows = SumOfSquaresPacker(capacity, max_padding).pack(documents)
    rows = (_window_to_row(window, capacity, pad_id) for window in windows)
    while batch := list(islice(rows, _IDS_PER_BATCH // capacity + 1)):
        yield pa.RecordBatch.from_pylist(batch, _WINDOWS_SCHEMA)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[Piece]:
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            encoded = shared_encoder(tokenizer_json).encode(batch["text"][row_slice])
            for doc_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded, strict=True
            ):
                yield Piece(doc_id, len(ids) // ID_BYTES + 1, 0, ids + eos_bytes)


def _window_to_row(window: Window, capacity: int, pad_id: int) -> dict:
    pieces, n_tokens = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    padding = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    ids = (
        b"".join(piece.ids for piece in window)
        + pad_id.to_bytes(ID_BYTES, "little") * padding
    )
    return {"ids": ids, "n_tokens": n_tokens, "pieces": pieces}
