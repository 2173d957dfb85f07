"""Disk-backed containers that let a task sort more suffixes than fit in memory.

A block of records is a matrix with one row per field and one column per record. Each container
buffers records up to a memory limit and spills to disk beyond it.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import Self

import numpy as np
from pyarrow import fs

_FENCES_PER_BLOCK = 128


class ScratchSpace:
    """A spill directory for one task attempt, created lazily and deleted on exit.

    ``base_uri`` is a path or URI that PyArrow can write to. Random-access arrays that exceed the
    memory limit are memory-mapped if it is on a mounted file system, and otherwise stay in memory.
    """

    def __init__(self, base_uri: str, memory_bytes: int, block_records: int = 2**14):
        self.memory_bytes = memory_bytes
        self.block_records = block_records
        self._shared = base_uri.replace("s3a://", "s3://", 1)
        self._system = None
        self._folder = None
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._folder:
            self._system.delete_dir(self._folder)

    def _new_file(self) -> str:
        if not self._folder:
            self._system, parent = fs.FileSystem.from_uri(self._shared)
            self._folder = f"{parent}/spill-{uuid.uuid4().hex}"
            self._system.create_dir(self._folder)
        return f"{self._folder}/{next(self._numbers)}"

    def zeros(self, length: int, dtype: np.dtype) -> np.ndarray:
        if length * np.dtype(dtype).itemsize > self.memory_bytes:
            path = self._new_file()
            if isinstance(self._system, fs.LocalFileSystem):
                return np.asarray(np.memmap(path, dtype, "w+", shape=length))
        return np.zeros(length, dtype)

    def joined(self, chunks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
        """Concatenate ``chunks`` into one array without knowing the total length in advance."""
        stack, end = SpillingStack(self), 0
        for chunk in chunks:
            stack.push(chunk.astype(dtype)[None])
            end += len(chunk)
        result = self.zeros(end, dtype)
        for (chunk,) in stack.drain():
            result[end - len(chunk) : end] = chunk
            end -= len(chunk)
        return result

    def spilled(self, records: np.ndarray) -> Iterator[np.ndarray]:
        """Spill records to a file immediately and return a lazy iterator over its blocks."""
        path = self._new_file()
        with self._system.open_output_stream(path) as file:
            file.write(np.ascontiguousarray(records.T))
        return self._read_back(path, records.dtype, len(records), records.nbytes)

    def _read_back(
        self, path: str, dtype: np.dtype, num_fields: int, total_bytes: int
    ) -> Iterator[np.ndarray]:
        block_bytes = self.block_records * num_fields * dtype.itemsize
        for offset in range(0, total_bytes, block_bytes):
            with self._system.open_input_file(path) as file:
                content = file.read_at(min(block_bytes, total_bytes - offset), offset)
            yield np.frombuffer(content, dtype).reshape(-1, num_fields).T
        self._system.delete_file(path)


class SpillingStack:
    """A LIFO stack of blocks that spills to disk beyond the memory limit."""

    def __init__(self, scratch: ScratchSpace):
        self._scratch = scratch
        self._entries = []
        self._held = 0

    def push(self, block: np.ndarray) -> None:
        self._held += block.nbytes
        if block.size:
            fits_in_memory = self._held <= self._scratch.memory_bytes
            self._entries.append(
                [block] if fits_in_memory else self._scratch.spilled(block)
            )

    def drain(self) -> Iterator[np.ndarray]:
        while self._entries:
            yield np.hstack(list(self._entries.pop()))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort integer keys.

    Sorting the keys with their indices packed into the low bits is faster than ``argsort``.
    """
    min_key = keys.min(initial=np.iinfo(keys.dtype).max)
    index_bits = len(keys).bit_length()
    keys = keys - min_key
    packed_dtype = (
        np.int32 if int(keys.max(initial=0)) < 2 ** (31 - index_bits) else np.int64
    )
    packed = (keys.astype(packed_dtype, copy=False) << index_bits) | np.arange(
        len(keys), dtype=packed_dtype
    )
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def sort_by_key(blocks: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate the blocks and stably sort their records by the first field."""
    records = np.hstack(list(blocks))
    is_sorted = (records[0, 1:] >= records[0, :-1]).all()
    return records if is_sorted else records.take(stable_argsort(records[0]), axis=1)


class _SortedRun:
    """A sorted run of records. ``head`` is buffered in memory and the rest may be on disk."""

    def __init__(self, blocks: Iterable[np.ndarray]):
        self._rest = iter(blocks)
        self.head = next(self._rest)

    def first_keys(self, limit: int) -> np.ndarray:
        if (
            self.head.shape[1] < limit
            and (next_block := next(self._rest, None)) is not None
        ):
            self.head = np.hstack([self.head, next_block])
        return self.head[0, :limit]

    def take(self, limit: int) -> np.ndarray:
        records, self.head = self.head[:, :limit], self.head[:, limit:]
        return records


class SpillingPriorityQueue:
    """A priority queue of records keyed by their first field, with ties popped in insertion order.

    Each push adds a sorted run. When the in-memory runs exceed the memory limit, they are merged
    and spilled to disk as a single run, of which only the next block is buffered.
    """

    def __init__(self, scratch: ScratchSpace):
        self._scratch = scratch
        self._on_disk = []
        self._in_memory = []
        self._held = 0

    def push(self, sorted_records: np.ndarray) -> None:
        """Add records that are already sorted by key."""
        if sorted_records.size:
            self._in_memory.append(_SortedRun([sorted_records]))
            self._held += sorted_records.nbytes
        if self._held > self._scratch.memory_bytes:
            merged = sort_by_key(run.head for run in self._in_memory)
            self._on_disk.append(_SortedRun(self._scratch.spilled(merged)))
            self._in_memory, self._held = [], 0

    def pop(self) -> np.ndarray | None:
        """Remove and return about one block of the lowest-keyed records, or None if empty."""
        block_size = self._scratch.block_records
        for runs in (self._on_disk, self._in_memory):
            runs[:] = [run for run in runs if len(run.first_keys(block_size))]
        head_keys = {
            run: run.head[0, :block_size]
            for run in chain(self._on_disk, self._in_memory)
        }
        if not head_keys:
            return None
        stride = -(-block_size // _FENCES_PER_BLOCK)
        rank = block_size // stride - 1
        fence_keys = np.concatenate(
            [keys[stride - 1 :: stride] for keys in head_keys.values()]
        )
        if len(fence_keys) <= rank:
            return sort_by_key(run.take(block_size) for run in head_keys)
        pivot = np.partition(fence_keys, rank)[rank]
        bounds = np.array([pivot, pivot + 1])
        num_below, num_at_or_below = np.array(
            [keys.searchsorted(bounds) for keys in head_keys.values()]
        ).T
        # Fill the rest of the block with records equal to the pivot, taking from older runs first.
        cumulative_ties = np.minimum(
            np.cumsum(num_at_or_below - num_below), max(block_size - num_below.sum(), 0)
        )
        take_counts = (num_below + np.diff(cumulative_ties, prepend=0)).tolist()
        return sort_by_key(run.take(n) for run, n in zip(head_keys, take_counts) if n)
