"""Suffix array and longest common prefix (LCP) array construction by external induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), using the priority queues and LCP induction of
Bingmann, Fischer and Osipov (2013), vectorized over blocks of suffixes.

A text is a symbol array of concatenated strings, each terminated by the sentinel 0. Sentinels sort
first, by position, and no common prefix extends past one. A suffix is *L-type* if it is greater
than the next suffix and *S-type* otherwise. An *LMS* (leftmost S-type) suffix is a sentinel, or an
S-type suffix directly after an L-type one. Sorted LMS suffixes induce the order of the L-type
suffixes, which in turn induce the order of the S-type ones. The LMS suffixes themselves are sorted
by recursing on a reduced text of LMS substring ranks.

Suffixes are processed as blocks of (key, position, LCP with the previous suffix) tuples. The key
is twice the first symbol, negated in a descending pass, plus 1 for the seeds of a pass, so that
seeds sort after the induced suffixes with the same first symbol.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from farecraft.llm.spill import (
    ScratchSpace,
    SpillingPriorityQueue,
    SpillingStack,
    sort_by_key,
    stable_argsort,
)

KEY, POSITION, SHARED = range(3)


def _index_dtype(text: np.ndarray) -> type:
    return np.int32 if len(text) < 2**29 else np.int64


def _compute_lcp(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray | int
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, capped at ``max_lcp``.

    Symbols are compared one at a time at first, then in larger chunks.
    """
    lengths = np.broadcast_to(max_lcp, left.shape).astype(left.dtype)
    active, depth = np.flatnonzero(lengths), 0
    while len(active):
        offsets = np.arange(
            depth, depth := depth + (1 if depth < 4 else min(depth, 32))
        )[:, None]
        left_symbols, right_symbols = (
            text.take(side.take(active) + offsets, mode="clip")
            for side in (left, right)
        )
        mismatch = (left_symbols != right_symbols) | (left_symbols == 0)
        done = np.flatnonzero(mismatch.any(axis=0))
        first_mismatch = mismatch[:, done].argmax(axis=0) if len(offsets) > 1 else 0
        lengths[active[done]] = np.minimum(
            lengths[active[done]], offsets[first_mismatch, 0]
        )
        active = active.compress(lengths.take(active) > depth)
    return lengths


def _range_minimum_query(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range of values, using a sparse table."""
    levels = np.frexp((stops - starts).astype(np.float32))[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level, row in enumerate(table[:-1]):
        np.minimum(
            row[: -(1 << level)],
            row[1 << level :],
            out=table[level + 1, : -(1 << level)],
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + stops - (1 << levels))
    )


class _LcpInducer:
    """Derives the LCP values of induced suffixes from those of the scanned suffixes.

    The LCP of two adjacent suffixes with the same first symbol is one more than the LCP of their
    successors, which is the minimum LCP value scanned between those successors.
    """

    def __init__(self, alphabet_size: int, max_lcp: int, scratch: ScratchSpace):
        self.depth, self.scanned = max_lcp, 1
        self.last_inducer = scratch.zeros(alphabet_size, np.int64)
        self.last_at_most = np.zeros(max_lcp + 1, np.int64)

    def scan(
        self, lcps: np.ndarray, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Consume a block's LCPs and return those of the sorted suffixes ``inducers`` induce."""
        lcps = lcps.astype(np.min_scalar_type(self.depth))
        bounds = np.flatnonzero(np.diff(symbols, prepend=0, append=0))
        heads, tails = bounds[:-1], bounds[1:] - 1
        starts = np.roll(inducers, 1) + 1
        starts[heads] = 0
        min_lcps = _range_minimum_query(lcps, starts, inducers + 1).astype(np.int32)
        # A symbol's first suffix in this block follows the last one an earlier block induced, if any.
        prev_inducers = self.last_inducer[symbols[heads]]
        head_lcps = np.minimum(
            min_lcps[heads], self.last_at_most.searchsorted(prev_inducers, "right")
        )
        min_lcps[heads] = np.where(prev_inducers > 0, head_lcps, -1)

        self.last_inducer[symbols[tails]] = self.scanned + inducers[tails]
        suffix_min = np.minimum.accumulate(lcps[::-1])[::-1]
        stops = suffix_min.searchsorted(
            np.arange(self.depth + 1, dtype=lcps.dtype), "right"
        )
        self.last_at_most[stops > 0] = self.scanned + stops[stops > 0] - 1
        self.scanned += len(lcps)
        return np.minimum(min_lcps + 1, self.depth)


def _shift_to_predecessors(tuples: np.ndarray) -> np.ndarray:
    """Shift tuples in place to the preceding text position and mark their LCPs as unknown."""
    tuples[POSITION] -= 1
    tuples[SHARED:] = -1
    return tuples


class _InductionPass:
    """One scan of the priority queue, in which popped suffixes induce their predecessors."""

    def __init__(
        self, text: np.ndarray, direction: int, lcp_inducer: _LcpInducer | None
    ):
        self.text = text
        self.direction = direction
        self.prefixes = lcp_inducer

    def _keys_before(self, tuples: np.ndarray) -> np.ndarray:
        return self.text.take(tuples[POSITION] - 1).astype(tuples.dtype) * (
            2 * self.direction
        )

    def _induced(self, tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted tuples induced by ``tuples``, and the indices of their inducers."""
        keys = self._keys_before(tuples)
        inducers = np.flatnonzero((keys >= tuples[KEY]) & (keys != 0))
        inducers = inducers.take(stable_argsort(keys.take(inducers)))
        induced = _shift_to_predecessors(tuples.take(inducers, axis=1))
        induced[KEY] = keys.take(inducers)
        return induced, inducers

    def _completed(self, block: np.ndarray) -> np.ndarray:
        """Return the block plus all suffixes it transitively induces within its own key range."""
        max_key = block[KEY, -1]

        def filter_inducers(tuples: np.ndarray, min_gap: int) -> np.ndarray:
            keys = self._keys_before(tuples)
            return tuples.compress(
                (keys >= tuples[KEY] + min_gap) & (keys < max_key) & (keys != 0), 1
            )

        def expand_runs(tuples: np.ndarray) -> Iterator[np.ndarray]:
            """Yield successive predecessors along runs of one symbol, which are already sorted."""
            while (
                tuples := tuples.compress(self._keys_before(tuples) == tuples[KEY], 1)
            ).size:
                yield _shift_to_predecessors(tuples)

        if block[KEY, 0] == max_key or not (inducers := filter_inducers(block, 0)).size:
            return block
        from_lower_keys = inducers[:, :0]
        while True:
            inserted = [
                from_lower_keys,
                *expand_runs(np.hstack([inducers, from_lower_keys])),
            ]
            induced, _ = self._induced(
                filter_inducers(sort_by_key([inducers, *inserted]), 1)
            )
            if induced.size == from_lower_keys.size:
                return sort_by_key([block, *inserted])
            from_lower_keys = induced

    def _fill_in_prefixes(self, block: np.ndarray, prev_tuple: np.ndarray) -> None:
        """Compute, by direct comparison, the LCP values that the queue did not provide.

        This covers suffixes inserted by ``_completed`` and any seed that follows an induced suffix.
        """
        keys, positions = np.hstack([prev_tuple, block[:SHARED]])
        is_seed_boundary = (keys[1:] ^ keys[:-1]) == 1
        missing = np.flatnonzero(is_seed_boundary | (block[SHARED] < 0))
        neighbours = positions[missing], positions[missing + 1]
        block[SHARED, missing] = _compute_lcp(
            self.text, *neighbours, self.prefixes.depth
        )

    def scan(
        self, seeds: Iterable[np.ndarray], scratch: ScratchSpace
    ) -> Iterator[np.ndarray]:
        """Yield the seeds and all induced suffixes in pass order. Seed blocks must be sorted."""
        queue = SpillingPriorityQueue(scratch)
        for block in seeds:
            block[KEY] = np.abs(block[KEY]) * self.direction + 1
            queue.push(block)
        prev_tuple = np.ones((SHARED, 1), _index_dtype(self.text))
        while (block := queue.pop()) is not None:
            block = self._completed(block)
            induced, inducers = self._induced(block)
            if self.prefixes:
                self._fill_in_prefixes(block, prev_tuple)
                induced[SHARED] = self.prefixes.scan(
                    block[SHARED], inducers, abs(induced[KEY]) >> 1
                )
            queue.push(induced[:, induced[KEY].searchsorted(block[KEY, -1]) :])
            prev_tuple = block[:SHARED, -1:].copy()
            yield block


def _reverse_suffix_blocks(
    blocks: Iterable[np.ndarray], scratch: ScratchSpace
) -> Iterator[np.ndarray]:
    """Yield sorted suffixes in reverse, realigning each LCP to the new previous suffix."""
    stack, carry = SpillingStack(scratch), 0
    for block in blocks:
        stack.push(block)
    for block in stack.drain():
        reversed_block = block[:, ::-1].copy()
        reversed_block[SHARED:, 1:] = block[SHARED:, :0:-1]
        reversed_block[SHARED:, 0], carry = carry, block[SHARED:, 0]
        yield reversed_block


def _induced_sort(
    text: np.ndarray,
    alphabet_size: int,
    lms_blocks: Iterable[np.ndarray],
    max_lcp: int,
    scratch: ScratchSpace,
) -> Iterator[np.ndarray]:
    """Induce all non-sentinel suffixes, in descending order, from ascending LMS suffixes.

    A ``max_lcp`` of 0 skips the LCP computation.
    """
    l_pass, s_pass = (
        _InductionPass(
            text,
            direction,
            _LcpInducer(alphabet_size, max_lcp, scratch) if max_lcp else None,
        )
        for direction in (1, -1)
    )
    l_blocks = (
        block.compress(block[KEY] & 1 == 0, axis=1)
        for block in l_pass.scan(lms_blocks, scratch)
    )
    return s_pass.scan(_reverse_suffix_blocks(l_blocks, scratch), scratch)


def _chunk_slices(length: int, scratch: ScratchSpace) -> Iterator[slice]:
    step = scratch.block_records
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def _find_lms_positions(
    text: np.ndarray, scratch: ScratchSpace
) -> Iterator[np.ndarray]:
    """Yield the LMS positions in text order.

    A descent followed by a run of equal symbols stays pending until the next symbol change.
    """
    pending = np.empty(0, np.int64)
    for chunk in _chunk_slices(len(text), scratch):
        symbols = text[chunk]
        previous = np.concatenate([text.take([chunk.start - 1]), symbols[:-1]])
        changes = np.flatnonzero((symbols != previous) | (symbols == 0))
        is_descent = np.concatenate(
            [np.ones(len(pending), bool), (symbols < previous)[changes]]
        )
        is_sentinel = np.concatenate(
            [np.zeros(len(pending), bool), symbols[changes] == 0]
        )
        changes = np.concatenate([pending, changes + chunk.start])
        yield changes[is_sentinel | (is_descent & ~np.append(is_descent[1:], True))]
        pending = changes[-1:][(is_descent & ~is_sentinel)[-1:]]


def _build_seed_tuples(
    text: np.ndarray, positions: np.ndarray, *lcps: np.ndarray
) -> np.ndarray:
    return np.stack(
        [2 * text.take(positions).astype(positions.dtype), positions, *lcps]
    )


def _rank_lms_substrings(
    text: np.ndarray,
    alphabet_size: int,
    lms_positions: np.ndarray,
    scratch: ScratchSpace,
) -> tuple[np.ndarray, int]:
    """Return the reduced text, which holds each LMS substring's rank, and its alphabet size.

    Inducing from LMS suffixes in any order sorts the LMS substrings. Sentinels keep rank 0.
    """
    lms_ids = scratch.zeros(len(text), lms_positions.dtype)
    for chunk in _chunk_slices(len(lms_positions), scratch):
        lms_ids[lms_positions[chunk]] = np.arange(chunk.start, chunk.stop) + 1
    seeds = (
        sort_by_key([_build_seed_tuples(text, lms_positions[chunk])])
        for chunk in _chunk_slices(len(lms_positions), scratch)
    )
    reduced_text = scratch.zeros(len(lms_positions), lms_positions.dtype)
    num_distinct = 0
    previous = (0, 0)
    for block in _induced_sort(text, alphabet_size, seeds, 0, scratch):
        indices = lms_ids.take(block[POSITION].compress(block[KEY] & 1 == 0))
        if not len(indices := indices.compress(indices > 0) - 1):
            continue
        starts = np.concatenate([[previous[0]], lms_positions.take(indices)])
        lengths = np.concatenate(
            [[previous[1]], lms_positions.take(indices + 1) - starts[1:] + 1]
        )
        compare_lengths = lengths[1:] * (lengths[1:] == lengths[:-1])
        is_new = (
            _compute_lcp(text, starts[:-1], starts[1:], compare_lengths) < lengths[1:]
        )
        reduced_text[indices] = ranks = num_distinct + np.cumsum(is_new)
        num_distinct = int(ranks[-1])
        previous = (starts[-1], lengths[-1])
    for chunk in _chunk_slices(len(reduced_text), scratch):
        reduced_text[chunk] = np.where(
            reduced_text[chunk] > 0, num_distinct + 1 - reduced_text[chunk], 0
        )
    return reduced_text, num_distinct + 1


def _sort_lms_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, scratch: ScratchSpace
) -> Iterator[np.ndarray]:
    """Yield the LMS suffixes in ascending order, with their LCP values.

    The LCP of two neighbours spans their equal LMS substrings plus a prefix of the next one.
    """
    lms_positions = scratch.joined(
        _find_lms_positions(text, scratch), _index_dtype(text)
    )
    num_non_sentinels = 0
    for chunk in _chunk_slices(len(lms_positions), scratch):
        sentinels = lms_positions[chunk][text.take(lms_positions[chunk]) == 0]
        num_non_sentinels += len(lms_positions[chunk]) - len(sentinels)
        yield _build_seed_tuples(text, sentinels, np.zeros_like(sentinels))
    if not num_non_sentinels:
        return
    reduced_blocks = sort_suffixes(
        *_rank_lms_substrings(text, alphabet_size, lms_positions, scratch),
        max_lcp,
        scratch,
    )
    last_index = [len(lms_positions) - 1]
    for _, indices, reduced_lcps in _reverse_suffix_blocks(reduced_blocks, scratch):
        prev_indices = np.concatenate([last_index, indices[:-1]])
        last_index = indices[-1:]
        positions = lms_positions.take(indices)
        tail_starts = lms_positions.take(indices + reduced_lcps)
        lcps = np.minimum(tail_starts - positions, max_lcp)
        lcps += _compute_lcp(
            text,
            lms_positions.take(prev_indices + reduced_lcps),
            tail_starts,
            max_lcp - lcps,
        )
        yield _build_seed_tuples(text, positions, lcps)


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, scratch: ScratchSpace
) -> Iterator[np.ndarray]:
    """Yield blocks of all non-sentinel suffixes of ``text`` in descending order.

    All symbols must be below ``alphabet_size``. Each suffix has its ``POSITION`` and, in
    ``SHARED``, its LCP with the previous suffix, capped at ``max_lcp``.
    """
    return _induced_sort(
        text,
        alphabet_size,
        _sort_lms_suffixes(text, alphabet_size, max_lcp, scratch),
        max_lcp,
        scratch,
    )
