"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A single suffix array over the whole corpus would have to be built on one node. Instead, texts are
split into overlapping *segments* and sharded so that identical windows are always co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings, so identical
   windows have the same anchor. Consecutive windows with the same anchor form a segment.
2. A segment with a unique anchor cannot contain a repeat. Identical segments are deduplicated and
   marked as fully repeated. Up to this point, only hashes are shuffled.
3. Distinct segments that share an anchor go to the same shard. Its suffixes are sorted by external
   induced sorting, and adjacent suffixes whose common prefix spans a full window mark the repeats.

Segments are treated as identical if both their anchor and a 64-bit hash of their bytes match.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from farecraft.llm.expressions import document_key
from farecraft.llm.frames import attach, unique_column_name, with_struct_fields
from farecraft.llm.induced_sort import POSITION, SHARED, sort_suffixes
from farecraft.llm.spill import ScratchSpace
from farecraft.llm.text_batches import to_struct_array, make_text_udf, to_utf8_bytes
from farecraft.operators.skew import skew_safe_join
from farecraft.session import Staging, checkpoint_reliably, eager_shuffle_cleanup
from farecraft.sources import files

MIN_REPEAT_BYTES = 200

_SEGMENT_FIELDS = {
    "start": "integer",
    "windows": "integer",
    "anchor": "long",
    "digest": "long",
}
_CONTENT_KEY = ["anchor", "digest"]
_PERIODIC_WINDOWS = 256
_WINDOWS_PER_BATCH = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a window to ``target_width``, at most doubling it each step."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _compute_anchors(
    data: bytes, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``min_bytes`` window's anchor, and the segment boundaries as window indices."""
    width = 8 if anchor_bytes >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
        * _HASH_MULTIPLIER
    )
    for step in _doubling_steps(width, anchor_bytes):
        hashes = (
            hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
        ) * _HASH_MULTIPLIER + hashes[step:]
    anchors = hashes
    for step in _doubling_steps(1, min_bytes - anchor_bytes + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    changes = anchors[1:] != anchors[:-1]
    boundaries = np.concatenate([[True], changes, [True]]).nonzero()[0]
    # If the anchor is unchanged after its substring leaves the window, it recurs within the
    # segment, as in periodic text. Splitting there at intervals keeps segments short and ensures
    # the anchor is counted more than once.
    if len(
        recurrences := (~changes & (hashes[: len(changes)] == anchors[1:])).nonzero()[0]
        + 1
    ):
        starts = boundaries[boundaries.searchsorted(recurrences) - 1]
        interval_starts = recurrences - (recurrences - starts) % _PERIODIC_WINDOWS
        boundaries = np.union1d(
            boundaries, recurrences[np.diff(interval_starts, prepend=-1) > 0]
        )
    return anchors, boundaries


def _split_into_segments(data: bytes, min_bytes: int, anchor_bytes: int) -> np.ndarray:
    """Return one column of ``_SEGMENT_FIELDS`` per segment. Each window is in exactly one."""
    segments = [np.empty((len(_SEGMENT_FIELDS), 0), np.int64)]
    for offset in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        chunk = data[offset : offset + _WINDOWS_PER_BATCH + min_bytes - 1]
        anchors, boundaries = _compute_anchors(chunk, min_bytes, anchor_bytes)
        starts, ends = boundaries[:-1], boundaries[1:]
        contents = map(
            chunk.__getitem__,
            map(slice, starts.tolist(), (ends + min_bytes - 1).tolist()),
        )
        digests = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64).view(
            np.int64
        )
        segments.append(
            [starts + offset, ends - starts, anchors[starts].view(np.int64), digests]
        )
    return np.hstack(segments)


def _segment_batch(
    texts: pa.Array, min_bytes: int, anchor_bytes: int
) -> pa.StructArray:
    segments_by_text = [
        _split_into_segments(data, min_bytes, anchor_bytes)
        for data in texts.to_pylist()
    ]
    offsets = np.cumsum([0, *(segments.shape[1] for segments in segments_by_text)])
    start, windows, anchor, digest = np.hstack(segments_by_text)
    columns = start.astype(np.int32), windows.astype(np.int32), anchor, digest
    list_arrays = (pa.ListArray.from_arrays(offsets, values) for values in columns)
    return to_struct_array(**dict(zip(_SEGMENT_FIELDS, list_arrays)))


def find_repeated_windows(
    strings: Iterable[pa.Array], min_bytes: int, scratch: ScratchSpace
) -> Iterator[np.ndarray]:
    """Yield a shard's runs of repeated windows as columns of (string index, offset, run length)."""
    lengths = [np.zeros(1, np.int64)]

    def encode_symbols(batch: pa.Array) -> np.ndarray:
        lengths.append(pc.binary_length(batch).to_numpy() + 1)
        symbols = (
            np.frombuffer(b"".join(batch.to_pylist()), np.uint8).astype(np.uint16) + 1
        )
        return np.insert(symbols, np.cumsum(lengths[-1] - 1), 0)

    text = scratch.joined(map(encode_symbols, strings), np.uint16)
    starts = np.cumsum(np.concatenate(lengths))
    is_repeated = scratch.zeros(len(text), bool)
    last_position = [0]
    for block in sort_suffixes(text, 257, min_bytes, scratch):
        positions = np.concatenate([last_position, block[POSITION]])
        matches = np.flatnonzero(block[SHARED] == min_bytes)
        last_position = positions[-1:]
        is_repeated[positions[matches]] = is_repeated[positions[matches + 1]] = True
    for offset in range(0, len(text), step := 16 * scratch.block_records):
        bounds = (
            np.flatnonzero(
                np.diff(
                    is_repeated[offset : offset + step], prepend=False, append=False
                )
            )
            + offset
        )
        string_ids = starts.searchsorted(bounds[::2], "right") - 1
        yield np.stack(
            [string_ids, bounds[::2] - starts[string_ids], bounds[1::2] - bounds[::2]]
        )


def _search_shards(
    segments: DataFrame,
    num_shards: int,
    min_bytes: int,
    memory_bytes: int,
    spill_dir: str,
) -> DataFrame:
    """Find each ``run`` of repeated windows in the ``data`` of distinct segments."""
    # Qualify the path, since PyArrow treats a path without a scheme as local to the executor.
    filesystem, path = files.resolve_hadoop_path(segments.sparkSession, spill_dir)
    spill_uri = filesystem.makeQualified(path).toUri().toASCIIString()

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_keys = []

        def iter_strings() -> Iterator[pa.Array]:
            for batch in batches:
                content_keys.append(
                    np.stack([batch[name].to_numpy() for name in _CONTENT_KEY])
                )
                yield batch["data"]

        with ScratchSpace(spill_uri, memory_bytes) as scratch:
            string_ids, *run_fields = np.hstack(
                list(find_repeated_windows(iter_strings(), min_bytes, scratch))
            )
        columns = [
            *np.hstack(content_keys)[:, string_ids],
            *np.array(run_fields, np.int32),
        ]
        yield pa.record_batch(columns, [*_CONTENT_KEY, "offset", "run"])

    sharded = segments.withColumn(
        "shard", pmod(xxhash64("anchor"), num_shards)
    ).groupBy("shard")
    return sharded.applyInArrow(
        search_shard, "anchor long, digest long, offset int, run int"
    )


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, anchor_bytes: int, staging: Staging
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    segment_udf = make_text_udf(
        partial(_segment_batch, min_bytes=min_bytes, anchor_bytes=anchor_bytes),
        ", ".join(f"{name} array<{dtype}>" for name, dtype in _SEGMENT_FIELDS.items()),
    )
    segment_arrays = checkpoint_reliably(
        with_struct_fields(texts, segment_udf("data")).drop("data")
    )
    anchor_counts = (
        segment_arrays.select(explode("anchor").alias("anchor"))
        .groupBy("anchor")
        .count()
    )
    shared_anchors = staging.keep(anchor_counts.filter("count > 1").select("anchor"))
    segments = segment_arrays.select("key", inline(arrays_zip(*_SEGMENT_FIELDS)))
    return staging.keep(
        skew_safe_join(segments, shared_anchors, ["anchor"], "left_semi")
    )


def _find_repeated_runs(
    texts: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    shard_bytes: int,
    memory_bytes: int,
    staging: Staging,
) -> DataFrame:
    """Find each ``run`` of repeated windows and its ``start`` in (``key``, ``data``) rows.

    An anchor is a hot key if its distinct segments exceed the shard size. Those segments are
    processed recursively as separate texts, using full windows as anchors to spread them evenly.
    """
    candidates = _find_candidate_segments(texts, min_bytes, anchor_bytes, staging)
    example = F.min(struct("key", "start", "windows")).alias("example")
    distinct_segments = candidates.groupBy(*_CONTENT_KEY).agg(
        count("*").alias("copies"), example
    )
    distinct_segments = staging.keep(
        distinct_segments.select(*_CONTENT_KEY, "copies", "example.*")
    )
    size = col("windows") + min_bytes - 1
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum(size).alias("load"), count("*").alias("kinds")
    )
    colliding_segments = skew_safe_join(
        distinct_segments, anchor_stats.filter("kinds > 1"), ["anchor"], "inner"
    )
    is_hot = (col("load") > shard_bytes) & lit(anchor_bytes < min_bytes)
    segments_by_key = colliding_segments.groupBy("key").agg(
        collect_list(
            struct(*_CONTENT_KEY, is_hot.alias("hot"), "start", size.alias("size"))
        )
    )

    def with_data(segment: Column) -> Column:
        data = substring("data", segment["start"] + 1, segment["size"])
        return segment.withField("data", data).dropFields("start", "size")

    contents = attach(
        texts, col("key"), staging.keep(segments_by_key.toDF("key", "wanted")), "inner"
    )
    contents = contents.select(inline(transform("wanted", with_data)))
    contents = staging.keep(contents.distinct())
    bytes_by_hot_flag = dict(
        contents.groupBy("hot").agg(F.sum(octet_length("data"))).collect()
    )
    num_shards = math.ceil(bytes_by_hot_flag.get(False, 1) / shard_bytes)
    non_hot_segments = contents.filter("not hot")
    spill_dir = staging.new_folder()
    runs = _search_shards(
        non_hot_segments, num_shards, min_bytes, memory_bytes, spill_dir
    )
    runs = runs.union(
        distinct_segments.filter("copies > 1").select(*_CONTENT_KEY, lit(0), "windows")
    )
    if bytes_by_hot_flag.get(True):
        hot_segments = contents.filter("hot").select(
            struct(*_CONTENT_KEY).alias("key"), "data"
        )
        hot_runs = _find_repeated_runs(
            hot_segments, min_bytes, min_bytes, shard_bytes, memory_bytes, staging
        )
        runs = runs.union(hot_runs.select("key.*", "start", "run"))
    occurrences = skew_safe_join(candidates, runs, _CONTENT_KEY, "inner")
    return occurrences.select(
        "key", (col("start") + col("offset")).alias("start"), "run"
    )


def _remove_runs(texts: pa.Array, runs: pa.Array, min_bytes: int) -> pa.StructArray:
    """Merge each text's sorted runs of windows into byte spans and remove those spans."""
    removed_spans, kept_bytes = [], []
    for data, text_runs in zip(texts.to_pylist(), runs.to_pylist()):
        bounds = [0]
        for start, run_length in text_runs or ():
            end = start + run_length + min_bytes - 1
            if len(bounds) > 1 and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        removed_spans.append(list(zip(bounds[1::2], bounds[2::2])))
        kept_bytes.append(
            b"".join(data[a:b] for a, b in zip(bounds[::2], [*bounds[1::2], None]))
        )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return to_struct_array(
        removed=pa.array(removed_spans, pa.list_(span_type)),
        kept=pa.array(kept_bytes, pa.binary()),
    )


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = 2**20,
    memory_bytes: int = 2**25,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, within and across texts; a match never spans two texts. Adds
    ``n_bytes``, ``n_removed``, ``removed`` (maximal spans, with ``start`` and ``end`` in UTF-8
    bytes) and ``kept`` (the remaining bytes; see ``decode_kept_bytes``). Null texts are treated as
    empty, and duplicate rows count as repeats of each other. IDs may be null or non-unique.

    Each shard holds about ``shard_bytes`` of text. Each queue or array in the sort may use up to
    ``memory_bytes`` before spilling to ``spark.checkpoint.dir``. Neither setting affects the
    results.
    """
    spark = docs.sparkSession
    key = document_key(id_column, text)
    runs_column = unique_column_name(docs, "_runs")
    texts = docs.select(key.alias("key"), to_utf8_bytes(text).alias("data"))
    with Staging(spark) as staging, eager_shuffle_cleanup(spark):
        anchor_bytes = max(1, min_bytes * 8 // 25)
        runs = _find_repeated_runs(
            texts, min_bytes, anchor_bytes, shard_bytes, memory_bytes, staging
        )
        sorted_runs = sort_array(collect_set(array("start", "run"))).alias(runs_column)
        runs_by_document = checkpoint_reliably(runs.groupBy("key").agg(sorted_runs))
    remove_runs_udf = make_text_udf(
        partial(_remove_runs, min_bytes=min_bytes),
        "removed array<struct<start: int, end: int>>, kept binary",
    )
    # Keep texts without repeats in the JVM by passing empty bytes to the UDF instead.
    data = to_utf8_bytes(text)
    has_repeats = isnotnull(runs_column)
    udf_result = remove_runs_udf(when(has_repeats, data).otherwise(b""), runs_column)
    kept = when(has_repeats, udf_result["kept"]).otherwise(data)
    output_columns = {
        "n_bytes": octet_length(data).cast("long"),
        "n_removed": (octet_length(data) - octet_length(kept)).cast("long"),
        "removed": udf_result["removed"],
        "kept": kept,
    }
    return (
        attach(docs, key, runs_by_document)
        .withColumns(output_columns)
        .drop(runs_column)
    )


def decode_kept_bytes(kept: Column | str = "kept") -> Column:
    """Decode the kept bytes as UTF-8, replacing partially removed characters with U+FFFD."""
    return make_valid_utf8(concat(kept).cast("string"))
