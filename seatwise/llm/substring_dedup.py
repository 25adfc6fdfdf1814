"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows.

1. Each task hashes every window in its documents. Duplicates within a block of documents are marked map-side, and only
   the first occurrence is sent on for comparison. A passage shared by most documents thus counts once per block.
2. Spark shuffles the windows into equally sized buckets, whose number grows with the corpus. Each bucket counts its
   hashes and reports every document after the first that contains a duplicate hash.
3. Each document's duplicate windows are merged into maximal spans, which are removed from its text.

There are as many windows as words, so they are shuffled in compressed packets, at about ten bytes per window. Packets
are only efficient when they hold many windows, so above ``FAN_OUT`` buckets the shuffle runs in two or more stages.
Each stage marks the duplicates it sees, so the number of copies of a window per task does not grow with the corpus.

Windows are considered equal if their bucket and a separate 64-bit hash match. Bucket size is bounded, so at any scale
the collision rate is about one window in 10^13 per stage.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, octet_length

from seatwise.llm.corpus import Corpus, iter_blocks
from seatwise.llm.words import (
    Words,
    enumerate_group_items,
    merge_spans,
    remove_word_spans,
)
from seatwise.workspace import releasing_scratch, task_count

# The three largest primes below 2^32, each with an arbitrary base. The first two form the hash, the third the bucket.
MODULI = (
    (4_294_967_291, 2_654_435_761),
    (4_294_967_279, 2_246_822_519),
    (4_294_967_231, 3_266_489_917),
)
# Sentinel hash for a window already known to be a duplicate. No pair of residues can produce this value.
KNOWN_DUPLICATE = (1 << 64) - 1
TEXT_BYTES_PER_BUCKET = 8 << 20
MAX_BUCKETS_PER_TASK = 32
FAN_OUT = 4096
# Number of windows hashed at a time, chosen so that the intermediate arrays fit in the CPU cache.
WINDOWS_PER_CHUNK = 1 << 14

WINDOW_DTYPE = np.dtype(
    [("bucket", "<u4"), ("hash", "<u8"), ("key", "<i8"), ("start", "<i4")]
)
LAST_BUCKET = np.iinfo(WINDOW_DTYPE["bucket"]).max
PACKET_SCHEMA = "address int, n_windows long, windows binary"


@releasing_scratch
def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every window of ``window_words`` words that also appears in a document with a smaller id.

    Returns every row with its deduplicated text and a ``removed`` column holding the ``start`` and ``length``, in words
    of the original text, of each maximal removed span. Duplicates are detected on the input, not on the text left after
    removal, and repetition within a single document does not count.

    Null text stays null, and text shorter than a window is unchanged. Each text is read in full by one task, however
    long. Rows with duplicate or null ids are separate documents: nulls sort last and ties are broken by a hash of the
    text, so only one of a set of duplicate rows keeps its text. Other columns pass through, and empty input gives empty
    output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")

    def remove_duplicates(block: pa.RecordBatch) -> Iterator[tuple[bytes, list]]:
        """Remove all occurrences of each duplicate window, given at least one of its positions in ``note``."""
        words = Words.of(block["text"])
        hashes, _ = window_hashes(words, window_words)
        for text, known_starts, (doc_start, doc_end) in zip(
            block["text"], block["note"], words.spans()
        ):
            doc_hashes = hashes[doc_start : doc_end - window_words + 1]
            duplicate_starts = np.flatnonzero(
                np.isin(doc_hashes, doc_hashes[known_starts.values.to_numpy()])
            )
            starts, stops = merge_spans(
                duplicate_starts, duplicate_starts + window_words
            )
            yield remove_word_spans(text, starts, stops), list(
                zip(starts, stops - starts)
            )

    corpus = Corpus(docs, id_col, text_col)
    starts_by_doc = (
        _find_repeated_windows(corpus.texts, window_words)
        .groupBy("key")
        .agg(collect_list("start").alias("note"))
    )
    return corpus.edited(
        starts_by_doc, remove_duplicates, "removed", "struct<start long, length long>"
    )


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash and an independent 32-bit hash for each sliding window of ``width`` words."""
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    high, low, bucket_hashes = (
        rabin_karp(
            (word_hashes % prime).astype(np.uint32)[words.numbers], width, prime, base
        )
        for prime, base in MODULI
    )
    return high.astype(np.uint64) << 32 | low, bucket_hashes


def rabin_karp(values: np.ndarray, width: int, prime: int, base: int) -> np.ndarray:
    """Return the polynomial hash of each window of ``values``, evaluated at ``base`` modulo a 32-bit ``prime``.

    Each hash is the difference of two prefix sums, rescaled to start at power 0. The sums restart in every chunk of
    windows, so all chunks share one small table of powers.
    """
    n_windows = max(len(values) - width + 1, 0)
    step = max(WINDOWS_PER_CHUNK, width)
    chunk_size = min(step + width - 1, len(values))

    def mod_prime(numbers: np.ndarray) -> np.ndarray:
        """Reduce modulo ``prime``. In NumPy, floor division by a constant is several times faster than ``%``."""
        return numbers - numbers // prime * prime

    def compute_powers(factor: int) -> np.ndarray:
        table = np.ones(1, np.uint64)
        while len(table) < chunk_size:
            table = np.append(
                table,
                mod_prime(
                    table[: chunk_size - len(table)] * pow(factor, len(table), prime)
                ),
            )
        return table

    powers = compute_powers(base)
    inverse_powers = compute_powers(pow(base, -1, prime))
    hashes = np.empty(n_windows, np.uint32)
    for start in range(0, n_windows, step):
        chunk = values[start : start + chunk_size]
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(mod_prime(chunk * powers[: len(chunk)]))
        )
        window_sums = mod_prime(prefix_sums[width:] - prefix_sums[:-width])
        hashes[start : start + step] = mod_prime(
            window_sums * inverse_powers[: len(window_sums)]
        )
    return hashes


def _find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``key`` and at least one ``start`` of each window also found in a document with a smaller key."""
    min_buckets = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    ) / TEXT_BYTES_PER_BUCKET
    n_tasks = max(
        task_count(texts.sparkSession), math.ceil(min_buckets / MAX_BUCKETS_PER_TASK)
    )
    n_buckets = n_tasks * math.ceil(min_buckets / n_tasks)
    # Number of adjacent buckets that share a packet in each shuffle stage.
    group_sizes = [1]
    while group_sizes[0] * FAN_OUT < n_buckets:
        group_sizes.insert(0, group_sizes[0] * FAN_OUT)

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            salt = xxhash.xxh32_intdigest(str(block["key"][0]).encode())
            yield from _pack_windows(
                _extract_windows(block, width, n_buckets, salt), group_sizes[0], salt
            ).to_batches()

    def make_forwarder(group_size: int) -> Callable[[pa.Table], pa.Table]:
        return lambda packets: _forward_packets(packets, group_size)

    def find_duplicates(packets: pa.Table) -> pa.Table:
        windows = _unpack_windows(packets)
        is_duplicate = _is_duplicate_window(windows)
        return pa.table(
            {
                "key": windows["key"][is_duplicate],
                "start": windows["start"][is_duplicate],
            }
        )

    # Sort so that a retried task builds the same blocks and a window's first occurrence in a block has the lowest key.
    df = texts.sortWithinPartitions("key").mapInArrow(emit_packets, PACKET_SCHEMA)
    for stage_fn, schema in [
        *((make_forwarder(size), PACKET_SCHEMA) for size in group_sizes[1:]),
        (find_duplicates, "key long, start int"),
    ]:
        df = (
            df.repartitionById(n_tasks, "address")
            .groupBy("address")
            .applyInArrow(stage_fn, schema)
        )
    return df


def _extract_windows(
    block: pa.RecordBatch, width: int, n_buckets: int, salt: int
) -> np.ndarray:
    """Return each window's first occurrence in a block, plus those in later documents marked ``KNOWN_DUPLICATE``."""
    words = Words.of(block["text"])
    n_windows = np.maximum(np.diff(words.bounds) - width + 1, 0)
    doc_indices, starts = (
        indices.astype(np.int32) for indices in enumerate_group_items(n_windows)
    )
    hashes, bucket_hashes = (
        values[words.bounds[doc_indices] + starts]
        for values in window_hashes(words, width)
    )
    repeated_indices, counts = _find_duplicate_hashes(hashes)
    first_indices = _group_min(repeated_indices, counts)
    in_later_doc = doc_indices[repeated_indices] > doc_indices[first_indices]
    duplicates = repeated_indices[in_later_doc]
    should_emit = np.ones(len(doc_indices), bool)
    hashes[duplicates], bucket_hashes[duplicates] = (
        KNOWN_DUPLICATE,
        doc_indices[duplicates] + salt % n_buckets,
    )
    should_emit[repeated_indices] = in_later_doc | (repeated_indices == first_indices)
    windows = np.empty(should_emit.sum(), WINDOW_DTYPE)
    windows["bucket"], windows["hash"] = (
        bucket_hashes[should_emit] % n_buckets,
        hashes[should_emit],
    )
    windows["key"], windows["start"] = (
        block["key"].to_numpy()[doc_indices[should_emit]],
        starts[should_emit],
    )
    return windows


def _forward_packets(packets: pa.Table, group_size: int) -> pa.Table:
    """Build the next stage's packets, forwarding first occurrences and keeping duplicates at the current address."""
    windows = _unpack_windows(packets)
    address = packets["address"][0].as_py()
    is_duplicate = _is_duplicate_window(windows)
    windows["hash"][is_duplicate], windows["bucket"][is_duplicate] = (
        KNOWN_DUPLICATE,
        address,
    )
    return _pack_windows(windows, group_size, address)


def _is_duplicate_window(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that are marked ``KNOWN_DUPLICATE`` or also occur with a smaller key."""
    keys = windows["key"]
    is_duplicate = windows["hash"] == KNOWN_DUPLICATE
    repeated_indices, counts = _find_duplicate_hashes(windows["hash"])
    is_duplicate[repeated_indices] |= keys[repeated_indices] > _group_min(
        keys[repeated_indices], counts
    )
    return is_duplicate


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all hashes that occur more than once, grouped by hash, and the size of each group.

    Most hashes are unique, so sorting uses a fraction of the memory that a hash table would.
    """
    order = np.argsort(hashes)
    equals_previous = np.append(False, np.diff(hashes[order]) == 0)[: len(order)]
    is_repeated = equals_previous | np.roll(equals_previous, -1)
    return order[is_repeated], np.diff(
        np.flatnonzero(~equals_previous[is_repeated]), append=is_repeated.sum()
    )


def _group_min(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the minimum of each item's group, where ``counts`` holds the sizes of consecutive groups."""
    return np.repeat(np.minimum.reduceat(values, np.cumsum(counts) - counts), counts)


def _pack_windows(windows: np.ndarray, group_size: int, salt: int) -> pa.Table:
    """Build one packet per ``group_size`` buckets, addressed to the one chosen by ``salt`` to balance the load.

    Windows are byte-transposed (all first bytes, then all second bytes, etc.), so all but the hash compresses well.
    """
    addresses = windows["bucket"] // group_size * group_size + salt % group_size
    # A stage fans out to at most ``FAN_OUT`` adjacent packets, so indices fit in 16 bits and sort in linear time.
    order = np.argsort(
        ((addresses - addresses.min(initial=LAST_BUCKET)) // group_size).astype(
            np.uint16
        ),
        kind="stable",
    )
    addresses, counts = np.unique(addresses, return_counts=True)
    window_bytes = windows.view(np.uint8).reshape(-1, WINDOW_DTYPE.itemsize)
    payloads = (
        window_bytes.take(order[start:stop], axis=0).T.tobytes()
        for start, stop in pairwise([0, *np.cumsum(counts)])
    )
    compressed = pa.array(
        [pa.compress(payload, "zstd", asbytes=True) for payload in payloads],
        pa.binary(),
    )
    return pa.table(
        {
            "address": addresses.astype(np.int32),
            "n_windows": counts,
            "windows": compressed,
        }
    )


def _unpack_windows(packets: pa.Table) -> np.ndarray:
    offsets = [0, *np.cumsum(packets["n_windows"].to_numpy()).tolist()]
    windows = np.empty((offsets[-1], WINDOW_DTYPE.itemsize), np.uint8)
    for (start, stop), compressed in zip(pairwise(offsets), packets["windows"]):
        payload = pa.decompress(
            compressed.as_buffer(), (stop - start) * WINDOW_DTYPE.itemsize, "zstd"
        )
        windows[start:stop] = (
            np.frombuffer(payload, np.uint8).reshape(WINDOW_DTYPE.itemsize, -1).T
        )
    return windows.view(WINDOW_DTYPE).ravel()
