"""Remove passages that repeat across documents, by a distributed merge sort of suffixes.

A passage of ``MATCH`` bytes belongs to the smallest-hashed seed of ``SEED``
bytes in it, wherever it stands. So only suffixes that begin at such seeds need
sorting, and of these only those whose seed occurs in more than one document.
Every run of documents sorts its suffixes, stores each as the length of the
prefix shared with the one before and the rest (front coding), and sends them
to the task of their seed. There a loser tree merges the runs; it knows how
much each suffix shares with the last one put out, so known prefixes are never
compared again. Suffixes with a common seed then settle which of their
passages stand in a document with a smaller identifier.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatrank.llm.rows import documents, stored, text_batches

MATCH = 50
SEED = 20
REACH = MATCH - SEED + 1

#: Text of one run, text hashed at a time, and text for which one task merges the seeds.
RUN_CHARS = 3_000_000
SLICE_BYTES = 1_000_000
MERGED_BYTES = 4_000_000

LAST_ID = 2**63 - 1
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier that spreads bits


def seeds(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last passage start, place and hash of every chosen seed in documents that lie one after another."""
    parts, start = [], 0
    while start < len(ends):
        begin = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, "right")))
        parts.append(_seeds(text[begin : ends[stop - 1]], ends[start:stop] - begin, begin))
        start = stop
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 4


def _seeds(text: np.ndarray, ends: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
    n = len(text) - MATCH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    h = (text.astype(np.uint64) + np.uint64(1)) * MIX
    h ^= h >> np.uint64(29)
    power, width, four = MIX, 1, None
    while width < 16:  # hashes of 2, 4, 8 and 16 bytes from those of half the length
        h = h[:-width] * power + h[width:]
        power, width = np.uint64(int(power) ** 2 % 2**64), 2 * width
        four = h if width == 4 else four
    h = h[: len(text) - SEED + 1] * MIX + four[16 : len(text) - SEED + 17]
    h ^= h >> np.uint64(32)
    h *= MIX
    h ^= h >> np.uint64(29)
    low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    inside = np.ones(n, bool)  # passages that do not reach into the next document
    for end in ends[:-1].tolist():
        inside[max(0, end - MATCH + 1) : end] = False
    place = np.flatnonzero(inside)
    if not len(place):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    owner = (low[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero((owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)) + 1
    first, last = np.concatenate(([0], new)), np.concatenate((new, [len(place)])) - 1
    return place[first] + offset, place[last] + offset, owner[first] + offset, h[owner[first]]


def pack_runs(docs: DataFrame) -> DataFrame:
    """Documents packed into runs: their identifiers in order, where each one ends, and the compressed UTF-8 text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches, RUN_CHARS):
            keys = np.array([LAST_ID if i is None else i for i in ids], np.int64)
            order = np.argsort(keys, kind="stable")
            raw = [texts[i].encode("utf-8", "surrogatepass") for i in order.tolist()]
            ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
            blob = zstandard.compress(b"".join(raw), 1)
            yield pa.RecordBatch.from_pydict({"ids": [keys[order].tobytes()], "ends": [ends.tobytes()], "text": [blob], "bytes": [int(ends[-1])]})

    packed = documents(docs).mapInArrow(pack, "ids binary, ends binary, text binary, bytes long")
    return packed.withColumn("run", F.monotonically_increasing_id())


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, bytes]:
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64), zstandard.decompress(row["text"])


def _each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def shared_seeds(runs: DataFrame, buckets: int) -> DataFrame:
    """For each run and bucket, which of the run's distinct seeds, in the order of their hashes, occur in another run."""
    hashed = pa.schema([("run", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary())])

    def send(batches):
        for row in _each_row(batches):
            _, ends, raw = _unpack(row)
            distinct = np.unique(seeds(np.frombuffer(raw, np.uint8), ends)[3])
            cut = np.searchsorted(_bucket(distinct, buckets), np.arange(buckets + 1))  # a bucket is a range of hashes
            full = np.flatnonzero(np.diff(cut))
            blobs = [distinct[a:b].tobytes() for a, b in zip(cut[full].tolist(), cut[full + 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"run": [row["run"]] * len(full), "bucket": full, "hashes": blobs}, schema=hashed)

    def compare(part: pa.Table) -> pa.Table:
        found = [np.frombuffer(b, np.uint64) for b in part["hashes"].to_pylist()]
        every = np.sort(np.concatenate(found))
        again = np.unique(every[1:][every[1:] == every[:-1]])
        bits = [np.packbits(np.isin(f, again, assume_unique=True)).tobytes() for f in found]
        return pa.table({"run": part["run"], "bucket": part["bucket"], "size": [len(f) for f in found], "shared": bits})

    sent = runs.select("run", "ids", "ends", "text").mapInArrow(send, "run long, bucket long, hashes binary")
    return sent.groupBy("bucket").applyInArrow(compare, "run long, bucket long, size long, shared binary")


SUFFIXES = "run long, bucket long, seed array<int>, passages array<int>, suffixes binary"


def suffix_runs(runs: DataFrame, flags: DataFrame, buckets: int) -> DataFrame:
    """The sorted, front-coded suffixes of every run by bucket; rows without suffixes hold what a run settles alone.

    A suffix whose surroundings also stand in an earlier document of its run is
    settled there: all its passages repeat. If they stand twice in one document,
    the later suffix shares the result of the first, noted as -1 minus its number.
    """
    own = flags.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("bucket", "size", "shared"))).alias("flags"))

    def send(batches):
        for row in _each_row(batches):
            ids, ends, raw = _unpack(row)
            first, last, place, hashes = seeds(np.frombuffer(raw, np.uint8), ends)
            doc = np.searchsorted(ends, place, "right")
            distinct, at = np.unique(hashes, return_inverse=True)
            low, high = np.full(len(distinct), len(ids)), np.full(len(distinct), -1)
            np.minimum.at(low, at, doc)
            np.maximum.at(high, at, doc)
            shared = np.concatenate([np.unpackbits(np.frombuffer(f["shared"], np.uint8), count=f["size"]) for f in row["flags"] or []] or [[]])
            wanted = np.flatnonzero((shared.astype(bool) | (low < high))[at])
            seen: dict[tuple[int, bytes], tuple[int, int]] = {}
            alone, sent = [], defaultdict(list)
            to = _bucket(hashes[wanted], buckets).tolist()
            for n, a, b, p, d, t in zip(
                wanted.tolist(), first[wanted].tolist(), last[wanted].tolist(), place[wanted].tolist(), ids[doc[wanted]].tolist(), to, strict=True
            ):
                around = raw[a : b + MATCH]
                earlier, like = seen.setdefault((p - a, around), (d, n))
                if earlier < d:
                    alone.append((n, (1 << (b - a + 1)) - 1))
                elif like != n:
                    alone.append((n, -1 - like))
                else:
                    sent[t].append((around[p - a :], around[: p - a], d, n))
            if alone:
                some = (row["run"] ^ row["run"] >> 33) % buckets  # any will do, if runs spread evenly
                yield _suffix_row(row["run"], some, [n for n, _ in alone], [m for _, m in alone], None)
            for bucket, found in sent.items():
                found.sort()
                common, before = [], b""
                for suffix, *_ in found:
                    common.append(_common(before, suffix, 0))
                    before = suffix
                coded = [(c, suffix[c:], *more) for c, (suffix, *more) in zip(common, found, strict=True)]
                packed = zstandard.compress(pickle.dumps(tuple(zip(*coded, strict=True)), protocol=5), 1)
                yield _suffix_row(row["run"], bucket, None, None, packed)

    # A left join, as the last step has, lets Spark shuffle the texts once for both.
    return runs.join(own, "run", "left").select("run", "ids", "ends", "text", "flags").mapInArrow(send, SUFFIXES)


def _suffix_row(*values) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
    names = [part.split()[0] for part in SUFFIXES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    while known < end and a[known] == b[known]:
        known += 1
    return known


def merge_suffixes(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted runs of (prefix shared with the one before, suffix, payload) with a loser tree.

    Every waiting suffix carries how much it shares with the last one put out.
    The one that shares more is smaller; only equal lengths need a look at the
    bytes after them.
    """

    def play(a: list, b: list) -> tuple[list, list]:
        if a[1] is None or b[1] is None:
            return (b, a) if a[1] is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        shared = _common(a[1], b[1], a[0])
        winner, loser = (a, b) if a[1][shared : shared + 1] <= b[1][shared : shared + 1] else (b, a)
        loser[0] = shared
        return winner, loser

    def head(number: int) -> list:
        return [*next(runs[number], (0, None, None)), number] if number < len(runs) else [0, None, None, number]

    size = 1 << max(1, (len(runs) - 1).bit_length())
    winners, losers = [None] * size + [head(i) for i in range(size)], [None] * size
    for i in range(size - 1, 0, -1):
        winners[i], losers[i] = play(winners[2 * i], winners[2 * i + 1])
    best = winners[1]
    while best[1] is not None:
        yield best[0], best[1], best[2]
        best = head(number := best[3])
        node = (number + size) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def _read_run(row: dict) -> Iterator[tuple[int, bytes, tuple]]:
    suffix = b""
    for common, rest, head, doc, seed in zip(*pickle.loads(zstandard.decompress(row["suffixes"])), strict=True):
        suffix = suffix[:common] + rest
        yield common, suffix, (head, doc, row["run"], seed)


def repeated_passages(same_seed: list[tuple[int, bytes, bytes, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Of sorted suffixes with one seed, the passages (as bits from the first one) that a smaller document also holds.

    Equal surroundings are settled by the smallest document that has them. Of
    the others, only passages that end within a prefix shared with a neighbour
    can repeat. Equal passages have the seed at the same place, so one place
    at a time is compared, which bounds the memory a frequent seed takes.
    """
    least: dict[tuple[bytes, bytes], int] = {}
    shares, known = [], 0
    for common, suffix, head, doc, _, _ in same_seed:
        known = min(known, common)
        if least.setdefault((head, suffix), doc) > doc:
            least[head, suffix] = doc
        if len(least) > len(shares):
            shares.append(known)
            known = MATCH
    looks = []
    for (head, suffix), before, after in zip(least, shares, [*shares[1:], 0], strict=True):
        if MATCH - max(before, after) <= len(head):
            looks.append((MATCH - max(before, after), len(head), head + suffix, least[head, suffix], (head, suffix)))
    repeats: dict[tuple[bytes, bytes], int] = {}
    for back in range(REACH if len(looks) > 1 else 0):
        smallest: dict[bytes, int] = {}
        met = [(around[at - back : at - back + MATCH], doc, at - back, key) for low, at, around, doc, key in looks if low <= back <= at]
        for passage, doc, _, _ in met:
            if smallest.setdefault(passage, doc) > doc:
                smallest[passage] = doc
        for passage, doc, start, key in met:
            if smallest[passage] < doc:
                repeats[key] = repeats.get(key, 0) | 1 << start
    for _, suffix, head, doc, run, seed in same_seed:
        every = (1 << (len(head) + len(suffix) - MATCH + 1)) - 1
        bits = every if least[head, suffix] < doc else repeats.get((head, suffix), 0)
        if bits:
            yield run, seed, bits


def settle(part: pa.Table) -> pa.Table:
    """Merge the suffix runs of one bucket and settle the passages of every seed; rows settled before pass through."""
    out, group = [], []
    sent = part["suffixes"].is_valid()
    rows = part.filter(sent).select(["run", "suffixes"]).to_pylist()
    for common, suffix, (head, doc, run, seed) in merge_suffixes([_read_run(r) for r in rows]):
        if common < SEED and group:
            out += repeated_passages(group) if len(group) > 1 else ()
            group = []
        group.append((common, suffix, head, doc, run, seed))
    out += repeated_passages(group) if len(group) > 1 else ()
    by_run = defaultdict(lambda: ([], []))
    for run, seed, bits in out:
        by_run[run][0].append(seed)
        by_run[run][1].append(bits)
    kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
    columns = (list(by_run), [s for s, _ in by_run.values()], [b for _, b in by_run.values()])
    merged = pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["run", "seed", "passages"])
    alone = part.filter(pc.invert(sent)).select(merged.column_names)
    return pa.concat_tables([merged, alone.cast(merged.schema)])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a passage of 50 bytes that also stands in a document with a smaller ``doc_id``.

    Texts are taken as UTF-8 bytes; passages never cross documents and are
    judged on the texts as they came. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed stretches), ``kept_sha256`` and
    ``kept`` (the bytes that stay) for every row. A NULL text is empty, texts
    shorter than a passage stay whole, and a NULL identifier counts as the
    largest. Rows with one identifier do not remove each other's text.
    """
    runs = stored(pack_runs(docs), "passage-runs")
    buckets = max(1, -(-(runs.agg(F.sum("bytes")).first()[0] or 0) // MERGED_BYTES))
    suffixes = suffix_runs(runs, shared_seeds(runs, buckets), buckets)
    settled = suffixes.groupBy("bucket").applyInArrow(settle, "run long, seed array<int>, passages array<int>")
    found = settled.groupBy("run").agg(F.collect_list(F.struct("seed", "passages")).alias("found"))

    def cut(batches):
        for row in _each_row(batches):
            ids, ends, raw = _unpack(row)
            text = np.frombuffer(raw, np.uint8)
            depth = np.zeros(len(text) + 1, np.int32)
            if row["found"]:
                first = seeds(text, ends)[0]
                place = np.concatenate([np.array(f["seed"], np.int64) for f in row["found"]])
                bits = np.concatenate([np.array(f["passages"], np.int64) for f in row["found"]])
                repeats = np.zeros(len(first), np.int64)
                own = bits >= 0
                np.bitwise_or.at(repeats, place[own], bits[own])
                repeats[place[~own]] = repeats[-1 - bits[~own]]
                for i in range(REACH):
                    start = first[(repeats >> i & 1) > 0] + i
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + MATCH, -1)
            gone = np.cumsum(depth)[:-1] > 0
            out = defaultdict(list)
            for key, a, b in zip(ids.tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                mask = gone[a:b]
                kept = text[a:b][~mask].tobytes()
                out["doc_id"].append(None if key == LAST_ID else key)
                out["n_bytes"].append(b - a)
                out["n_removed"].append(int(mask.sum()))
                out["n_spans"].append(int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum()))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                out["kept"].append(kept)
            yield pa.RecordBatch.from_pydict(out)

    cut_schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return runs.join(found, "run", "left").select("run", "ids", "ends", "text", "found").mapInArrow(cut, cut_schema)
