"""Removing long passages that repeat anywhere in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier (in a
document with a smaller id, or earlier in the same one) is a repeat.

1. Each window of ``LENGTH`` bytes belongs to its *seed*, the gram of ``SEED``
   bytes with the least hash in it.  Neighbouring windows mostly share a seed and
   form one context.  Equal windows have equal seeds, so contexts are compared
   only with others of the same seed.
2. Of equal contexts all but the first are repeats.  Each batch of documents keeps
   its first one for the comparison and only reports the others.  A seed with one
   distinct context needs no more work, unless it occurs more than once in it, as
   in periodic text: then windows inside the context can be equal.
3. The other contexts, a few hundredths of all, go through Burrows-Wheeler
   transforms.  A context becomes a string with its seed as one symbol.  Each
   shard of documents gets its transform; the transforms are merged by
   refining their interleave (see ``bwt``).  Rows with a common prefix as long as a
   window are equal windows, and all but the first of them are repeats.
4. At the edge of a passage that very many documents share, a seed has a different
   context in each of them.  Such a *crowded* seed isn't merged in one place: its
   contexts are taken apart, and each window is compared as a context of its own.

Rows that share an id count as one document, and a row with a null id is
returned whole.  Null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.llm.bwt import merge_transforms, shard_transform
from eventmoves.llm.bytetext import column_bytes, document_runs, gram_hashes, mix, ranges, releasing, sliding_min
from eventmoves.session import scratch_path
from eventmoves.sources.tables import read_table

LENGTH = 100
SEED = 64
#: Windows that can share a seed, and so symbols of a window once its seed is one symbol.
WIDTH = LENGTH - SEED + 1
#: Distinct contexts of a seed that are merged together; a seed with more is crowded.
CROWD = 100
#: Added to a context's number of windows if its seed is crowded, if the seed occurs
#: more than once in it, or if an equal context is known to come earlier.
CROWDED, TWICE, AGAIN = 64, 128, 192
#: Shards that the documents are dealt to for their transforms.
SHARDS = 4
#: Contexts merged at once; a seed's contexts always stay together.
TOGETHER = 2000

CONTEXTS = "bucket int, docs binary, starts binary, counts binary, seeds binary, contents binary"
FOUND = "doc_id long, start int, count int, seed long, crowded boolean"


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), "zstd", asbytes=True)


def _unpacked(blobs: list[bytes], sizes: list[int], kind: type) -> np.ndarray:
    parts = [np.frombuffer(pa.decompress(b, n * np.dtype(kind).itemsize, "zstd"), kind) for b, n in zip(blobs, sizes)]
    return np.concatenate([np.cumsum(p, dtype=kind) for p in parts])


def _contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, start, number of windows (plus ``TWICE``), seed and content hash of each context."""
    grams = gram_hashes(data, SEED)
    seeds = sliding_min(grams, WIDTH)
    windows = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    whole = np.flatnonzero(windows)
    first = offsets[whole]
    new = np.empty(len(seeds), bool)
    new[:1] = True
    np.not_equal(seeds[1:], seeds[:-1], out=new[1:])
    new[first] = True
    inside = np.zeros(len(seeds) + 1, np.int8)
    inside[first] += 1
    inside[first + windows[whole]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    ends = first + windows[whole]
    new[ends[ends < len(new)]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(seeds)))
    kept = inside[starts]
    starts, counts = starts[kept], counts[kept]
    if len(counts) and counts.max() > WIDTH:  # the same gram again and again
        pieces = -(-counts // WIDTH)
        piece = ranges(np.zeros(len(counts)), pieces)
        rest = np.repeat(counts, pieces) - piece * WIDTH
        starts, counts = np.repeat(starts, pieces) + piece * WIDTH, np.minimum(rest, WIDTH)
    last = starts + counts - 1 + LENGTH - SEED
    content = mix(grams[starts] + mix(grams[(starts + last) // 2] + mix(grams[last] + counts.astype(np.uint64))))
    doc = np.searchsorted(offsets, starts, "right") - 1
    # a window that starts with its seed is the seed's last, unless the seed comes again
    more = np.flatnonzero((grams[: len(seeds) - 1] == seeds[:-1]) & ~new[1:]) if len(seeds) else starts
    counts = counts.astype(np.int32)
    counts[np.unique(np.searchsorted(starts, more[inside[more]], "right") - 1)] += TWICE
    return doc, (starts - offsets[doc]).astype(np.int32), counts, seeds[starts], content


def _again(doc: np.ndarray, start: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Whether the same content also stands earlier; rows of the same id and place aren't earlier than each other."""
    again = np.zeros(len(doc), bool)
    order = np.argsort(content, kind="stable")
    same = content[order[1:]] == content[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    order = order[np.lexsort((start[order], doc[order], content[order]))]
    first = np.ones(len(order), bool)
    first[1:] = content[order[1:]] != content[order[:-1]]
    at = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))] if len(order) else order
    again[order] = (doc[order] != doc[at]) | (start[order] != start[at])
    return again


def _dealt(doc: np.ndarray, start: np.ndarray, count: np.ndarray, seed: np.ndarray, content: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The contexts of one batch, packed for the buckets in which they are compared.

    A seed's contexts share a bucket.  Those known to be repeats, and all but one of a
    crowded seed, need no comparison there and are spread by document.
    """
    again = _again(doc, start, content)
    first = np.flatnonzero(~again)
    _, one, group, size = np.unique(seed[first], return_index=True, return_inverse=True, return_counts=True)
    crowded = first[size[group] > CROWD]
    count = count.astype(np.uint8)
    count[crowded] = count[crowded] % CROWDED + CROWDED
    count[again] = count[again] % CROWDED + AGAIN
    spread = again.copy()
    spread[crowded] = True
    spread[first[one]] = False
    bucket = (mix(np.where(spread, doc.view(np.uint64), seed)) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    found, edges = np.unique(bucket[order], return_index=True)
    rows = []
    for b, i in zip(found.tolist(), np.split(order, edges[1:])):
        compared = i[~again[i]]
        rows.append((b, _packed(doc[i]), _packed(start[i]), count[i].tobytes(), seed[compared].tobytes(), content[compared].tobytes()))
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
        names=["bucket", "docs", "starts", "counts", "seeds", "contents"],
    )


def _list_contexts(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            ids = np.asarray(batch.column(0), np.int64)
            data, offsets = column_bytes(batch.column(1))
            parts = []
            for a, b in document_runs(offsets):
                if offsets[b] - offsets[a] >= LENGTH:
                    doc, *rest = _contexts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                    parts.append((ids[a + doc], *rest))
            if any(len(p[0]) for p in parts):  # several documents may each be shorter than a window
                yield _dealt(*map(np.concatenate, zip(*parts)), buckets)

    return run


def _compare_contexts(rows: pa.Table) -> pa.Table:
    """Repeated contexts (seed null), and the first of each distinct context whose windows may have equals elsewhere or inside.

    Those of a crowded seed are marked so, and have no seed either.
    """
    read = lambda name, kind: np.concatenate([np.frombuffer(b, kind) for b in rows[name].to_pylist()])
    count, seed, content = read("counts", np.uint8), read("seeds", np.uint64), read("contents", np.uint64)
    sizes = [len(b) for b in rows["counts"].to_pylist()]
    doc, start = _unpacked(rows["docs"].to_pylist(), sizes, np.int64), _unpacked(rows["starts"].to_pylist(), sizes, np.int32)
    kind, count = count // CROWDED * CROWDED, count % CROWDED
    again = kind == AGAIN
    compared = np.flatnonzero(~again)
    again[compared] = _again(doc[compared], start[compared], content)
    new = ~again[compared]
    first, seed = compared[new], seed[new]
    _, group, size = np.unique(seed, return_inverse=True, return_counts=True)
    crowded = ((size > CROWD) | (np.bincount(group, kind[first] == CROWDED, len(size)) > 0))[group]
    mixed = crowded | (size[group] > 1) | (kind[first] == TWICE)
    repeats = np.flatnonzero(again)
    listed = np.concatenate([repeats, first[mixed]])
    crowded = np.concatenate([np.zeros(len(repeats), bool), crowded[mixed]])
    seed = np.concatenate([np.zeros(len(repeats), np.uint64), seed[mixed]])
    return pa.table(
        {
            "doc_id": doc[listed],
            "start": start[listed],
            "count": count[listed].astype(np.int32),
            "seed": pa.array(seed.view(np.int64), mask=again[listed] | crowded),
            "crowded": crowded,
        }
    )


def _listed(batch: pa.RecordBatch, offsets: np.ndarray, crowded: bool) -> tuple[np.ndarray, ...]:
    """Row, start, number of windows and seed of the contexts listed beside each text."""
    lists = batch.column(2)
    of = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    items = lists.flatten()
    start, count = np.asarray(items.field(0), np.int64), np.asarray(items.field(1), np.int64)
    seed = np.asarray(items.field(2).fill_null(0), np.int64).view(np.uint64)
    kept = np.asarray(items.field(2).is_null()) == crowded
    kept &= offsets[of] + start + count + LENGTH - 1 <= offsets[of + 1]
    return of[kept], start[kept], count[kept], seed[kept]


def _list_windows(buckets: int):
    """Each window of the crowded contexts as a context of its own, with its hash as its seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            ids = np.asarray(batch.column(0), np.int64)
            of, start, count, _ = _listed(batch, offsets, crowded=True)
            parts = []
            for a in range(0, len(of), 4096):
                part = slice(a, a + 4096)
                size = count[part] + LENGTH - 1
                hashes = gram_hashes(data[ranges(offsets[of[part]] + start[part], size)], SEED)
                at = ranges(np.cumsum(size) - size, count[part])
                window = mix(hashes[at] + mix(hashes[at + LENGTH - SEED]))
                parts.append((np.repeat(ids[of[part]], count[part]), ranges(start[part], count[part]).astype(np.int32), np.ones(len(at), np.uint8), window, window))
            if parts:
                yield _dealt(*map(np.concatenate, zip(*parts)), buckets)

    return run


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each mixed context's seed.

    Where the seed occurs more than once in a context, each window is a context
    of its own and counts from the first seed in it.
    """
    for batch in batches:
        data, offsets = column_bytes(batch.column(1))
        of, start, count, seed = _listed(batch, offsets, crowded=False)
        grams = count + WIDTH - 1
        rows = []
        for a in range(0, len(of), 4096):
            part = slice(a, a + 4096)
            size = grams[part] + SEED - 1
            text = data[ranges(offsets[of[part]] + start[part], size)]
            at = np.cumsum(size) - size
            hashes = gram_hashes(text, SEED)
            places = ranges(at, grams[part])
            owner = np.repeat(np.arange(len(size)), grams[part])
            hit = hashes[places] == seed[part][owner]
            owner, place = owner[hit], places[hit] - at[owner[hit]]
            times = np.bincount(owner, minlength=len(size))
            once = times[owner] == 1
            one, where = owner[once], place[once]
            rows.append((part.start + one, start[part][one], count[part][one], where))
            for i in np.flatnonzero(times > 1):
                w = np.arange(count[part][i])
                mine = place[owner == i]
                rows.append((np.full(len(w), part.start + i), start[part][i] + w, np.ones(len(w), np.int64), mine[np.searchsorted(mine, w)] - w))
        if not rows:
            continue
        i, first, windows, where = (np.concatenate(r) for r in zip(*rows))
        doc = of[i]
        left = offsets[doc] + first
        right = left + where + SEED
        pieces = []
        for begin, size in ((left, where), (right, windows + WIDTH - 2 - where)):
            ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
            pieces.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data[ranges(begin, size)]))]).cast(pa.binary()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(batch.column(0), np.int64)[doc]), pa.array(first.astype(np.int32)), pa.array(seed[i].view(np.int64)), *pieces],
            names=["doc_id", "start", "seed", "before", "after"],
        )


def _merge_group(doc: np.ndarray, start: np.ndarray, core: np.ndarray, before: pa.Array, after: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of each window that also starts earlier, among contexts of a few seeds."""
    shard = (mix(doc.view(np.uint64)) % np.uint64(SHARDS)).astype(np.int64)
    (left, left_ends), (right, right_ends) = column_bytes(before), column_bytes(after)
    transforms, docs, starts = [], [], []
    for s in range(SHARDS):
        i = np.flatnonzero(shard == s)
        a, b = np.diff(left_ends)[i], np.diff(right_ends)[i]
        size = a + b + 2
        ends = np.cumsum(size)
        symbols = np.zeros(ends[-1] if len(i) else 0, np.uint16)
        begin = ends - size
        symbols[ranges(begin, a)] = left[ranges(left_ends[i], a)] + np.uint16(1)
        symbols[begin + a] = core[i] + 257
        symbols[ranges(begin + a + 1, b)] = right[ranges(right_ends[i], b)] + np.uint16(1)
        if not len(i):
            continue
        transform, rows = shard_transform(symbols, WIDTH)
        string = np.repeat(np.arange(len(i)), size)[rows]
        place = rows - begin[string]
        window = place + WIDTH < size[string]  # a whole window lies before the string's end
        transforms.append(transform)
        docs.append(doc[i][string])
        starts.append(np.where(window, start[i][string] + place, -1))
    source, common = merge_transforms(transforms, WIDTH)
    order = np.empty(len(source), np.int64)
    order[np.argsort(source, kind="stable")] = np.arange(len(source))
    row_doc, row_start = np.concatenate(docs)[order], np.concatenate(starts)[order]
    interval = np.cumsum(common < WIDTH)
    whole = row_start >= 0
    row_doc, row_start = row_doc[whole], row_start[whole]
    again = _again(row_doc, row_start, interval[whole])
    return row_doc[again], row_start[again]


def _merge_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges contexts that come in order of their seeds, holding only those of a batch and the seed before it."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]).combine_chunks() if held else table
        seed = np.asarray(held["seed"], np.int64)
        last = int(np.searchsorted(seed, seed[-1])) if len(seed) else 0
        yield from _merge_seeds(held[:last])
        held = held[last:]
    if held is not None:
        yield from _merge_seeds(held)


def _merge_seeds(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if not table.num_rows:
        return
    seed = np.asarray(table["seed"], np.int64)
    cuts, last = [0], 0
    for a in np.flatnonzero(np.diff(seed, prepend=seed[0])).tolist():
        if a - last >= TOGETHER:
            cuts.append(last := a)
    for a, b in zip(cuts, [*cuts[1:], len(seed)]):
        part = table[a:b]
        core = np.unique(seed[a:b], return_inverse=True)[1].astype(np.uint16)
        column = lambda name: part[name].combine_chunks()
        doc, start = _merge_group(np.asarray(part["doc_id"], np.int64), np.asarray(part["start"], np.int64), core, column("before"), column("after"))
        order_out = np.lexsort((start, doc))
        doc, start = doc[order_out], start[order_out]
        run = np.ones(len(doc), bool)
        run[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
        first = np.flatnonzero(run)
        last_of = np.append(first[1:], len(doc)) - 1
        count = start[last_of] - start[first] + 1 if len(first) else start[:0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[first]), pa.array(start[first].astype(np.int32)), pa.array(count.astype(np.int32))],
            names=["doc_id", "start", "count"],
        )


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of windows that also start earlier: ``doc_id, start, count``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    contexts = texts.mapInArrow(releasing(_list_contexts(buckets)), CONTEXTS)
    path = scratch_path(spark, "contexts")
    contexts.groupBy("bucket").applyInArrow(_compare_contexts, FOUND).write.parquet(path)
    found = spark.read.parquet(path)
    mixed = (
        found.where("seed is not null or crowded")
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_list(F.struct("start", "count", "seed")).alias("items"))
    )
    cut = texts.join(mixed, F.col("doc_id") == F.col("of")).select("doc_id", "text", "items")
    strings = cut.mapInArrow(releasing(_cut_contexts), "doc_id long, start int, seed long, before binary, after binary")
    partial = strings.repartition("seed").sortWithinPartitions("seed").mapInArrow(releasing(_merge_contexts), "doc_id long, start int, count int")
    windows = cut.where(F.exists("items", lambda item: item.seed.isNull())).mapInArrow(releasing(_list_windows(buckets)), CONTEXTS)
    single = windows.groupBy("bucket").applyInArrow(_compare_contexts, FOUND)
    whole = found.where("seed is null and not crowded").unionByName(single)
    return whole.select("doc_id", "start", "count").unionByName(partial)


def _cut(data: bytes, windows: list[dict] | None) -> tuple[list[list[int]], bytes]:
    """The byte ranges that the repeated windows cover, and the other bytes."""
    spans: list[list[int]] = []
    for start, count in sorted((w["start"], w["count"]) for w in windows) if windows is not None else ():
        end = min(start + count + LENGTH - 1, len(data))
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        elif start < end:
            spans.append([start, end])
    edges = [0, *(e for s in spans for e in s), len(data)]
    return spans, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _cut_bytes(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
    data = [(t or "").encode() for t in texts]
    return pd.DataFrame([(len(d), *_cut(d, w)) for d, w in zip(data, windows)], columns=["n_bytes", "spans", "kept"])


def _cut_text(texts: pd.Series, windows: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else _cut(t.encode(), w)[1].decode(errors="ignore") for t, w in zip(texts, windows)], dtype=object)


def _with_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents, with their repeated windows as ``repeated_windows``."""
    windows = repeated_windows(docs, id_col, text_col).groupBy(F.col("doc_id").alias("repeated_in"))
    lists = windows.agg(F.collect_list(F.struct("start", "count")).alias("repeated_windows"))
    return docs.join(lists, F.col(id_col) == F.col("repeated_in"), "left")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: each document's length, the byte ranges
    ``[from, to)`` that repeat earlier text, and its other bytes."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    cut = F.pandas_udf(_cut_bytes, "n_bytes long, spans array<array<int>>, kept binary")
    return _with_windows(texts, "doc_id", "text").select("doc_id", cut("text", "repeated_windows").alias("cut")).select("doc_id", "cut.*")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut from their text, along with any character cut in half."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    cut = F.pandas_udf(_cut_text, "string")("text", "repeated_windows")
    return _with_windows(rows, "doc_id", "text").select(*((cut if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def repeats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of what is left."""
    done = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return done.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
