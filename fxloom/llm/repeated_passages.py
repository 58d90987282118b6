"""Remove passages that an earlier document already holds, by bucketed suffix sorting.

Every suffix of a document counts up to ``length`` bytes. Two documents share a
passage where such truncated suffixes are equal. The suffixes are never all
built at once:

1. A cover sample is taken: of each passage of ``length`` bytes, the 16-byte
   string with the least hash. Equal passages hold the same sample string,
   wherever they stand. Neighbouring passages with one sample string form a
   stretch. Stretches are dealt to buckets by sample string, and each bucket is
   sorted alone. Equal stretches are settled there: the least document keeps its own.
2. Only where one sample string has different stretches can single suffixes
   still tie. One copy of each such stretch goes to a suffix bucket by its sample
   string. The buckets are again sorted one at a time, suffix by suffix.

A sample string in a very common line has a different stretch in nearly every
document that holds the line. Such a crowded string fills no bucket: its stretches
are dealt by their whole content, and its suffixes by their own hashes.

Records travel packed, one row per task and bucket, and a task keeps only the
least document for strings that several of its own documents hold. A passage
that very many documents share so costs each bucket one record per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.storage import release_shuffles
from fxloom.llm.tables import read_documents
from fxloom.llm.text_bytes import SubstringHashes, flat_text, mix, slices
from fxloom.llm.word_tokens import ranges
from fxloom.session import cut_lineage, ship_package

SAMPLE = 16
BUCKET_BYTES = 16 << 20
FLUSH_RECORDS = 1_000_000
HELD_BYTES = 32 << 20
SLICE = 1 << 20
# Different stretches of one sample string that may share a bucket.
CROWD = 1 << 16
_U = np.uint64
# Places of crowded sample strings carry their end below 0.
STRETCH = np.dtype([("key", "<u8"), ("body", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("end", "<i4")])
SUFFIX = np.dtype([("key", "<u8"), ("doc", "<i8"), ("start", "<i4")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("end", "<i4")])
_ROWS = "bucket int, doc long, text string, records binary"


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int, hashes: SubstringHashes) -> np.ndarray:
    """Stretches of the documents, in order; ``doc`` counts them from 0."""
    grams = hashes.windows(SAMPLE)
    width = length - SAMPLE + 1
    if len(grams) < width:
        return np.empty(0, STRETCH)
    least = _least_of(grams, width)
    doc = np.searchsorted(offsets, np.arange(len(least)), side="right") - 1
    inside = np.arange(len(least)) + length <= offsets[doc + 1]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new & inside)
    stop = np.append(np.flatnonzero(new | ~inside), len(least))
    last = stop[np.searchsorted(stop, first, side="right")] - 1
    found = np.empty(len(first), STRETCH)
    found["key"], found["doc"], found["body"] = least[first], doc[first], hashes.of(first, last + length)
    found["start"] = first - offsets[doc[first]]
    found["end"] = last + length - offsets[doc[first]]
    return found


def _rows(bucket: np.ndarray, packed: list[bytes]) -> pa.RecordBatch:
    n = len(bucket)
    return pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.string()),
                                       pa.array(packed, pa.binary())], ["bucket", "doc", "text", "records"])


def _packed(bucket: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its records as bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket, records = bucket[order], records[order]
    cut = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.empty(0, np.int64)
    ends = np.append(cut[1:], len(bucket))
    return _rows(bucket[cut], [records[a:b].tobytes() for a, b in zip(cut, ends)])


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys) % _U(buckets)).astype(np.int64)


def _settled(spans: np.ndarray, doc_buckets: int) -> pa.RecordBatch:
    """Spans to remove, packed for the buckets of their documents; these have numbers below 0."""
    return _packed(-1 - _bucket(spans["doc"].astype(_U), doc_buckets), spans)


def _as_spans(records: np.ndarray) -> np.ndarray:
    spans = np.empty(len(records), SPAN)
    for name in SPAN.names:
        spans[name] = records[name]
    return spans


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and size of each run of equal keys."""
    cut = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return cut, np.diff(np.append(cut, len(keys)))


def _sampled(length: int, buckets: int, crowd_per_byte: float):
    """Arrow function: (doc, text) to packed stretches, one copy of each, and the spans of other copies.

    A string with more than its share of different stretches in the bytes at hand is
    crowded. One of them also goes to the string's own bucket, where stretches from
    other tasks may lie, so that all are treated alike.
    """
    def settle(held, taken):
        kept, repeated = _least_holders(np.concatenate(held), ("key", "body"))
        cut, size = _groups(kept["key"])
        crowded = size > max(1, crowd_per_byte * taken)
        spread = np.repeat(crowded, size)
        kept["end"][spread] *= -1
        told = kept[cut[crowded]]
        bucket = _bucket(np.where(spread, kept["key"] ^ mix(kept["body"]), kept["key"]), buckets)
        yield _packed(np.concatenate((bucket, _bucket(told["key"], buckets))), np.concatenate((kept, told)))
        yield _settled(_as_spans(repeated), buckets)

    def run(batches: Iterator[pa.RecordBatch]):
        held, count, taken = [], 0, 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = flat_text(batch.column(1))
            for lo, hi in slices(offsets, SLICE):
                own = offsets[lo:hi + 1]
                part = data[own[0]:own[-1]]
                found = _stretches(part, own - own[0], length, SubstringHashes(part))
                found["doc"] = ids[lo + found["doc"]]
                held.append(found)
                count += len(found)
                taken += len(part)
                if count >= FLUSH_RECORDS:
                    yield from settle(held, taken)
                    held, count, taken = [], 0, 0
        if held:
            yield from settle(held, taken)
    return run


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """Packed records of one bucket at a time, from rows sorted by bucket."""
    now, held = None, []
    for batch in batches:
        for bucket, records in zip(batch.column("bucket").to_pylist(), batch.column("records")):
            if bucket != now and held:
                yield now, held
                held = []
            now = bucket
            held.append(records.as_buffer())
    if held:
        yield now, held


def _passed_on(bucket: int, held: list[pa.Buffer]) -> pa.RecordBatch:
    return _packed(np.array([bucket]), np.frombuffer(b"".join(held), np.dtype((np.void, sum(b.size for b in held)))))


def _compared_stretches(doc_buckets: int, crowd: int):
    """Arrow function: stretch buckets to spans of repeated stretches, and places whose suffixes may tie."""
    def run(batches):
        for bucket, held in _by_bucket(batches):
            if bucket < 0:
                yield _passed_on(bucket, held)
                continue
            records = np.concatenate([np.frombuffer(b, STRETCH) for b in held])
            told = np.unique(records["key"][records["end"] < 0])
            records["end"] = np.abs(records["end"])
            records, repeated = _least_holders(records, ("key", "body"))
            yield _settled(_as_spans(repeated), doc_buckets)
            cut, size = _groups(records["key"])
            low, high = np.minimum.reduceat(records["doc"], cut), np.maximum.reduceat(records["doc"], cut)
            crowded = np.isin(records["key"][cut], told) | (size > crowd)
            records["end"][np.repeat(crowded, size)] *= -1
            open_places = _as_spans(records[np.repeat((low < high) | crowded, size)])
            yield _packed(_bucket(open_places["doc"].astype(_U), doc_buckets), open_places)
    return run


def _text_with_records(batches: Iterator[pa.RecordBatch]):
    """Slices of documents with their bucket's records, from rows where a bucket's records come first.

    Yields (ids, data, offsets, records), the records sorted by document and start.
    """
    now, held, sorted_records = None, [], None
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1]))) if len(buckets) else []
        for first, last in zip(cuts, np.append(cuts[1:], len(buckets))):
            part = batch.slice(first, last - first)
            if buckets[first] != now:
                now, held, sorted_records = buckets[first], [], None
            packed = part.column("records").drop_null()
            if len(packed):
                held.extend(np.frombuffer(b.as_buffer(), SPAN) for b in packed)
            part = part.slice(len(packed))
            if not len(part):
                continue
            if sorted_records is None:
                records = np.concatenate(held) if held else np.empty(0, SPAN)
                sorted_records = records[np.lexsort((records["start"], records["doc"]))]
            ids = part.column("doc").to_numpy()
            data, offsets = flat_text(part.column("text"))
            for lo, hi in slices(offsets, SLICE):
                own = offsets[lo:hi + 1]
                yield ids[lo:hi], data[own[0]:own[-1]], own - own[0], sorted_records


def _of_documents(ids: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The records of the given documents, and each one's position among ``ids``."""
    lo, hi = np.searchsorted(records["doc"], ids), np.searchsorted(records["doc"], ids, side="right")
    owner = np.repeat(np.arange(len(ids)), hi - lo)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + np.repeat(lo, hi - lo)
    return records[at], owner


def _least_holders(records: np.ndarray, keys: tuple[str, ...] = ("key",)) -> tuple[np.ndarray, np.ndarray]:
    """Per key, the places in the least document that has it, and those in all others; both sorted by key."""
    records = records[np.lexsort((records["doc"], *[records[k] for k in reversed(keys)]))]
    new = np.ones(len(records), dtype=bool)
    new[1:] = np.any([records[k][1:] != records[k][:-1] for k in keys], axis=0)
    least = records["doc"][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(records) else records["doc"]
    later = records["doc"] > least
    return records[~later], records[later]


def _joined_spans(records: np.ndarray, length: int) -> np.ndarray:
    """Spans of ``length`` bytes from the records' starts, overlapping ones united."""
    records = records[np.lexsort((records["start"], records["doc"]))]
    if not len(records):
        return np.empty(0, SPAN)
    new = np.ones(len(records), dtype=bool)
    new[1:] = (records["doc"][1:] != records["doc"][:-1]) | (records["start"][1:] > records["start"][:-1] + length)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(records)) - 1
    spans = np.empty(len(first), SPAN)
    spans["doc"], spans["start"], spans["end"] = records["doc"][first], records["start"][first], records["start"][last] + length
    return spans


def _suffixes(spans: np.ndarray, at: np.ndarray, hashes: SubstringHashes, length: int) -> np.ndarray:
    """Every string of ``length`` bytes in the spans, which start at ``at`` in the hashed bytes."""
    number = spans["end"] - spans["start"] - length + 1
    within = ranges(np.zeros(len(spans), np.int64), number.astype(np.int64))
    place = within + np.repeat(at, number)
    found = np.empty(len(place), SUFFIX)
    found["key"], found["doc"] = hashes.of(place, place + length), np.repeat(spans["doc"], number)
    found["start"] = within + np.repeat(spans["start"], number)
    return found


def _tied_stretches(length: int, buckets: int):
    """Arrow function: documents with places whose suffixes may tie to the bytes there.

    A packed row holds the number of places, the places, and their bytes in turn.
    Places of crowded strings are cut into suffixes here: of equal ones the least
    document's goes on, in rows that start with -1 and hold suffixes only.
    """
    width = length - SAMPLE + 1

    def settle_suffixes(held):
        kept, repeated = _least_holders(np.concatenate(held))
        bucket = _bucket(kept["key"], buckets)
        order = np.argsort(bucket, kind="stable")
        kept, bucket = kept[order], bucket[order]
        cut, size = _groups(bucket)
        yield _rows(bucket[cut], [np.int64(-1).tobytes() + kept[lo:lo + n].tobytes() for lo, n in zip(cut, size)])
        yield _settled(_joined_spans(repeated, length), buckets)

    def settle(spans, bucket, size, texts):
        order = np.argsort(bucket, kind="stable")
        spans, bucket = spans[order], bucket[order]
        data = texts[ranges((np.cumsum(size) - size)[order], size[order])]
        ends = np.concatenate(([0], np.cumsum(size[order])))
        cut = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        packed = [np.int64(hi - lo).tobytes() + spans[lo:hi].tobytes() + data[ends[lo]:ends[hi]].tobytes()
                  for lo, hi in zip(cut, np.append(cut[1:], len(bucket)))]
        return _rows(bucket[cut], packed)

    def run(batches):
        held, count, suffixes, cut_bytes = [], 0, [], 0
        for ids, data, offsets, records in _text_with_records(batches):
            places, owner = _of_documents(ids, records)
            crowded = places["end"] < 0
            if crowded.any():
                found = places[crowded]
                found["end"] *= -1
                start = found["start"] + offsets[owner[crowded]]
                suffixes.append(_suffixes(found, start, SubstringHashes(data), length))
                cut_bytes += suffixes[-1].nbytes
                if cut_bytes >= HELD_BYTES:
                    yield from settle_suffixes(suffixes)
                    suffixes, cut_bytes = [], 0
                places, owner = places[~crowded], owner[~crowded]
            if not len(places):
                continue
            start, size = places["start"] + offsets[owner], (places["end"] - places["start"]).astype(np.int64)
            grams = np.append(SubstringHashes(data).windows(SAMPLE), _U(0))
            key = np.minimum.reduceat(grams, np.column_stack([start, start + width]).ravel())[::2]
            held.append((places, _bucket(key, buckets), size, data[ranges(start, size)]))
            count += size.sum()
            if count >= HELD_BYTES:
                yield settle(*map(np.concatenate, zip(*held)))
                held, count = [], 0
        if held:
            yield settle(*map(np.concatenate, zip(*held)))
        if suffixes:
            yield from settle_suffixes(suffixes)
    return run


def _repeated_suffixes(length: int, doc_buckets: int):
    """Arrow function: suffix buckets to spans held by an earlier document."""
    def run(batches):
        for bucket, held in _by_bucket(batches):
            if bucket < 0:
                yield _passed_on(bucket, held)
                continue
            suffixes = []
            for packed in held:
                n = int(np.frombuffer(packed, np.int64, 1)[0])
                if n < 0:
                    suffixes.append(np.frombuffer(packed, SUFFIX, offset=8))
                    continue
                spans = np.frombuffer(packed, SPAN, n, 8)
                data = np.frombuffer(packed, np.uint8, offset=8 + n * SPAN.itemsize)
                size = (spans["end"] - spans["start"]).astype(np.int64)
                suffixes.append(_suffixes(spans, np.cumsum(size) - size, SubstringHashes(data), length))
            _, repeated = _least_holders(np.concatenate(suffixes))
            yield _settled(_joined_spans(repeated, length), doc_buckets)
    return run


def _without_spans(batches):
    """Arrow function: documents with their repeated spans to what is left of them."""
    for ids, data, offsets, records in _text_with_records(batches):
        spans, owner = _of_documents(ids, records)
        level = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(level, spans["start"] + offsets[owner], 1)
        np.add.at(level, spans["end"] + offsets[owner], -1)
        gone = np.cumsum(level[:-1]) > 0
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        opens = gone.copy()
        opens[1:] &= ~gone[:-1] | edge[1:len(data)]
        removed = np.concatenate(([0], np.cumsum(gone)))[offsets]
        runs = np.concatenate(([0], np.cumsum(opens)))[offsets]
        kept_at = (offsets - removed).astype(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(ids), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(runs)),
            pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(kept_at), pa.py_buffer(data[~gone])]).cast(pa.binary()),
        ], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a document of a smaller id.

    Returns one row per document: the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining bytes. Texts are judged as
    given, in UTF-8, and strings never cross documents. A null text is empty.
    Passages repeated only within one document stay, and rows that repeat an id
    count as parts of one document. Rows with a null id are left out, since no
    order is defined for them. Other columns play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1)

    def sorted_buckets(packed: DataFrame) -> DataFrame:
        return packed.repartition(buckets, "bucket").sortWithinPartitions("bucket")

    def texts_with(records: DataFrame) -> DataFrame:
        dealt = texts.mapInArrow(_with_bucket(buckets), _ROWS).union(records.select("bucket", "doc", "text", "records"))
        return dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket", F.col("records").isNull())

    compared = cut_lineage(sorted_buckets(texts.mapInArrow(_sampled(length, buckets, CROWD / max(size, 1)), _ROWS))
                           .mapInArrow(_compared_stretches(buckets, CROWD), _ROWS), "stretches")
    release_shuffles(spark)
    tied = texts_with(compared.where("bucket >= 0")).mapInArrow(_tied_stretches(length, buckets), _ROWS)
    repeated = cut_lineage(sorted_buckets(tied).mapInArrow(_repeated_suffixes(length, buckets), _ROWS), "suffixes")
    del tied
    release_shuffles(spark)
    spans = compared.where("bucket < 0").union(repeated).withColumn("bucket", (-1 - F.col("bucket")).cast("int"))
    left = texts_with(spans).mapInArrow(
        _without_spans, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.withColumnRenamed("doc", id_col)


def _with_bucket(buckets: int):
    """Arrow function: deal documents to the bucket that their records go to."""
    def run(batches):
        for batch in batches:
            bucket = _bucket(batch.column(0).to_numpy().astype(_U), buckets).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), batch.column(0), batch.column(1),
                                              pa.nulls(len(bucket), pa.binary())], ["bucket", "doc", "text", "records"])
    return run


def repeated_passages_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """What is left of each document of the corpus once passages of earlier documents are removed."""
    left = remove_repeated_passages(read_documents(spark, tables_root))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
