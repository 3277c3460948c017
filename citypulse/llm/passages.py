"""Substring dedup: repeated passages are found with suffix automata and removed.

A window is ``length`` consecutive words of one document. Every word covered by a
window that also starts in a document with a smaller id goes; maximal repeated
spans are the unions of such windows. Windows are judged on the input.

The reference is the corpus itself, so it is cut into shards by content. Each
window is anchored at the six-word run of smallest hash inside it. Equal windows
have equal anchors, so it is enough to compare stretches of text with a common
anchor. The work goes in this order:

1. Anchors that occur in one document only are dropped, and with them most text.
2. Stretches around the other anchors are reduced to distinct ones, each with the
   smallest document that has it, and dealt to shards of bounded size.
3. A task builds the suffix automata of its shard, one for the stretches of each
   anchor. Each state knows the smallest document its strings occur in. Streaming
   the stretches through it gives the matching statistics: at every word, the state
   of the last ``length`` words.
4. Every document looks up its own stretches and loses the repeated spans.

An anchor in very many documents would gather their different surroundings in one
shard. Its stretches are cut into single windows and dealt by their whole content.

Defined results:

- A null or empty text has no words and keeps none.
- A document without an id comes after all others and is never a reference.
- Rows that repeat an id are no reference for each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.llm.tables import Steps, read_corpus
from citypulse.llm.words import hash_words, mix, shingles, slices, utf8_bytes, word_spans

LENGTH = 13
ANCHOR = 6
# Words in the automata of one shard, and documents from which on an anchor is common.
SHARD_WORDS = 150_000
COMMON = 2000
LAST_ID = (1 << 63) - 1


def _anchor_hash(hashes: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """Hashes of the runs of ``ANCHOR`` words that start at the places ``at``."""
    total = np.uint64(0)
    for j in range(ANCHOR):
        total = total + hashes[j:][at] * np.uint64(2 * j + 1)
    return mix(total)


def anchors(hashes: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window: the text it is in, its first word, and the word its anchor
    starts at (the leftmost of equal hashes)."""
    count = np.maximum(np.diff(begins) - length + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    ends = np.cumsum(count)
    start = np.arange(len(text)) + np.repeat(begins[:-1] - ends + count, count)
    if not len(start):
        return text, start, start
    runs = np.full(len(hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    reach = len(hashes) - ANCHOR + 1
    runs[:reach] = _anchor_hash(hashes, slice(0, reach))
    # the smallest of the runs inside each window, by doubling
    place, span, width = np.arange(len(runs)), 1, length - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        later = place[step:]
        here = place[: len(later)]
        place = np.where(runs[later] < runs[here], later, here)
        span += step
    return text, start, place[start]


def _sketch(length: int):
    """The anchors of each document, once each, with its ``id`` and ``row_key``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                hashes, begins = hash_words(batch.column("text"))
                text, _, at = anchors(hashes, begins, length)
                new = np.ones(len(at), dtype=bool)
                new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
                ids, keys = (batch.column(c).to_numpy()[text[new]] for c in ("id", "row_key"))
                columns = [_anchor_hash(hashes, at[new]).view(np.int64), ids, keys]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "id", "row_key"])

    return sketch


def _stretches(column: pa.Array, shared: pa.Array, length: int):
    """Stretches of the texts around shared anchors: (text, first word, words, route,
    word hashes). ``shared`` lists each text's anchors with their ``common`` mark."""
    hashes, begins = hash_words(column)
    text, start, at = anchors(hashes, begins, length)
    value = _anchor_hash(hashes, at).view(np.int64)
    marks = shared.flatten()
    owner = np.repeat(np.arange(len(column)), np.diff(shared.offsets.to_numpy()))
    known = np.stack([owner, marks.field("anchor").to_numpy()])
    order = np.lexsort(known[::-1])
    owner, anchor, common = known[0][order], known[1][order], marks.field("common").to_numpy(zero_copy_only=False)[order]
    # look up (text, anchor) by one mixed key
    key = mix(anchor.view(np.uint64) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    by_key = np.argsort(key)
    wanted = mix(value.view(np.uint64) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    found = np.minimum(np.searchsorted(key[by_key], wanted), max(len(key) - 1, 0))
    hit = key[by_key][found] == wanted if len(key) else np.zeros(len(wanted), dtype=bool)
    text, start, at, value = text[hit], start[hit], at[hit], value[hit]
    common = common[by_key][found[hit]] if len(key) else np.zeros(0, dtype=bool)
    first = np.ones(len(start), dtype=bool)
    first[1:] = (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1) | common[1:]
    firsts = np.flatnonzero(first)
    windows = np.diff(np.append(firsts, len(start)))
    return hashes, begins, text[firsts], start[firsts], windows + length - 1, value[firsts], common[firsts]


def _content(hashes: np.ndarray, start: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the words of each stretch, and the places of all words."""
    ends = np.cumsum(words)
    offset = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - words, words)
    at = offset + np.repeat(start, words)
    if not len(at):
        return np.zeros((2, 0), dtype=np.int64), at
    seeds = mix(np.arange(1, 2 * int(words.max()) + 1, dtype=np.uint64)).reshape(2, -1)
    sums = [np.add.reduceat(mix(hashes[at] ^ s[offset]), ends - words) for s in seeds]
    return np.stack([mix(s + words.astype(np.uint64)).view(np.int64) for s in sums]), at


def _cut(length: int, with_words: bool):
    """Rows for the stretches of each document: either what they hold, once per
    batch, or where they are."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                hashes, begins, text, start, words, value, common = _stretches(batch.column("text"), batch.column("shared"), length)
                (k1, k2), at = _content(hashes, start, words)
                ids = batch.column("id").to_numpy()[text]
                if not with_words:
                    version = batch.column("version").to_numpy()[text]
                    columns = [ids, version, start - begins[text], k1, k2]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "version", "start", "k1", "k2"])
                    continue
                order = np.lexsort((ids, k2, k1))
                once = np.ones(len(order), dtype=bool)
                once[1:] = (k1[order][1:] != k1[order][:-1]) | (k2[order][1:] != k2[order][:-1])
                once = order[once]
                # the text itself takes less room than the hashes of its words
                raw, offsets = utf8_bytes(batch.column("text"))
                starts, ends = word_spans(raw, offsets)
                raw, first, last = raw.tobytes(), start[once], (start + words - 1)[once]
                passages = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]
                columns = [c[once] for c in (k1, k2, np.where(common, k1, value), ids, words)]
                arrays = [*(pa.array(c) for c in columns), pa.array(passages, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["k1", "k2", "route", "id", "n", "passage"])

    return cut


class SuffixAutomaton:
    """Automaton of all substrings of the texts added, each state with the smallest
    document id its strings occur in."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size, self.first = [-1], [0], [LAST_ID]

    def add(self, words: list[int], doc: int) -> None:
        after, link, size, first = self.next, self.link, self.size, self.first
        last = 0
        for word in words:
            known = after[last].get(word)
            if known is not None and size[known] == size[last] + 1:
                last = known
            else:
                state = len(size)
                if known is None:
                    after.append({})
                    size.append(size[last] + 1)
                    link.append(0)
                    first.append(LAST_ID)
                    back = last
                    while back >= 0 and word not in after[back]:
                        after[back][word] = state
                        back = link[back]
                    known = after[back][word] if back >= 0 else 0
                    last, split = state, back >= 0 and size[known] != size[back] + 1
                    if back >= 0 and not split:
                        link[state] = known
                else:
                    back, split = last, True
                    last = -1
                if split:
                    copy = len(size)
                    after.append(dict(after[known]))
                    size.append(size[back] + 1)
                    link.append(link[known])
                    first.append(LAST_ID)
                    while back >= 0 and after[back].get(word) == known:
                        after[back][word] = copy
                        back = link[back]
                    link[known] = copy
                    if last < 0:
                        last = copy
                    else:
                        link[last] = copy
            if doc < first[last]:
                first[last] = doc

    def settle(self) -> None:
        """Let every state know the documents of the longer strings it ends."""
        first, link = self.first, self.link
        for state in sorted(range(1, len(link)), key=self.size.__getitem__, reverse=True):
            if first[state] < first[link[state]]:
                first[link[state]] = first[state]

    def smallest(self, words: list[int], length: int) -> list[int]:
        """For each window of ``length`` words, the smallest document it occurs in."""
        after, link, size, first = self.next, self.link, self.size, self.first
        out, state, matched = [], 0, 0
        for i, word in enumerate(words):
            while state and word not in after[state]:
                state = link[state]
                matched = size[state]
            if word in after[state]:
                state = after[state][word]
                matched += 1
            while matched > length and size[link[state]] >= length:
                state = link[state]
                matched = size[state]
            if i >= length - 1:
                out.append(first[state] if matched >= length else LAST_ID)
        return out


def _match_shard(length: int):
    """Smallest documents for the windows of all stretches of a shard. Equal windows
    have one anchor, so the stretches of each anchor get an automaton of their own."""

    def match(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("route", "ascending"), ("k1", "ascending"), ("k2", "ascending")])
        hashes, begins = hash_words(rows.column("passage"))
        words, ids, route = hashes.tolist(), rows.column("id").to_pylist(), rows.column("route").to_numpy()
        stretches = [words[a:b] for a, b in pairwise(begins.tolist())]
        groups = np.flatnonzero(np.append(True, route[1:] != route[:-1])).tolist()
        firsts: list[int] = []
        for low, high in pairwise([*groups, len(ids)]):
            automaton = SuffixAutomaton()
            for k in range(low, high):
                automaton.add(stretches[k], ids[k])
            automaton.settle()
            for k in range(low, high):
                firsts += automaton.smallest(stretches[k], length)
        ends = np.append(0, np.cumsum(np.diff(begins) - length + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(firsts, pa.int64()))
        return pa.table({"k1": rows.column("k1"), "k2": rows.column("k2"), "firsts": lists})

    return match


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of the windows that an earlier document has too."""
    for batch in batches:
        firsts = batch.column("firsts")
        n = np.diff(firsts.offsets.to_numpy())
        row = np.repeat(np.arange(batch.num_rows), n)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        gone = firsts.flatten().to_numpy() < batch.column("id").to_numpy()[row]
        row, at = row[gone], batch.column("start").to_numpy()[row[gone]] + offset[gone]
        # windows in a row form one span
        new = np.ones(len(at), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(at)))
        rows = batch.select(["id", "version"]).take(pa.array(row[begin]))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(at[begin]), pa.array(count)], ["id", "version", "start", "windows"])


def _kept(length: int, with_text: bool):
    """Words, removed words, the remaining text and its digest, for texts with their spans."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                rows: list[list] = [[], [], [], []]
                if "spans" in batch.schema.names:
                    spans = batch.column("spans")
                    bounds = spans.offsets.to_numpy() - spans.offsets[0].as_py()
                    first, windows = (spans.flatten().field(c).to_numpy() for c in ("start", "windows"))
                for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                    left = words = (text or b"").split()
                    if "spans" in batch.schema.names:
                        begin, count = (c[bounds[i] : bounds[i + 1]] for c in (first, windows))
                        marks = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(marks, begin, 1)
                        np.subtract.at(marks, begin + count + length - 1, 1)
                        left = list(compress(words, (np.cumsum(marks) == 0).tobytes()))
                    text = b" ".join(left)
                    values = (len(words), len(words) - len(left), hashlib.sha256(text).hexdigest(), text.decode() if with_text else None)
                    for column, value in zip(rows, values, strict=True):
                        column.append(value)
                plain = batch.select([c for c in batch.schema.names if c not in ("text", "spans")])
                made = [pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.string()), pa.array(rows[3], pa.string())]
                yield pa.RecordBatch.from_arrays([*plain.columns, *made], [*plain.schema.names, "n_words", "n_removed", "kept_sha256", "text"])

    return kept


def repeated_spans(docs: DataFrame, length: int, steps: Steps) -> DataFrame:
    """Documents with repeated windows: ``id``, ``version``, ``text`` and ``spans``."""
    # rows may share an id, so anchors are gathered by id and text; of two documents
    # with the same key each finds its own anchors in the common list
    keyed = docs.withColumn("row_key", F.xxhash64("id", "version"))
    sketches = keyed.select("id", "row_key", "text").mapInArrow(_sketch(length), "anchor long, id long, row_key long")
    same = Window.partitionBy("anchor")
    low, high, common = F.min("id").over(same), F.max("id").over(same), F.count(F.lit(1)).over(same) >= COMMON
    several = sketches.select("anchor", "row_key", low.alias("low"), high.alias("high"), common.alias("common")).where("low < high")
    # stored by themselves, so that the sketches are gone before the texts are shuffled
    shared = steps.store(several.groupBy("row_key").agg(F.collect_set(F.struct("anchor", "common")).alias("shared")))
    affected = steps.store(keyed.join(shared, "row_key").drop("row_key"))
    schema = "k1 long, k2 long, route long, id long, n long, passage binary"
    stretches = affected.select("id", "text", "shared").mapInArrow(_cut(length, True), schema)
    same_words = [F.first(c).alias(c) for c in ("route", "n", "passage")]
    distinct = steps.store(stretches.groupBy("k1", "k2").agg(F.min("id").alias("id"), *same_words))
    words = distinct.agg(F.sum("n")).first()[0] or 0
    shard = F.pmod("route", F.lit(words // SHARD_WORDS + 1)).alias("shard")
    shards = distinct.select(shard, "route", "k1", "k2", "id", "passage").groupBy("shard")
    firsts = steps.store(shards.applyInArrow(_match_shard(length), "k1 long, k2 long, firsts array<long>"))
    places = affected.select("id", "version", "text", "shared").mapInArrow(_cut(length, False), "id long, version long, start long, k1 long, k2 long")
    spans = places.join(firsts, ["k1", "k2"]).select("id", "version", "start", "firsts")
    spans = spans.mapInArrow(_repeated, "id long, version long, start long, windows long")
    spans = steps.store(spans.distinct()).groupBy("id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return affected.drop("shared").join(spans, ["id", "version"])


RESULT = "n_words long, n_removed long, kept_sha256 string, text string"


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> tuple[DataFrame, DataFrame]:
    """Clean ``docs``: a table of what every document has without removals, and one
    of the documents that lose words. Both have ``id``, ``version``, ``n_words``,
    ``n_removed``, ``kept_sha256`` and, if wanted, the kept ``text``, words joined by
    a space."""
    steps = Steps(docs.sparkSession, "passages")
    docs = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), F.xxhash64("text").alias("version"), "text"
    )
    changed = repeated_spans(docs.drop("doc_id"), length, steps)
    whole = docs.mapInArrow(_kept(length, with_text), f"doc_id long, id long, version long, {RESULT}")
    return whole, changed.mapInArrow(_kept(length, with_text), f"id long, version long, {RESULT}")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and digest of the kept words of every document."""
    whole, changed = remove_repeats(read_corpus(spark, data_dir, "documents"), with_text=False)
    changed = changed.select("id", "version", F.col("n_removed").alias("gone"), F.col("kept_sha256").alias("left")).dropDuplicates(["id", "version"])
    both = whole.drop("text").join(changed, ["id", "version"], "left")
    return both.select(
        "doc_id", "n_words", F.coalesce("gone", "n_removed").alias("n_removed"), F.coalesce("left", "kept_sha256").alias("kept_sha256")
    )
