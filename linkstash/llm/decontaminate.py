"""Benchmark decontamination with suffix arrays over the training texts.

Each task joins the words of its documents into shards, sorts every suffix of a shard and
looks up every suffix of the benchmark items in it by binary search, one more word at a time.
That gives all places where a test suffix stands. A place counts once ``window`` words agree, or
all words of a shorter item. The documents and items that have such places are then sorted
together; there the longest verbatim match of a suffix is with one of its neighbours.

The benchmark reaches the tasks in blocks of bounded size, each matched against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstash.llm.texts import ASCII_LOWER, utf8
from linkstash.session import ship_package

#: Digits, letters and all bytes of non-ASCII characters belong to words; the rest are gaps.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in ASCII_LOWER)
SHARD_WORDS = 1 << 21
#: Text of benchmark items that is sent to the tasks at once, in bytes.
BLOCK_BYTES = 8 << 20

MATCHES = "struct<n_words long, n_hit long, longest long, hit binary, items array<string>>"


def words_of(text: bytes) -> list[bytes]:
    """Maximal runs of digits, letters and non-ASCII characters, A-Z as a-z."""
    return text.translate(WORD_BYTES).split()


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``words``, sorted by their first ``depth`` words.

    Word 0 ends a suffix; suffixes that start with it are left out. The first sort takes as
    many words as fit into one integer, each further one doubles the words and sorts only ties.
    """
    n, bits = len(words), int(words.max(initial=0)).bit_length() or 1
    known = min(depth, max(1, 62 // bits))
    padded = np.append(words, np.zeros(known, words.dtype))
    key, alive = np.zeros(n, np.int64), np.ones(n, bool)
    for j in range(known):
        alive &= padded[j:j + n] > 0
        key = (key << bits) | np.where(alive, padded[j:j + n], 0)
    order = np.flatnonzero(words > 0)
    order = order[np.argsort(key[order])]
    first = np.append(True, np.diff(key[order]) != 0)[:len(order)]
    rank = np.full(n + 2 * depth, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    ended = np.append(~alive, np.ones(2 * depth, bool))
    while known < depth:
        tied = ~(first & np.append(first[1:], True)[:len(first)]) & ~ended[order]
        slots = np.flatnonzero(tied)
        if not len(slots):
            break
        at = order[slots]
        pair = rank[at] * (n + 1) + rank[at + known] + 1
        by_pair = np.argsort(pair)
        at, pair = at[by_pair], pair[by_pair]
        order[slots] = at
        first[slots] = np.append(True, np.diff(pair) != 0)
        ended[at] |= ended[at + known]
        rank[at] = slots[np.maximum.accumulate(np.where(first[slots], np.arange(len(slots)), 0))]
        known *= 2
    return order


def _bound(words, order, low, high, offset, target, after: bool) -> np.ndarray:
    """For each search, the first suffix in ``low:high`` whose word at ``offset`` is not below
    ``target`` (``after``: is above it)."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        word = words[order[np.minimum(middle, len(order) - 1)] + offset]
        below = (word <= target) if after else (word < target)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def _places(order: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in the given ranges of the suffix array, each with the number of its range."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return order[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]], owner


def longest_matches(documents: list[np.ndarray], items: list[np.ndarray]) -> list[int]:
    """For each document, how many consecutive words it has in common with any of the items.

    Suffixes are ranked by their first 1, 2, 4, ... words. The ranks order them all, and tell how
    much two of them share, in time that hardly depends on how repetitive they are.
    """
    lengths = np.array([len(x) + 1 for x in (*documents, *items)])
    words = np.concatenate([x for text in (*documents, *items) for x in (text, [0])]).astype(np.int64)
    gaps = np.flatnonzero(words == 0)
    words[gaps] = -1 - np.arange(len(gaps))  # no two gaps are equal, so no match goes across one
    n, ranks = len(words), [np.unique(words, return_inverse=True)[1]]
    while (span := 1 << (len(ranks) - 1)) <= lengths[len(documents):].max():
        following = np.append(ranks[-1][span:], np.full(min(span, n), -1))
        ranks.append(np.unique(ranks[-1] * (n + 1) + following + 1, return_inverse=True)[1])
    order = np.argsort(ranks[-1], kind="stable")
    from_item = order >= lengths[:len(documents)].sum()
    slots, best = np.arange(n), np.zeros(n, np.int64)
    before = np.maximum.accumulate(np.where(from_item, slots, -1))
    after = np.minimum.accumulate(np.where(from_item, slots, n)[::-1])[::-1]
    for near in (before, after):
        known = np.flatnonzero((near >= 0) & (near < n) & ~from_item)
        left, right, shared = order[known], order[near[known]], np.zeros(len(known), np.int64)
        for level in reversed(range(len(ranks))):
            a, b = (np.minimum(x + shared, n - 1) for x in (left, right))
            shared += (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        best[left] = np.maximum(best[left], shared)
    return np.maximum.reduceat(best, np.cumsum(lengths) - lengths)[:len(documents)].tolist()


class TestSuffixes:
    """The suffixes of a block of benchmark items that can hold a whole window."""

    __test__ = False

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, ws in items for w in ws), 1)}
        self.names = [name for name, _ in items]
        self.window = window
        self.depth = min(window, max((len(ws) for _, ws in items), default=1))
        self.words = np.array([self.vocabulary[w] for _, ws in items for w in ws] + [0], np.int64)
        lengths = np.array([len(ws) for _, ws in items], np.int64)
        self.ends = np.cumsum(lengths)
        self.item = np.repeat(np.arange(len(items)), lengths)
        left = self.ends[self.item] - np.arange(len(self.item))
        self.need = np.minimum(window, lengths)[self.item]
        self.start = np.flatnonzero(left >= self.need)
        self.item, self.need = self.item[self.start], self.need[self.start]

    def words_of_item(self, item: int) -> np.ndarray:
        return self.words[self.ends[item - 1] if item else 0:self.ends[item]]

    def search(self, words: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray, int]], list[set[int]]]:
        """Look up every suffix in a shard.

        Returns, for every depth at which windows are complete, ``(places, owners, depth)``, and the
        items of each owner.
        """
        order = suffix_array(words, self.depth)
        padded = np.append(words, np.zeros(self.depth + 1, words.dtype))
        found, owners = [], []
        active = np.arange(len(self.start))
        low, high = np.zeros(len(active), np.int64), np.full(len(active), len(order))
        for depth in range(1, self.depth + 1):
            target = self.words[self.start[active] + depth - 1]
            start = _bound(padded, order, low, high, depth - 1, target, after=False)
            high = _bound(padded, order, start, high, depth - 1, target, after=True)
            kept = start < high
            active, low, high = active[kept], start[kept], high[kept]
            complete = self.need[active] == depth
            if complete.any():
                ranges, owner = np.unique(low[complete] * (len(order) + 1) + high[complete], return_inverse=True)
                items = [set() for _ in ranges]
                for o, i in zip(owner.tolist(), self.item[active[complete]].tolist()):
                    items[o].add(i)
                places, at = _places(order, ranges // (len(order) + 1), ranges % (len(order) + 1))
                found.append((places, at + len(owners), depth))
                owners += items
            active, low, high = active[~complete], low[~complete], high[~complete]
        return found, owners

    def match(self, documents: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, set[int]]]:
        """For each document: its longest match, which words are hit, and the items found."""
        ends = np.cumsum([len(d) + 1 for d in documents])
        shard = np.concatenate([x for d in documents for x in (d, [0])]).astype(np.int64)
        found, item_sets = self.search(shard)
        cover = np.zeros(len(shard) + 1, np.int64)
        items: dict[int, set[int]] = {}
        longest: dict[int, int] = {}
        for places, owners, depth in found:
            cover += np.bincount(places, minlength=len(cover)) - np.bincount(places + depth, minlength=len(cover))
            pairs = np.unique(np.searchsorted(ends, places, side="right") * len(item_sets) + owners)
            for doc, owner in zip(*(x.tolist() for x in divmod(pairs, len(item_sets)))):
                items.setdefault(doc, set()).update(item_sets[owner])
                longest[doc] = depth
        # Only matches of whole windows can go on beyond them.
        if long := [doc for doc, depth in longest.items() if depth == self.window]:
            matched = sorted(set().union(*(items[doc] for doc in long)))
            longest |= zip(long, longest_matches([documents[doc] for doc in long], [self.words_of_item(i) for i in matched]))
        hit = np.cumsum(cover) > 0
        for i, (end, doc) in enumerate(zip(ends.tolist(), documents)):
            yield longest.get(i, 0), hit[end - 1 - len(doc):end - 1], items.get(i, set())


def _matcher(suffixes, shard_words: int):
    """The column function that adds the matches with one block of items to earlier ones."""

    def shards(column: pa.Array) -> Iterator[list[np.ndarray]]:
        known, held, size = suffixes.value.vocabulary.get, [], 0
        for text in utf8(column):
            words = words_of(text)
            held.append(np.fromiter(map(known, words, repeat(0)), np.int32, len(words)))
            size += len(words)
            if size >= shard_words:
                yield held
                held, size = [], 0
        if held:
            yield held

    def matches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        names = suffixes.value.names
        for column, earlier in batches:
            rows, before = [], iter(earlier)
            for documents in shards(column):
                for longest, hit, items in suffixes.value.match(documents):
                    found = {names[i] for i in items}
                    if (old := next(before).as_py()) is not None:
                        hit = hit | np.unpackbits(np.frombuffer(old["hit"], np.uint8), count=len(hit)).astype(bool)
                        longest, found = max(longest, old["longest"]), found | set(old["items"])
                    rows.append((len(hit), int(hit.sum()), longest, np.packbits(hit).tobytes(), sorted(found)))
            names_ = ["n_words", "n_hit", "longest", "hit", "items"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string())]
            values = zip(*rows) if rows else [[]] * 5
            yield pa.StructArray.from_arrays([pa.array(list(v), t) for v, t in zip(values, types)], names_)

    return F.arrow_udf(matches, MATCHES)


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list]:
    """The items that have words, as ``(id, words)``, in blocks of bounded size."""
    block, size = [], 0
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col).distinct()
    for name, text in items.toLocalIterator():
        if words := words_of((text or "").encode()):
            block.append((name, words))
            size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(text: Column, benchmark: DataFrame, window: int = 10, id_col: str = "item_id",
                      text_col: str = "text", block_bytes: int = BLOCK_BYTES,
                      shard_words: int = SHARD_WORDS) -> Column:
    """What a text column shares with the benchmark, as one struct for each text.

    ``n_words`` counts its words, ``n_hit`` those inside an occurrence of a window, ``longest``
    the words of the longest verbatim match that holds a window, ``items`` the ids (as strings,
    sorted, each once) of the items with such a window, and ``hit`` has a bit for every word. An
    item of fewer words than a window is one window; an item without words is never found. A
    null or empty text has no words. An item without an id is reported as an empty string.
    Long and repetitive texts and items take time nearly in proportion to their length.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    found = F.lit(None).cast(MATCHES)
    for block in benchmark_blocks(benchmark, id_col, text_col, block_bytes):
        suffixes = spark.sparkContext.broadcast(TestSuffixes(block, window))
        found = _matcher(suffixes, shard_words)(text, found)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """The documents that share no window of words with any benchmark item, all columns kept."""
    return docs.filter(benchmark_matches(docs[text_col], benchmark, window)["n_hit"] == 0)
