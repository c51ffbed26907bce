"""Spelling variants: rare words that differ by one character from much more frequent ones.

A word with one error in it still has one half intact. So every word is posted under its halves, and words
that share one are searched together. Their list, with a mark between words, gets an FM index, read
forwards where the first half is shared and backwards where the second is. It stands for all suffixes in
sorted order, and a range of ranks for all places where some text occurs; adding a character takes two
counts. A search matches the half exactly from the mark at its outer end, goes on across the other half
allowing one error, and ends at the mark beyond it. All searches of a list advance together, as arrays.

Two words of a pair may differ in length; halves are then taken as for the shorter one, which is the
one that searches. So a word is also posted under the halves of words with one character less. The list
of a half that very many words share is cut into blocks, and every search visits each of them.

Words are runs of letters up to U+00FF, with A-Z in lower case. Defined cases: null texts have no words;
repeated rows are counted each; a word without a variant has no form and is its own root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm import words
from uptake.session import stored

LEAST_LENGTH = 7
LEAST_COUNT = 2
DOMINANT = 10  # times as frequent as a word its form has to be
LISTED = 20_000  # words of one index, about
_MARK = 0


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A column's characters up to U+00FF as single bytes, A-Z in lower case; starts, ends and texts of the runs of letters."""
    data, offsets = words.utf8(column)
    second = np.zeros(len(data), bool)  # U+00C0 to U+00FF are the byte C3 and one more
    second[1:] = data[:-1] == 0xC3
    kept = np.flatnonzero(data != 0xC3)
    place = np.searchsorted(kept, offsets)
    data, second = data[kept], second[kept]
    inside = second | ((data | 32) >= 97) & ((data | 32) <= 122)
    letters = np.where(second, data + np.uint8(0x40), words.LOWER[data])
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    borders = place[1:-1]
    borders = borders[(borders > 0) & (borders < len(inside))]
    start[borders] = inside[borders]
    end[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return letters, starts, ends, np.searchsorted(place, starts, "right") - 1


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Rows (word, n) of the words that are long and frequent enough."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            letters, starts, ends, _ = letter_runs(batch.column("text"))
            long = ends - starts >= least_length
            starts, ends = starts[long], ends[long]
            _, at, n = np.unique(words.hash_ranges(letters, starts, ends), return_index=True, return_counts=True)
            found = [letters[s:e].tobytes().decode("latin-1") for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


class Index:
    """An FM index of a text of small numbers that ends with a mark."""

    def __init__(self, text: np.ndarray, letters: int):
        n, rank, step = len(text), text.astype(np.int64), 1
        while True:  # sorts suffixes by their first 1, 2, 4, ... characters
            after = np.append(rank[step:], np.full(min(step, n), -1))
            key = rank * (n + letters + 1) + after + 1
            self.order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[self.order] = np.append(0, np.cumsum(np.diff(key[self.order]) != 0))
            if rank[self.order[-1]] == n - 1:
                break
            step *= 2
        # For each letter and rank: how many suffixes before that rank have the letter in front of them.
        at = np.flatnonzero(self.order)
        bits = np.zeros((n // 64 + 1, letters), np.uint64)
        np.bitwise_or.at(bits, (at // 64, text[self.order[at] - 1]), np.uint64(1) << (at % 64).astype(np.uint64))
        inside = np.bitwise_count(bits).astype(np.int64)
        total = np.bincount(text, minlength=letters)
        begins = np.cumsum(total) - total
        begins[_MARK] += 1  # the last mark has no suffix behind it
        self._bits, self._before = bits, np.cumsum(inside, axis=0) - inside + begins
        self.marks = int(total[_MARK])

    def extended(self, rank: np.ndarray, letter: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Where ranks move to with a letter each in front, or with all letters, one column each."""
        low = (np.uint64(1) << (rank % 64).astype(np.uint64)) - np.uint64(1)
        if isinstance(letter, slice):
            low = low[:, None]
        return self._before[rank // 64, letter] + np.bitwise_count(self._bits[rank // 64, letter] & low)


def one_error(index: Index, asked: np.ndarray, begins: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Searches and the ranks of what they find: words with one letter replaced or one more.

    ``asked`` holds the letters of all searches in the order they are put in front, each word
    followed by a mark and beginning at ``begins``. The first ``exact`` letters have to match.
    """
    who = np.arange(len(begins))
    low, high = np.zeros(len(who), np.int64), np.full(len(who), index.marks)
    place, wrong = np.zeros(len(who), np.int64), np.zeros(len(who), bool)
    found = [(who[:0], low[:0])]
    while len(who):
        letter = asked[begins[who] + place]
        ahead = [(who, index.extended(low, letter), index.extended(high, letter), place + 1, wrong)]
        free = np.flatnonzero(~wrong & (place >= exact[who]))
        if len(free):
            lows, highs = index.extended(low[free]), index.extended(high[free])
            row, other = np.nonzero(highs > lows)
            row, other = row[other != _MARK], other[other != _MARK]  # errors stay inside a word
            more = free[row]
            wider = who[more], lows[row, other], highs[row, other], place[more], np.ones(len(more), bool)
            swapped = (other != letter[more]) & (place[more] < lengths[who[more]])
            ahead += [wider, tuple(x[swapped] + (i == 3) if i == 3 else x[swapped] for i, x in enumerate(wider))]
        who, low, high, place, wrong = (np.concatenate(x) for x in zip(*ahead))
        closed = place > lengths[who]  # the mark behind the word matches too
        found.append((who[closed & wrong & (high > low)], low[closed & wrong & (high > low)]))
        going = ~closed & (high > low)
        who, low, high, place, wrong = who[going], low[going], high[going], place[going], wrong[going]
    return np.concatenate([w for w, _ in found]), np.concatenate([r for _, r in found])


def _near_words(rows: pa.Table) -> pa.Table:
    """Rows (word, n_near, best) of one list: near words found, and the most frequent one of them."""
    rows = rows.group_by("word").aggregate([("n", "max"), ("backwards", "max"), ("asks", "max"), ("listed", "max")]).sort_by("word")
    texts, n = rows["word"].to_pylist(), rows["n_max"].to_numpy()
    backwards = rows["backwards_max"][0].as_py()
    listed, asks = (np.flatnonzero(rows[c].to_numpy()) for c in ("listed_max", "asks_max"))
    alphabet = sorted(set("".join(texts)))
    codes = np.zeros(256, np.int64)
    codes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)

    def coded(which: np.ndarray, turned: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chosen = [texts[i][::-1] if turned else texts[i] for i in which.tolist()]
        size = np.array([len(w) for w in chosen], np.int64)
        letters = codes[np.frombuffer("\0".join([*chosen, ""]).encode("latin-1"), np.uint8)]
        return letters, np.cumsum(size + 1) - size - 1, size

    # Letters are put in front, so the text is read the other way round than the searches go.
    text, starts, _ = coded(listed, turned=not backwards)
    index = Index(np.append(_MARK, text), len(alphabet) + 1)
    asked, begins, lengths = coded(asks, turned=backwards)
    first = lengths // 2
    who, rank = one_error(index, asked, begins, lengths, lengths - first if backwards else first)
    pairs = np.unique(np.stack([asks[who], listed[np.searchsorted(starts, index.order[rank])]], axis=1), axis=0)
    if backwards:  # those that share the first half too are found there
        pairs = pairs[[texts[a][: len(texts[a]) // 2] != texts[b][: len(texts[a]) // 2] for a, b in pairs.tolist()]]
    size = np.array([len(w) for w in texts], np.int64)
    longer = pairs[size[pairs[:, 0]] != size[pairs[:, 1]]]  # they don't search for shorter ones
    pairs = np.concatenate([pairs, longer[:, ::-1]])
    pairs = pairs[np.lexsort((pairs[:, 1], -n[pairs[:, 1]], pairs[:, 0]))]
    word, at, count = np.unique(pairs[:, 0], return_index=True, return_counts=True)
    best = pairs[at, 1]
    return pa.table({"word": rows["word"].take(pa.array(word)), "n_near": count, "best_n": n[best], "best": rows["word"].take(pa.array(best))})


def near_words(vocabulary: DataFrame, listed: int = LISTED) -> DataFrame:
    """Rows (word, n_near, best, best_n) of the words with others one error away; ``best`` is the most frequent of these.

    ``vocabulary`` has columns word and n, each word once.
    """
    size = F.length("word")
    posts = []
    for shorter in (0, 1):  # as one that searches, and to be found by words with a letter less
        length = size - shorter
        half = F.floor(length / 2).cast("int")
        for backwards, part in ((0, F.substring("word", F.lit(1), half)), (1, F.right("word", length - half))):
            key = F.xxhash64(F.lit(backwards), length, part)
            posts.append(F.struct(key.alias("key"), F.lit(backwards).alias("backwards"), F.lit(1 - shorter).alias("asks")))
    posted = stored(vocabulary.select("word", "n", F.explode(F.array(*posts)).alias("post")).select("word", "n", "post.*"), "spelling-posts")
    lists = max(1, math.ceil(posted.count() / listed))
    # At most one key in so many words as a list has needs blocks, so this table is small.
    often = posted.groupBy("key").count().filter(F.col("count") > listed).select("key", F.ceil(F.col("count") / listed).cast("int").alias("blocks"))
    blocked = posted.join(F.broadcast(often), "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    visits = F.when(F.col("asks") == 1, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    dealt = blocked.select("word", "n", "key", "backwards", "asks", own.alias("own"), F.explode(visits).alias("block"))
    place = 2 * F.pmod(F.xxhash64("key", "block"), F.lit(lists)) + F.col("backwards")
    dealt = dealt.select(place.alias("list"), "word", "n", "backwards", "asks", (F.col("own") == F.col("block")).cast("int").alias("listed"))
    found = dealt.groupBy("list").applyInArrow(_near_words, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("first"))
    return found.select("word", "n_near", "first.best", (-F.col("first.less")).alias("best_n"))


def spelling_forms(vocabulary: DataFrame, dominant: int = DOMINANT) -> DataFrame:
    """Columns word, form, root, n, n_near and form_n of a vocabulary with columns word and n.

    ``form`` is the most frequent word one error away, if it is ``dominant`` times as frequent;
    ``root`` is where following the forms ends.
    """
    vocabulary = stored(vocabulary, "spelling-words")
    taken = F.col("best_n") >= dominant * F.col("n")
    joined = vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, F.col("best")).alias("form"),
        F.when(taken, F.col("best_n")).alias("form_n"),
    )
    joined = stored(joined, "spelling-forms")
    roots = joined.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; forms get more frequent, so there are few
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "spelling-roots")
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
