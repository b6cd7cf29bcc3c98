"""Groups of spelling variants: words of a corpus that one edit away have a far more common form.

Words are arranged in a trie by how many letters of each of sixteen groups they have, one
group per level.  One inserted, deleted or replaced letter adds at most one to one count and
takes at most one from another, so a search from the root needs to follow only children
within a budget of one surplus and one deficit.  Subtrees are searched side by side, each with
the words that live there and those that come by from other subtrees.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.storage import saved
from marketlane.llm.words import byte_set, mix, range_hashes, slices, text_bytes

SHORTEST = 6  # code points
RAREST = 5  # occurrences
# A form is at least this many times as frequent as its variant.
MORE_FREQUENT = 5
# The levels of the trie: code points modulo 16, those with the most frequent letters first.
LEVELS = np.array([5, 9, 14, 1, 4, 15, 2, 3, 8, 12, 13, 7, 0, 6, 11, 10])
# Most words that live in one subtree, unless they are alike in all counts.
SUBTREE_WORDS = 20_000
# The search stops at nodes with so few words and compares all of these.
LEAF_WORDS = 24
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000

_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the maximal runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 texts."""
    inside = _LETTER[data]
    lead = data == 0xC3  # the first of the two bytes of U+00C0 to U+00FF
    inside |= lead
    inside[1:] |= lead[:-1]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    between = np.unique(offsets[1:-1])
    between = between[(between > 0) & (between < len(data))]
    between = between[inside[between - 1] & inside[between]]  # where two texts touch
    return np.sort(np.concatenate([edges[::2], between])), np.sort(np.concatenate([edges[1::2], between]))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words long and frequent enough.

    Words are runs of Latin letters, A-Z read as a-z.  Null and empty texts have none.
    """
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_bytes(part.column("text"))
            start, end = letter_runs(data, offsets)
            pairs = np.zeros(len(data) + 1, dtype=np.int64)
            np.cumsum(data == 0xC3, out=pairs[1:])
            long = end - start - (pairs[end] - pairs[start]) >= SHORTEST
            start, end = start[long], end[long]
            lower = _LOWER[data]
            _, first, n = np.unique(range_hashes(_BYTE_VALUES[lower], start, end), return_index=True, return_counts=True)
            text = lower.tobytes()
            for s, e, k in zip(start[first].tolist(), end[first].tolist(), n.tolist()):
                counts[text[s:e]] += k
            if len(counts) > COUNTED_WORDS:
                yield _as_batch(counts)
                counts.clear()
    yield _as_batch(counts)


def _as_batch(counts: Counter[bytes]) -> pa.RecordBatch:
    words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])


def spelling_groups(docs: DataFrame) -> DataFrame:
    """The usual form of each frequent word in ``text``, if it looks like a variant of one.

    Returns ``word``, ``form`` (the most frequent word one edit away, if at least
    ``MORE_FREQUENT`` times as frequent; ties go to the first in code-point order), ``root``
    (the last form that is reached from form to form), ``n``, ``n_near`` (words one edit away)
    and ``form_n``.  Other columns of ``docs`` are ignored; no words give no rows.
    """
    words = saved(word_counts(docs).mapInPandas(_with_paths, "word string, n long, path binary"))
    depth = _subtree_depth(words)
    visits = words.mapInPandas(lambda parts: _visits(parts, depth), "subtree binary, home boolean, word string, n long, path binary")
    found = visits.groupBy("subtree").applyInPandas(_near_words, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word"))).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    is_variant = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    forms = saved(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_variant, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_variant, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``root`` to the last form; each round doubles the steps taken.

    A form is more frequent than its variant by a factor, so chains are short and have no
    circles, and only as many words share a form as lie one edit away from it.
    """
    links = saved(links)
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = saved(links.join(onward, "root", "left"))
        if not ahead.where("next is not null").limit(1).count():
            return links
        links = ahead.select("word", F.coalesce("next", "root").alias("root"))


def _with_paths(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the path of each word in the trie: a byte per level, counts over 255 read as 255."""
    for part in parts:
        codes = np.frombuffer("".join(part["word"]).encode("utf-32-le"), dtype=np.uint32)
        row = np.repeat(np.arange(len(part)), part["word"].str.len())
        counts = np.bincount(row * 16 + codes % 16, minlength=16 * len(part)).reshape(-1, 16)[:, LEVELS]
        paths = np.minimum(counts, 255).astype(np.uint8)
        yield part.assign(path=[path.tobytes() for path in paths])


def _subtree_depth(words: DataFrame) -> int:
    """The fewest levels that cut the trie into subtrees of at most ``SUBTREE_WORDS`` words."""
    level = F.explode(F.sequence(F.lit(1), F.lit(len(LEVELS)))).alias("level")
    sizes = words.select("path", level).groupBy("level", F.expr("substring(path, 1, level)")).count()
    largest = dict(map(tuple, sizes.groupBy("level").agg(F.max("count")).collect()))  # a row per level
    return next((k for k in sorted(largest) if largest[k] <= SUBTREE_WORDS), len(LEVELS))


def _visits(parts: Iterator[pd.DataFrame], depth: int) -> Iterator[pd.DataFrame]:
    """Send each word to its own subtree and to the later ones within the budget.

    Of two subtrees the words of the earlier one visit the later one, never the reverse.
    """
    moves = [(None, None)] + [(more, less) for more in range(depth) for less in (None, *range(more + 1, depth))]
    for part in parts:
        top = _matrix(part["path"])[:, :depth].astype(np.int16)
        for more, less in moves:
            there = top.copy()
            if more is not None:
                there[:, more] += 1
            if less is not None:
                there[:, less] -= 1
            fits = (there.min(axis=1) >= 0) & (there.max(axis=1) <= 255)
            keys = [key.tobytes() for key in there[fits].astype(np.uint8)]
            yield part[fits].assign(subtree=keys, home=more is None)[["subtree", "home", "word", "n", "path"]]


def _matrix(paths: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(paths), dtype=np.uint8).reshape(-1, len(LEVELS))


def _near_words(group: pd.DataFrame) -> pd.DataFrame:
    """For each word in a subtree or visiting it: its near words there, their number and the best."""
    group = group.sort_values("path", ignore_index=True)
    words, n, home = group["word"].tolist(), group["n"].to_numpy(), group["home"].to_numpy()
    may_match = _shared_halves(group["word"])
    pairs = []
    for a, b in _search(_matrix(group["path"]), np.flatnonzero(home)):
        likely = may_match(a, b)
        pairs += [(i, j) for i, j in zip(a[likely].tolist(), b[likely].tolist()) if one_edit(words[i], words[j])]
    a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    from_outside = ~home[a]
    a, b = np.concatenate([a, b[from_outside]]), np.concatenate([b, a[from_outside]])
    found = pd.DataFrame({"word": group["word"].to_numpy()[a], "best_n": n[b], "best": group["word"].to_numpy()[b]})
    found = found.sort_values(["word", "best_n", "best"], ascending=[True, False, True])
    return found.groupby("word", sort=False).agg(n_near=("best", "size"), best_n=("best_n", "first"), best=("best", "first")).reset_index()


def _search(paths: np.ndarray, here: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Depth-first search for all words at once; yields pairs (word, word that lives here).

    ``paths`` is sorted, so the words below a node are a range of ``here``.
    """
    everyone = np.arange(len(paths))
    stack = [(0, len(here), 0, everyone, np.zeros((len(paths), 2), dtype=np.int8))]
    levels = paths.shape[1]
    while stack:
        low, high, level, seekers, spent = stack.pop()
        if level == levels or high - low <= LEAF_WORDS:
            hosts = here[low:high]
            for at in range(0, len(seekers), 20_000):
                some, used = seekers[at : at + 20_000], spent[at : at + 20_000]
                gap = paths[some, None, level:].astype(np.int16) - paths[None, hosts, level:]
                surplus = np.maximum(gap, 0).sum(axis=2) + used[:, :1]
                deficit = np.maximum(-gap, 0).sum(axis=2) + used[:, 1:]
                i, j = np.nonzero((surplus <= 1) & (deficit <= 1) & (some[:, None] != hosts))
                yield some[i], hosts[j]
            continue
        counts = paths[here[low:high], level]
        cuts = np.flatnonzero(np.diff(counts)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(counts)]):
            gap = paths[seekers, level].astype(np.int16) - counts[start]
            after = spent + np.stack([np.maximum(gap, 0), np.maximum(-gap, 0)], axis=1)
            within = (after <= 1).all(axis=1)
            if within.any():
                stack.append((low + start, low + end, level + 1, seekers[within], after[within].astype(np.int8)))


def _shared_halves(words: pd.Series) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A quick test of pairs of words: one edit leaves the part before or after the middle as it is."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    values, length = mix(codes + np.uint64(1)), words.str.len().to_numpy()
    end = np.cumsum(length)
    start = end - length
    middle, other = start + length // 2, start + (length - 1) // 2
    front, back = range_hashes(values, start, middle), range_hashes(values, middle, end)
    # The same parts of the word as they are if a letter in the middle is left out.
    longer_front, longer_back = range_hashes(values, start, other), range_hashes(values, other + 1, end)

    def test(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        more = length[a] - length[b]
        a, b = np.where(more > 0, b, a), np.where(more > 0, a, b)
        alike = (front[a] == front[b]) | (back[a] == back[b])
        return np.where(more == 0, alike, (front[a] == longer_front[b]) | (back[a] == longer_back[b]))

    return test


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]
