"""Language of texts: frequencies of known words, and of word parts for unknown ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlane.llm import words as W
from marketlane.llm.storage import saved
from marketlane.session import ship_package

# Documents to learn from at most.
FIT_ROWS = 20_000
# Characters of the longest word part, and times a word or part must have been seen.
LONGEST_PART = 4
LEAST_SEEN = 3
UNKNOWN = "und"


@dataclass
class Model:
    """Log frequencies by language, a row for each word and part.

    ``words`` holds hashes, ascending; ``parts`` has the row of each part.
    """

    languages: list[str]
    words: np.ndarray
    word_scores: np.ndarray
    parts: dict[str, int]
    part_scores: np.ndarray
    common: int


def fit_languages(docs: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Learn from at most ``rows`` documents with a ``text`` and a ``lang``.

    The rows are chosen by a hash of ``doc_id``.  Spark counts their words and word
    parts in one pass over the documents, whatever the number of languages; those seen
    at least ``LEAST_SEEN`` times come to the driver.
    """
    ship_package(docs.sparkSession)
    usable = docs.where("text is not null and lang is not null")
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    words = saved(
        usable.join(F.broadcast(chosen), "doc_id")  # at most ``rows`` ids
        .select("lang", F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("seen"))
        .where("seen <> ''")
        .groupBy("lang", "seen")
        .agg(F.count("*").alias("n"))
    )
    parts = words.mapInArrow(_count_parts, words.schema).groupBy("lang", "seen").agg(F.sum("n").alias("n"))
    totals = dict(words.groupBy("lang").agg(F.sum("n")).orderBy("lang").collect())
    known_words, word_scores = _often_seen(words, totals)
    known_parts, part_scores = _often_seen(parts, totals)
    hashes = W.split_words(pa.array(known_words, pa.string()), W.ASCII_NON_LETTER).hashes
    order = np.argsort(hashes)
    return Model(
        list(totals),
        hashes[order],
        word_scores[order],
        {part: i for i, part in enumerate(known_parts)},
        part_scores,
        int(np.argmax(list(totals.values()))) if totals else 0,
    )


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of counted words with their own counts."""
    for batch in batches:
        counts: Counter[tuple[str, str]] = Counter()
        for lang, word, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for part in _parts(word):
                counts[lang, part] += n
        lang, part = zip(*counts, strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(part, pa.string()), pa.array(counts.values(), pa.int64())], names=batch.schema.names
        )


def _often_seen(counts: DataFrame, totals: dict[str, int]) -> tuple[list[str], np.ndarray]:
    """What was seen often enough in all languages together, and its log frequency in each."""
    by_lang = F.collect_list(F.struct("lang", "n"))  # one entry per language
    often = counts.groupBy("seen").agg(by_lang.alias("by_lang"), F.sum("n").alias("total")).where(F.col("total") >= LEAST_SEEN)
    found = often.select("seen", F.explode("by_lang").alias("one")).select("seen", "one.lang", "one.n").toArrow()
    seen = found["seen"].combine_chunks().dictionary_encode()
    table = np.zeros((len(seen.dictionary), len(totals)))
    place = {name: i for i, name in enumerate(totals)}
    table[seen.indices.to_numpy(), [place[name] for name in found["lang"].to_pylist()]] = found["n"].to_numpy()
    return seen.dictionary.to_pylist(), np.log((table + 0.5) / (np.array(list(totals.values()), dtype=np.float64) + 1))


def _parts(word: str, sizes: tuple[int, ...] = tuple(range(1, LONGEST_PART + 1))) -> list[str]:
    """All runs of so many characters of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for n in sizes for i in range(len(marked) - n + 1)]


def _unseen_word(word: str, model: Model) -> np.ndarray:
    """Mean score of the longest parts that any language has; zeros if none has one."""
    for size in range(LONGEST_PART, 0, -1):
        known = [model.parts[part] for part in _parts(word, (size,)) if part in model.parts]
        if known:
            return model.part_scores[known].mean(axis=0)
    return np.zeros(len(model.languages))


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    """The summed scores of each text's words, a column per language."""
    split = W.split_words(texts, W.ASCII_NON_LETTER)
    total = np.zeros((len(texts), len(model.languages)))
    if not len(split.hashes) or not len(model.words):
        return total
    place = np.minimum(np.searchsorted(model.words, split.hashes), len(model.words) - 1)
    known = model.words[place] == split.hashes
    row = split.row_of_word()
    unseen = np.flatnonzero(~known)
    _, first, which = np.unique(split.hashes[unseen], return_index=True, return_inverse=True)
    data = split.data.tobytes()
    words = [data[split.start[i] : split.end[i]].decode() for i in unseen[first].tolist()]
    backed_off = np.array([_unseen_word(word, model) for word in words]).reshape(-1, len(model.languages))
    for i in range(len(model.languages)):
        total[:, i] = np.bincount(row[known], model.word_scores[place[known], i], len(texts))
        if len(unseen):
            total[:, i] += np.bincount(row[unseen], backed_off[which, i], len(texts))
    return total


def detect_language(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the share of belief in it) to all rows.

    Null texts and texts without a letter get ``und`` and 0.  Texts whose letters say
    nothing get the most frequent language.  Existing columns of those names are
    replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.drop("lang_pred", "score")
    schema = T.StructType(
        [*out.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in W.slices(batch):
                texts = pc.utf8_lower(part.column("text").fill_null("").cast(pa.string()))
                if model.languages:
                    total = _scores(texts, model)
                    best = np.where(total.any(axis=1), total.argmax(axis=1), model.common)
                    belief = np.exp(total - total.max(axis=1, keepdims=True))
                    score = belief[np.arange(len(total)), best] / belief.sum(axis=1)
                    named = np.array(model.languages, dtype=object)[best]
                else:
                    named, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
                # A letter is either ASCII, which is quick to find, or looked for in the whole text.
                for i in np.flatnonzero(~pc.match_substring_regex(texts, "[a-z]").to_numpy(zero_copy_only=False)):
                    if not any(c.isalpha() for c in texts[int(i)].as_py()):
                        named[i], score[i] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(named, pa.string()), pa.array(score)], names=names)

    return out.mapInArrow(run, schema)
