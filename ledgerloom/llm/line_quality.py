"""Text quality: plain counts for hard limits, and which lines are boilerplate.

A linear-chain conditional random field sees the lines of a text in order,
each described by its length, symbols, letter case, digits, repetition and
ending.  Viterbi decoding marks every line as content or boilerplate; a text
stays when enough of its words are in content lines.  The field is fitted on a
bounded sample of texts with a known quality, which is taken as the label of
all their lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import crf
from ledgerloom.llm.samples import drawn, texts_of
from ledgerloom.llm.textscan import Words, mix, scan, slices, span_hashes, text_slices, window_starts, word_hashes
from ledgerloom.session import small_batches
from ledgerloom.sources.tables import read_table

TRAINING_ROWS = 4000
#: Limits: fewest words, largest share of words in repeated three-word windows, smallest share of words in content lines.
LEAST_WORDS, MOST_REPEATED, LEAST_CONTENT = 50, 0.5, 0.5
BINS = 16
IS_BREAK = np.arange(256) == ord("\n")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def among(characters: str) -> np.ndarray:
    """A table that marks the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


IS_SYMBOL, IS_UPPER, IS_DIGIT, ENDS_SENTENCE = among("#*$%&|<>"), among("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), among("0123456789"), among('.!?:"')
IS_LETTER = IS_UPPER | among("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0xC0)
BEGINS_CHARACTER = np.arange(256) & 0xC0 != 0x80


def totals(amounts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``amounts`` (or how many marks are set) in each span."""
    running = np.concatenate([[0], np.cumsum(amounts, dtype=np.int64)])
    return running[ends] - running[starts]


def within_text(keys: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal keys of the same text."""
    return mix(keys ^ mix(text_of.astype(np.uint64)))


def repeated_words(words: Words) -> np.ndarray:
    """Which words lie in a window of three that its text has at least twice."""
    starts, _ = window_starts(words.first, 3)
    keys = within_text(span_hashes(word_hashes(words), starts, starts + 3), words.text_of[starts])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words.starts), dtype=bool)
    for place in range(3):
        covered[starts[again] + place] = True
    return covered


class TextLines:
    """Counts for several texts and features for their lines (lines without any character are left out)."""

    def __init__(self, column: pa.Array):
        self.words, self.lines = scan(column), scan(column, IS_BREAK)
        words, lines, data = self.words, self.lines, self.words.data
        self.first_word = np.searchsorted(words.starts, lines.starts)
        self.end_word = np.searchsorted(words.starts, lines.ends)
        self.repeated = self.end_word > self.first_word
        self.repeated[np.unique(within_text(word_hashes(lines), lines.text_of), return_index=True)[1]] = False
        self.in_repeat = repeated_words(words)
        texts, spans = (words.first[:-1], words.first[1:]), (lines.first[:-1], lines.first[1:])
        characters = totals(BEGINS_CHARACTER[data], words.starts, words.ends)
        self.counts = [
            words.counts, totals(characters, *texts), totals(IS_SYMBOL[data], words.offsets[:-1], words.offsets[1:]),
            totals(self.repeated, *spans), totals(self.in_repeat, *texts),
        ]

    def features(self) -> np.ndarray:
        """Eight feature numbers for each line."""
        data, starts, ends = self.words.data, self.lines.starts, self.lines.ends
        size, words = ends - starts, self.end_word - self.first_word
        letters = totals(IS_LETTER[data], starts, ends)

        def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
            """0 for none, then finer steps for small shares."""
            return np.where(part > 0, np.sqrt(part / np.maximum(whole, 1)) * (BINS - 2) + 1, 0)

        kinds = [
            np.log2(words + 1), share(totals(IS_SYMBOL[data], starts, ends), size), share(totals(IS_UPPER[data], starts, ends), letters),
            share(totals(IS_DIGIT[data], starts, ends), size), share(totals(self.in_repeat, self.first_word, self.end_word), words),
            self.repeated, ENDS_SENTENCE[data[ends - 1]], size / np.maximum(words, 1),
        ]
        return np.stack([np.minimum(k, BINS - 1).astype(np.int32) + BINS * i for i, k in enumerate(kinds)], axis=1)

    def content_share(self, chain: crf.Chain) -> np.ndarray:
        """The share of each text's words that are in lines labelled as content; 0 without words."""
        content = np.zeros(len(self.lines.starts), dtype=bool)
        features, counts = self.features(), self.lines.counts
        for group in crf.similar_lengths(counts):
            items, real = crf.layout(counts[group])
            own = np.concatenate([np.arange(self.lines.first[i], self.lines.first[i + 1]) for i in group])[items]
            path = crf.best_path(chain.features[features[own]].sum(2), real, chain.follows)
            content[own[real]] = path[real] == 1
        words = totals(content * (self.end_word - self.first_word), self.lines.first[:-1], self.lines.first[1:])
        return words / np.maximum(self.words.counts, 1)


def fit(texts: list[str], quality: list[int]) -> crf.Chain | None:
    """Train on texts labelled 1 (good) or 0; None without any line."""
    features, counts = [], [np.zeros(0, dtype=np.int64)]
    for column in text_slices(texts):
        page = TextLines(column)
        features.append(page.features())
        counts.append(page.lines.counts)
    lines = np.concatenate(counts)
    if not lines.any():
        return None
    return crf.fit(np.concatenate(features), lines[lines > 0], np.repeat(quality, lines), 8 * BINS, 2)


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> crf.Chain | None:
    """Fit on at most ``TRAINING_ROWS`` labelled documents; the driver holds only those."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    rows = texts_of(docs, drawn(known, id_col, TRAINING_ROWS), id_col, text_col)
    sample = rows.select("text", "label", F.xxhash64("text").alias("order")).toPandas().sort_values(["order", "label"])
    return fit(sample["text"].tolist(), sample["label"].tolist())


def judge_quality(df: DataFrame, chain: crf.Chain | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts and whether it stays.

    Columns: ``id_col``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    repeat an earlier line), ``n_repeat_words`` (words in three-word windows
    that the text has twice or more), ``base_failed`` (too short or too
    repetitive), ``content_share`` and ``kept``.

    Null and empty texts have no words and fail.  Without a model every line is
    content.  Repeated rows are each judged; an empty table gives no rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            page = TextLines(part.column(1))
            words, repeated = page.counts[0], page.counts[-1]
            failed = (words < LEAST_WORDS) | (repeated > MOST_REPEATED * words)
            share = page.content_share(shared.value) if shared.value else (words > 0).astype(float)
            found = [*page.counts, failed, share, ~failed & (share >= LEAST_CONTENT)]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found)], ["id", *COUNTS, "base_failed", "content_share", "kept"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("id", *[F.lit(0).cast("long").alias(c) for c in COUNTS], F.lit(True).alias("base_failed"), F.lit(0.0).alias("content_share"), F.lit(True).alias("kept")).schema
    return small_batches(rows).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all stored documents, with the line model fitted on the stored quality labels."""
    docs = read_table(spark, folder, "documents")
    return judge_quality(docs, train_on(docs, read_table(spark, folder, "labels")))
