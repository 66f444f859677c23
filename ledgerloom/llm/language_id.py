"""The language of every word, and of the text, also where languages alternate.

A linear-chain conditional random field labels words from hashed features: the
word itself (a learned lexicon), its first and last characters, and its
character trigrams.  How readily one language follows another is learned from
sequences that are spliced from texts in different languages.  The
forward-backward algorithm gives each word a probability for each language; a
text has the language that its words have most of in sum.

Texts are labelled in consecutive sequences of ``SEQUENCE`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import crf
from ledgerloom.llm.samples import drawn, id_remainder, texts_of
from ledgerloom.llm.textscan import IS_PUNCTUATION, LOWER, Words, scan, slices, text_slices, word_hashes
from ledgerloom.session import small_batches
from ledgerloom.sources.tables import read_table

SEQUENCE = 64
#: Feature numbers: hash values of all features together.
FEATURES = 1 << 18
#: Documents that the model is fitted on at most, and the sequences spliced from them.
TRAINING_ROWS, TRAINING_SEQUENCES = 4000, 6000
UNKNOWN = "und"


def word_features(words: Words) -> np.ndarray:
    """Eight feature numbers for each word: itself, two prefixes, two suffixes, and three trigrams spread over it."""
    data = np.concatenate([LOWER[words.data], np.zeros(4, dtype=np.uint8)]).astype(np.uint64)
    starts, size = words.starts, words.ends - words.starts

    def part(at: np.ndarray, length: int, kind: int) -> np.ndarray:
        key = np.full(len(at), kind, dtype=np.uint64)
        for j in range(length):
            key = key * np.uint64(257) + np.where(at + j < words.ends, data[at + j], np.uint64(0))
        return key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)

    places = [(starts, 2, 1), (starts, 4, 2), (np.maximum(words.ends - 2, starts), 2, 3), (np.maximum(words.ends - 4, starts), 4, 4)]
    places += [(starts + size * k // 4, 3, 5) for k in (1, 2, 3)]
    own = word_hashes(words, lower=True) >> np.uint64(46)
    return np.stack([own, *(part(*p) for p in places)], axis=1).astype(np.int32)


@dataclass
class LanguageModel:
    """A trained chain and the names of its labels."""

    chain: crf.Chain
    names: list[str]

    def word_shares(self, column: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of each text and the probability of each language for every word."""
        words = scan(column, IS_PUNCTUATION)
        lengths = sequence_lengths(words.counts)
        shares = np.empty((len(words.starts), len(self.names)), dtype=np.float32)
        if len(lengths):
            items, real = crf.layout(lengths)
            table, features = self.chain.features, word_features(words)
            scores = table[features[:, 0]]
            for k in range(1, features.shape[1]):
                scores += table[features[:, k]]
            found, _ = crf.marginals(scores[items], real, self.chain.follows)
            shares[items[real]] = found[real]
        return words, shares

    def text_shares(self, column: pa.Array) -> np.ndarray:
        """The mean share of each language over the words of each text; zeros without words."""
        words, shares = self.word_shares(column)
        return np.stack([np.bincount(words.text_of, shares[:, k], len(words.counts)) for k in range(len(self.names))], axis=1) / np.maximum(words.counts, 1)[:, None]


def sequence_lengths(counts: np.ndarray) -> np.ndarray:
    """The lengths of the sequences that texts of so many words are cut into."""
    whole, rest = counts // SEQUENCE, counts % SEQUENCE
    lengths = np.full((whole + (rest > 0)).sum(), SEQUENCE)
    last = np.cumsum(whole + (rest > 0))[rest > 0] - 1
    lengths[last] = rest[rest > 0]
    return lengths


def fit(texts: list[str], langs: list[str], seed: int = 0) -> LanguageModel | None:
    """Train on texts in one language each; None without any text."""
    parts = [scan(column, IS_PUNCTUATION) for column in text_slices(texts)]
    features = np.concatenate([np.zeros((0, 8), dtype=np.int32), *map(word_features, parts)])
    counts = np.concatenate([np.zeros(0, dtype=np.int64), *(p.counts for p in parts)])
    first = np.concatenate([[0], np.cumsum(counts)])
    full = np.flatnonzero(counts)
    if not len(full):
        return None
    names, label = np.unique(langs, return_inverse=True)
    random, runs, lengths = np.random.default_rng(seed), [], []
    for _ in range(TRAINING_SEQUENCES):
        length = 0
        for i in random.choice(full, random.integers(1, 4)):  # one to three runs of words from different texts
            start = random.integers(first[i], first[i + 1])
            runs.append(np.arange(start, min(start + random.integers(4, SEQUENCE // 2), first[i + 1])))
            length += len(runs[-1])
        lengths.append(length)
    items = np.concatenate(runs)
    spoken = np.repeat(label, counts)
    chain = crf.fit(features[items], np.array(lengths), spoken[items], FEATURES, len(names))
    return LanguageModel(chain, names.tolist())


def train_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit a model on at most ``TRAINING_ROWS`` documents with a known language; the driver holds only those."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(lang_col).alias("lang"))
    rows = texts_of(docs, drawn(known, id_col, TRAINING_ROWS), id_col, text_col)
    sample = rows.select("text", "lang", F.xxhash64("text").alias("order")).toPandas().sort_values(["order", "lang"])
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def predict_language(df: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred`` and ``score``, the language's mean share over the words.

    ``und`` with score 0 where the text is null or has no letter, and everywhere
    without a model.  Whole texts are read.  Repeated rows are each judged; an
    empty table gives no rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches, "text"):
            names, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            if model:
                shares, spoken = model.text_shares(part.column(1)), part.column(2).to_pylist()
                scores = np.where(spoken, shares.max(1), 0.0)
                names = [model.names[k] if has else UNKNOWN for k, has in zip(shares.argmax(1), spoken, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(np.minimum(scores, 1.0))], ["id", "lang_pred", "score"])

    text = F.col(text_col).cast("string")
    rows = df.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("spoken"))
    predicted = small_batches(rows).mapInArrow(run, rows.select("id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
    return predicted.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all stored documents, learned from three quarters of them; ``held_out`` marks the others."""
    docs, held_out = read_table(spark, folder, "documents"), id_remainder("doc_id", 4) == 2
    return predict_language(docs, train_on(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
