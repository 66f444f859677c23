"""Toxic texts: a small convolutional classifier over hashed words.

Words are hashed to embeddings; filters over one, two and three words in a row
slide over the whole text, the strongest response of each is kept, and a
linear layer turns these into a score.  The model is trained with numpy on a
bounded sample of labelled rows and is small enough to send to every task.
Spark hashes the words of the sample, so the driver never holds its texts.

How strongly the filters respond differs between languages, so the decision
threshold is set for each on texts kept out of the fitting.  The language is
judged from the words; nothing but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.samples import drawn, id_remainder, texts_of
from ledgerloom.llm.textscan import IS_PUNCTUATION, scan, slices, text_slices, word_hashes
from ledgerloom.session import small_batches
from ledgerloom.sources.tables import read_table

#: Hash values of words; large, so that few words share one.
BUCKETS = 1 << 20
SIZE, FILTERS, WIDTHS = 12, 8, (1, 2, 3)
PAD = max(WIDTHS)
#: Labelled rows that the model is fitted on at most; every fifth of them sets the thresholds.
TRAINING_ROWS = 8_000
#: Words in fewer sample texts than this, or than one in a thousand, share one embedding: chance words can't be learned by heart.
LEAST_TEXTS = 4
EPOCHS, BATCH, RATE = 6, 64, 0.01
#: Updates that the model gets at least; few texts are gone through more often.
LEAST_UPDATES = 250
#: Toxic texts that a language needs among those kept out to get a threshold of its own.
LEAST_TOXIC = 20


@dataclass
class Texts:
    """The words of several texts as numbers; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    words: np.ndarray
    first: np.ndarray

    def take(self, rows: np.ndarray) -> Texts:
        parts = [self.words[self.first[i] : self.first[i + 1]] for i in rows]
        return Texts(np.concatenate(parts) if parts else self.words[:0], np.cumsum([0, *map(len, parts)]))

    def parts(self) -> Iterator[Texts]:
        """All texts in their order, ``BATCH`` at a time, which keeps arrays with several values for each word small."""
        for at in range(0, len(self.first) - 1, BATCH):
            first = self.first[at : at + BATCH + 1]
            yield Texts(self.words[first[0] : first[-1]], first - first[0])


def hashed(column: pa.Array) -> Texts:
    """The words of each text, in lower case and without punctuation, as hash values from 1.

    Each text ends with ``PAD`` zeros, so windows never reach into the next one.
    """
    words = scan(column, IS_PUNCTUATION)
    buckets = (word_hashes(words, lower=True) % np.uint64(BUCKETS - 1)).astype(np.int32) + 1
    return Texts(np.insert(buckets, np.repeat(words.first[1:], PAD), 0), words.first + PAD * np.arange(len(words.first)))


def strongest(responses: np.ndarray, texts: Texts) -> np.ndarray:
    """The largest response of each filter in each text, over all windows inside it."""
    bounds = np.stack([texts.first[:-1], texts.first[1:] - PAD + 1], axis=1).ravel()
    return np.maximum.reduceat(responses, bounds, axis=0)[::2]


class Network:
    """Embeddings, filters for each width and a linear layer, with Adam updates."""

    def __init__(self, vocabulary: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.p = {"embed": random.normal(0, 0.1, (vocabulary, SIZE)), "out": random.normal(0, 0.3, len(WIDTHS) * FILTERS), "bias": np.array([-1.0])}
        for w in WIDTHS:
            self.p[f"filter{w}"] = random.normal(0, 1 / np.sqrt(w * SIZE), (w, SIZE, FILTERS))
            self.p[f"shift{w}"] = np.zeros(FILTERS)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def tables(self) -> dict[int, np.ndarray]:
        """What each word adds to the response of each filter, by width and place in the window."""
        return {w: self.p["embed"] @ self.p[f"filter{w}"] for w in WIDTHS}

    def pooled(self, texts: Texts, tables: dict[int, np.ndarray]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The strongest response of every filter in every text, and all responses."""
        found, all_responses = [], {}
        for w in WIDTHS:
            responses = tables[w][0][texts.words]
            for j in range(1, w):
                responses[:-j] += tables[w][j][texts.words[j:]]
            top = strongest(responses, texts)
            all_responses[w] = responses
            found.append(np.maximum(top + self.p[f"shift{w}"], 0))
        return np.concatenate(found, axis=1), all_responses

    def logits(self, texts: Texts, tables: dict[int, np.ndarray]) -> np.ndarray:
        return np.concatenate([self.pooled(part, tables)[0] for part in texts.parts()]) @ self.p["out"] + self.p["bias"][0]

    def learn(self, texts: Texts, labels: np.ndarray) -> None:
        """One step on a batch; only the window that gave a filter its strongest response gets a gradient."""
        pooled, responses = self.pooled(texts, self.tables())
        error = (1 / (1 + np.exp(-(pooled @ self.p["out"] + self.p["bias"][0]))) - labels) / len(labels)
        change = {k: np.zeros_like(v) for k, v in self.p.items()}
        change["out"], change["bias"][0] = error @ pooled, error.sum()
        back = error[:, None] * self.p["out"] * (pooled > 0)
        for n, w in enumerate(WIDTHS):
            own = back[:, n * FILTERS : (n + 1) * FILTERS]
            change[f"shift{w}"] = own.sum(0)
            for i in np.flatnonzero(np.abs(own).sum(1)):
                at = texts.first[i] + responses[w][texts.first[i] : texts.first[i + 1] - PAD + 1].argmax(0)
                for j in range(w):
                    rows = texts.words[at + j]
                    change[f"filter{w}"][j] += self.p["embed"][rows].T * own[i]
                    np.add.at(change["embed"], rows, (self.p[f"filter{w}"][j] * own[i]).T)
        self.steps += 1
        for k, g in change.items():
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            self.p[k] -= RATE * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.999**self.steps)) + 1e-8)


@dataclass
class ToxicityModel:
    """A trained network as lookup tables (``numbers`` gives each hash value its word number), with a threshold for each language and words that tell languages apart."""

    numbers: np.ndarray
    network: Network
    tables: dict[int, np.ndarray]
    languages: np.ndarray
    thresholds: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """From 0 to 1 for each text; 0.5 is the threshold of its language."""
        texts = hashed(column)
        texts = Texts(self.numbers[texts.words], texts.first)
        logits = self.network.logits(texts, self.tables)
        return 1 / (1 + np.exp(-(logits - self.thresholds[spoken(texts, self.languages)]).astype(np.float64)))


def spoken(texts: Texts, languages: np.ndarray) -> np.ndarray:
    """The number of the language whose words a text has most."""
    return np.concatenate([np.add.reduceat(languages[part.words], part.first[:-1], axis=0).argmax(1) for part in texts.parts()])


def language_words(texts: Texts, langs: np.ndarray, vocabulary: int) -> np.ndarray:
    """Log-probability of each word in each language."""
    counts = np.full((vocabulary, langs.max(initial=0) + 1), 0.5)
    for at, part in enumerate(texts.parts()):
        np.add.at(counts, (part.words, np.repeat(langs[at * BATCH : (at + 1) * BATCH], np.diff(part.first))), 1)
    return np.log(counts / counts.sum(0)).astype(np.float32)


def best_threshold(logits: np.ndarray, labels: np.ndarray, usual: float) -> float:
    """The threshold with the fewest wrong decisions; the middle of the best range, and ``usual`` without both labels."""
    if len(np.unique(labels)) < 2:
        return usual
    order = np.argsort(logits)
    right = np.cumsum(labels[order] == 0) - np.cumsum(labels[order] == 1)  # with the threshold after this text
    best = np.flatnonzero(right == right.max())
    middle = best[len(best) // 2]
    above = logits[order[middle + 1]] if middle + 1 < len(order) else logits[order[middle]] + 1
    return float((logits[order[middle]] + above) / 2)


def fit(texts: list[str], labels: list[int], langs: list[str | None]) -> ToxicityModel | None:
    """Train on labelled texts; None when there are none."""
    if not texts:
        return None
    parts = [hashed(column) for column in text_slices(texts)]
    data = Texts(np.concatenate([p.words for p in parts]), np.cumsum(np.concatenate([[0], *(np.diff(p.first) for p in parts)])))
    return fit_hashed(data, labels, langs)


def fit_hashed(data: Texts, labels: list[int], langs: list[str | None]) -> ToxicityModel:
    """Train on the hashed words of labelled texts."""
    y = np.asarray(labels, dtype=np.float32)
    lang = np.unique([x or "" for x in langs], return_inverse=True)[1]
    in_texts = np.zeros(BUCKETS, dtype=np.int32)
    for i in range(len(y)):
        in_texts[np.unique(data.words[data.first[i] : data.first[i + 1]])] += 1
    usual_words = np.flatnonzero(in_texts[1:] >= max(LEAST_TEXTS, len(y) // 1000)) + 1
    numbers = np.zeros(BUCKETS, dtype=np.int32)  # 0: the end of a text, 1: any rare word
    numbers[1:] = 1
    numbers[usual_words] = np.arange(len(usual_words)) + 2
    data = Texts(numbers[data.words], data.first)
    network = Network(len(usual_words) + 2)
    random = np.random.default_rng(1)
    rows = random.permutation(len(y))
    kept_out, fitted = rows[: len(rows) // 5], rows[len(rows) // 5 :]
    for _ in range(max(EPOCHS, -(-LEAST_UPDATES // -(-len(fitted) // BATCH)))):
        random.shuffle(fitted)
        for at in range(0, len(fitted), BATCH):
            part = fitted[at : at + BATCH]
            network.learn(data.take(part), y[part])
    network.moments = {}
    tables = network.tables()
    languages = language_words(data, lang, len(usual_words) + 2)
    checked = data.take(kept_out)
    logits = network.logits(checked, tables) if len(kept_out) else np.zeros(0)
    usual = best_threshold(logits, y[kept_out], 0.0)
    guess = spoken(checked, languages) if len(kept_out) else np.zeros(0, dtype=int)
    thresholds = []
    for i in range(languages.shape[1]):
        own, own_labels = logits[guess == i], y[kept_out][guess == i]
        thresholds.append(best_threshold(own, own_labels, usual) if own_labels.sum() >= LEAST_TOXIC else usual)
    return ToxicityModel(numbers, network, tables, languages, np.array(thresholds))


def hashed_sample(rows: DataFrame) -> tuple[Texts, list[int], list[str | None]]:
    """The words of a bounded sample with ``text``, ``label`` and ``lang``, hashed where the rows are; in the same order on every run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = hashed(part.column(0))
            words = pa.ListArray.from_arrays(pa.array(texts.first, pa.int32()), pa.array(texts.words, pa.int32()))
            yield pa.RecordBatch.from_arrays([words, *part.columns[1:]], ["words", "label", "lang", "order"])

    rows = rows.select("text", "label", "lang", F.xxhash64("text").alias("order"))
    numbers = small_batches(rows).mapInArrow(run, rows.select(F.array(F.lit(0)).alias("words"), "label", "lang", "order").schema)
    sample = numbers.toArrow().sort_by([("order", "ascending"), ("label", "ascending")])
    first = np.cumsum([0, *pc.list_value_length(sample["words"]).to_pylist()])
    return Texts(pc.list_flatten(sample["words"]).to_numpy(), first), sample["label"].to_pylist(), sample["lang"].to_pylist()


def train_on(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic"
) -> ToxicityModel | None:
    """Fit a model on at most ``TRAINING_ROWS`` labelled documents; the driver holds only the hashed words of those."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    rows = texts_of(docs, drawn(known, id_col, TRAINING_ROWS), id_col, text_col, F.col(lang_col).alias("lang"))
    sample, labelled, langs = hashed_sample(rows)
    return fit_hashed(sample, labelled, langs) if labelled else None


def score_toxicity(df: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on).

    Whole texts are scored.  Null and empty texts, and those without a letter or
    digit, get the score of a text without words.  Without a model (no labels)
    every score is 0.  Repeated rows are each scored; an empty table gives no rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            scores = shared.value.scores(part.column(1)) if shared.value else np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["id", "score", "predicted"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = small_batches(rows).mapInArrow(run, rows.select("id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema)
    return scored.withColumnRenamed("id", id_col)


def drop_toxic(df: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text scores below 0.5, all columns kept; nothing shuffles.

    Null and empty texts stay, and so does everything without a model.
    """
    if model is None:
        return df
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        scores = [shared.value.scores(part.column(0)) for part in slices(iter([batch]), "text")]
        return pa.array(np.concatenate([np.zeros(0), *scores]) < 0.5)

    text = F.col(text_col)
    return small_batches(df).where((F.coalesce(F.length(text), F.lit(0)) == 0) | clean(text))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all stored documents, learned from four fifths of the labels.

    ``held_out`` marks documents whose label the model never saw.
    """
    docs, held_out = read_table(spark, folder, "documents"), id_remainder("doc_id", 5) == 0
    model = train_on(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
