"""Tell the language of a text with one character language model per language.

The models are interpolated Kneser-Ney models over four characters.  They are
trained from labelled documents: Spark counts the four-character sequences of
each language, from which all lower orders follow.  The smoothed probabilities
of every order lie in arrays sorted by a 64-bit key, one column per language, so
that a whole batch of text is scored by binary search.

A text belongs to the language whose model has the lowest cross-entropy per
character.  It is rejected if its cross-entropy is near that of characters in random
order.  The limit lies between that of real and of shuffled texts, both measured on
labelled documents kept aside for calibration.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.pieces import in_blocks
from farelane.llm.work_tables import expect_texts, free_name, saved
from farelane.sources.tables import read_table

UNKNOWN = "und"
ORDER = 4
#: Expected number of labelled documents per language that a model learns from.
TRAINING_DOCS = 3_000
#: One labelled document in so many calibrates instead of training.
CALIBRATION_SHARE = 5
#: Labelled documents that a language needs for that; with fewer, all of them train.
CALIBRATED_DOCS = 50
#: Where the limit lies between the highest percent of real texts (0) and the lowest of
#: shuffled ones (1): nearer to the latter, as real texts of other kinds must pass.
LIMIT_AT = 0.75

_DISCOUNT = 0.75
_GAP = 1  # stands for everything between two words
_BATCH_CHARS = 1 << 18
_CHARACTERS = 1 << 16


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter as a 16-bit number, or _GAP."""
    table = np.full(0x110000, _GAP, np.uint16)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha() or unicodedata.category(c) == "Mn":
            low = ord(c.lower()[0])
            table[code] = low if 1 < low < _CHARACTERS else 2 + low % (_CHARACTERS - 2)
    return table


@lru_cache(maxsize=1)
def _alphabet() -> np.ndarray:
    """For each code point whether it is a letter; a combining mark alone is none."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all four-character sequences of the texts, and how many each text has.

    Letters count in lower case; what lies between two words counts as one
    character, as do the start and end of a text.  A text without letters has none."""
    keys, counts = [], []
    for text in texts:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        lettered, own = _alphabet()[codes].any(), _letters()[codes]
        own = np.concatenate([np.full(ORDER - 1, _GAP, np.uint16), own, np.full(1, _GAP, np.uint16)]).astype(np.uint64)
        gap = own == _GAP
        again = np.concatenate([np.zeros(ORDER - 1, bool), gap[ORDER - 1 :] & gap[ORDER - 2 : -1]])
        own = own[~again]
        n = len(own) - ORDER + 1 if lettered else 0
        counts.append(n)
        if n:
            keys.append(sum(own[k : k + n] << np.uint64(16 * (ORDER - 1 - k)) for k in range(ORDER)))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64), np.array(counts, np.int64)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Sorted keys and log-probabilities for each order, shortest first."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    limits: np.ndarray | None = None

    def log_probability(self, wanted: np.ndarray, order: int) -> np.ndarray:
        """Of the last character of each sequence given those before it, for every language."""
        if order == 0:
            return np.full((len(wanted), len(self.languages)), -np.log(_CHARACTERS), np.float32)
        at, known = _find(self.keys[order - 1], wanted)
        found = self.logs[order - 1][at]
        if not known.all():
            missing = wanted[~known]
            rest = self.log_probability(missing & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            at, seen = _find(self.contexts[order - 1], missing >> np.uint64(16))
            found[~known] = rest + np.where(seen[:, None], self.backoffs[order - 1][at], 0)
        return found

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each model, and its number of sequences."""
        keys, counts = sequences(texts)
        sums = np.zeros((len(keys) + 1, len(self.languages)))
        if len(keys):
            np.cumsum(self.log_probability(keys, ORDER), axis=0, dtype=np.float64, out=sums[1:])
        ends = np.concatenate([[0], np.cumsum(counts)])
        return -(sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(counts, 1)[:, None], counts

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """``lang``, ``score`` and ``accepted`` of each text.

        The score is the probability of the language given a hundred characters
        like the text's, or fewer where it is shorter."""
        entropy, counts = self.entropies(texts)
        best = entropy.argmin(axis=1)
        odds = np.exp((entropy.min(axis=1, keepdims=True) - entropy) * np.minimum(counts, 100)[:, None])
        lettered = counts > 0
        return pd.DataFrame(
            {
                "lang": np.where(lettered, np.array(self.languages, object)[best], UNKNOWN),
                "score": np.where(lettered, 1 / odds.sum(axis=1), 0.0),
                "accepted": lettered & (entropy.min(axis=1) <= self.limits[best]),
            }
        )


def fit_models(counts: pd.DataFrame) -> LanguageModels:
    """Models from the ``lang``, ``key`` and ``n`` of four-character sequences."""
    languages = sorted(counts.lang.unique())
    column = counts.lang.map({name: k for k, name in enumerate(languages)}).to_numpy()
    of_order = {ORDER: (counts.key.to_numpy().astype(np.uint64), column, counts.n.to_numpy().astype(np.float64))}
    for order in range(ORDER - 1, 0, -1):
        # A shorter sequence counts once for each different character before it.
        keys, column, _ = of_order[order + 1]
        pairs = pd.DataFrame({"k": keys & np.uint64((1 << 16 * order) - 1), "c": column}).value_counts().reset_index()
        of_order[order] = (pairs.k.to_numpy(), pairs.c.to_numpy(), pairs["count"].to_numpy().astype(np.float64))
    models = LanguageModels(languages, [], [], [], [])
    for order in range(1, ORDER + 1):
        own, column, n = of_order[order]
        keys, at = np.unique(own, return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        seen[at, column] = n
        contexts, of_key = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of_key, seen)
        np.add.at(kinds, of_key, seen > 0)
        backoff = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        lower = np.exp(models.log_probability(keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1))
        smoothed = np.maximum(seen - _DISCOUNT, 0) / np.maximum(total, 1)[of_key] + backoff[of_key] * lower
        models.keys.append(keys)
        models.logs.append(np.log(smoothed).astype(np.float32))
        models.contexts.append(contexts)
        models.backoffs.append(np.log(backoff).astype(np.float32))
    return models


def train_models(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModels:
    """Learn from about TRAINING_DOCS whole documents per language, which a hash of ``key`` picks.

    Rows without a text or language are left out."""
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(lang).alias("lang"), F.xxhash64(F.col(key)).alias("_luck"), F.col(text).alias("text"))
    sizes = rows.groupBy("lang").count().collect()  # one row per language
    if not sizes:
        raise ValueError("no labelled documents to learn languages from")
    chosen = F.lit(False)
    for name, n in sizes:
        chosen |= (F.col("lang") == name) & (F.pmod("_luck", F.lit(1 << 30)) < int((1 << 30) * min(1.0, TRAINING_DOCS / n)))
    enough = F.col("lang").isin([name for name, n in sizes if n >= CALIBRATED_DOCS])
    held = enough & (F.pmod(F.shiftright("_luck", 32), F.lit(CALIBRATION_SHARE)) == 0)
    sample = saved(rows.filter(chosen).select("lang", "text", held.alias("held")), "language-sample")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for name, own in frame.groupby("lang"):
                keys, n = np.unique(sequences(own.text.tolist())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "key", "n"])

    schema = "lang string, key long, n long"
    counts = sample.filter("NOT held").select("lang", "text").mapInArrow(counted, schema).groupBy("lang", "key").agg(F.sum("n").alias("n"))
    models = fit_models(counts.toPandas())

    known = {name: k for k, name in enumerate(models.languages)}
    shipped = labelled.sparkSession.sparkContext.broadcast(models)

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[frame.lang.isin(list(known))]
            order = np.random.default_rng(0)
            entropy, n = shipped.value.entropies([*frame.text, *("".join(order.permutation(list(t))) for t in frame.text)])
            lang = np.tile(frame.lang.to_numpy(), 2)
            own = entropy[np.arange(len(lang)), [known[name] for name in lang]] if len(lang) else np.empty(0)
            rows = pd.DataFrame({"lang": lang, "shuffled": np.arange(len(lang)) >= len(frame), "entropy": own})
            yield rows[n > 0]

    texts = sample.filter("held").select("lang", "text").mapInPandas(measured, "lang string, shuffled boolean, entropy double")
    real = F.percentile(F.when(~F.col("shuffled"), F.col("entropy")), F.lit(0.99))
    odd = F.percentile(F.when(F.col("shuffled"), F.col("entropy")), F.lit(0.01))
    limits = {name: max(high, high + LIMIT_AT * (low - high)) for name, high, low in texts.groupBy("lang").agg(real, odd).collect()}
    # A language without calibration documents accepts whatever is closest to it.
    models.limits = np.array([limits.get(name, np.inf) for name in models.languages])
    return models


def predict_languages(docs: DataFrame, models: LanguageModels, text: str = "text", into: str = "_language") -> DataFrame:
    """``docs`` with the column ``into`` of ``lang``, ``score`` and ``accepted``, from whole texts.

    Null, empty and letterless texts are ``und`` with score 0 and not accepted."""
    expect_texts(docs)
    shipped = docs.sparkSession.sparkContext.broadcast(models)

    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [shipped.value.predict(texts[lo:hi]) for lo, hi in in_blocks([len(t) for t in texts], _BATCH_CHARS)]
            yield pd.concat(parts) if parts else shipped.value.predict([])

    predict = F.pandas_udf(predicted, "lang string, score double, accepted boolean")
    return docs.withColumn(into, predict(F.col(text)))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in a language that its own labelled rows teach, with all their columns.

    Texts without letters or sense go.  An empty table stays empty; one without any
    labelled text is an error, as nothing can be learned from it."""
    if docs.isEmpty():
        return docs
    name = free_name(docs, "language")
    return predict_languages(docs, train_models(docs), into=name).filter(F.col(name)["accepted"]).drop(name)


def held_out(doc_id: Column) -> Column:
    """Whether a document takes no part in training: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, from models that never saw the held-out ones.

    Without documents there are no rows."""
    docs = read_table(spark, source_dir, "documents")
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean")
    models = train_models(docs.filter(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_language.lang").alias("lang_pred"),
        F.col("_language.score").alias("score"), F.col("_language.accepted").alias("accepted"),
    )
