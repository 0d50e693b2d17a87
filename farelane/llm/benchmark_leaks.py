"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: each number, name and unit is replaced by a placeholder
of its kind.  A capital letter does not always make a name, so a text has up to
three readings: names by their place in a sentence, every capitalised word as a
name, and no names.  The windows of five template words of all questions form a
hash table that every task holds; the windows of a document join it by their hash
in any reading and must then fit word by word.  A question is leaked if a document
has at least three quarters of its windows and if its slots are filled
consistently: wherever the question has one value, the document has one value, be
it the same or another.  A document may hold a question many times with different
values, so each occurrence is also judged by itself.

A question with few words besides its slots says little without their values:
"Who wrote Hamlet?" fits any talk about authors.  It must occur with its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.pieces import in_blocks
from farelane.llm.work_tables import expect_texts
from farelane.sources.tables import read_table

WINDOW = 5
#: Percent of a question's windows that a document must have, and of its slots that must be consistent.
MATCH_PERCENT = 75
#: Words besides names, numbers and units that a question needs to be known by its template alone.
FIXED_WORDS = 5
#: Questions that are looked for at once; more take another pass over the documents.
BLOCK_ITEMS = 200_000

#: Units that may stand behind a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles g kg mg lb lbs oz ounce ounces ton tons tonne tonnes "
    "ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week "
    "weeks month months year years usd eur gbp dollar dollars euro euros cent cents percent % ° kmh mph hz khz mhz ghz w kw "
    "kwh v volt volts a amp amps j kj cal kcal pa bar k c f °c °f"
).split()

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”‘’«»…–—¿¡"
_NUMBER = r"^[+\-$€£(\"']*\d[\d.,:/]*[%)\"'.,;:!?]*$"
_NAME = r"^[\"'(“‘«]*\p{Lu}\p{Ll}"
#: A unit written right behind its number, which is then read as a word of its own.
_ATTACHED = rf"(\d)((?i:{'|'.join(sorted((u for u in UNITS if u != '%'), key=len, reverse=True))})(?:[^\pL\pN]|$))"
_SENTENCE_END = r"[.!?:…][\"')”’»]*$"
_BATCH_BYTES = 3 << 20

# Template words: 0 is a word that no question has.
_OTHER, _NUMBER_SLOT, _NAME_SLOT, _UNIT_SLOT = range(4)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Read(NamedTuple):
    """Template words of texts in three readings, the same without placeholders, where
    each text's words end, and the words themselves."""

    placed: np.ndarray
    capital: np.ndarray
    plain: np.ndarray
    exact: np.ndarray
    ends: np.ndarray
    words: pa.Array


class Templates:
    """Template words of texts, as numbers, over the vocabulary of some questions."""

    def __init__(self, questions: pa.Array):
        self.vocabulary = pc.unique(self._core(self._split(questions).flatten()))
        self.names = np.zeros(len(self.vocabulary) + 4, bool)
        # A word is a name at the start of a sentence if it mostly is one within sentences.
        read = self.of(questions)
        named = np.bincount(read.plain[read.placed == _NAME_SLOT].astype(np.int64), minlength=len(self.names))
        common = np.bincount(read.plain[read.capital != _NAME_SLOT].astype(np.int64), minlength=len(self.names))
        self.names = named > common

    @staticmethod
    def _split(texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring_regex(texts, _ATTACHED, r"\1 \2")
        return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))

    @staticmethod
    def _core(words: pa.Array) -> pa.Array:
        return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))

    def of(self, texts: pa.Array) -> Read:
        lists = self._split(texts)
        ends = lists.offsets.to_numpy()
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary
        core = self._core(words)
        known = pc.fill_null(pc.index_in(core, value_set=self.vocabulary), -1).to_numpy() + 4
        known[known == 3] = _OTHER

        def matches(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)

        number = matches(_NUMBER)
        unit = pc.is_in(core, value_set=pa.array(UNITS)).to_numpy(zero_copy_only=False)
        name, closes = matches(_NAME), matches(_SENTENCE_END)
        at = coded.indices.to_numpy()
        plain = np.where(number, _NUMBER_SLOT, known)[at].astype(np.uint64)
        placed, capital = plain.copy(), plain.copy()
        if len(at):
            # A capital letter marks a name only within a sentence, a unit only follows a number.
            after = np.concatenate([[0], at[:-1]])
            inside = ~closes[after]
            first = ends[:-1][np.diff(ends) > 0] - ends[0]
            inside[first] = False
            placed[name[at] & (inside | self.names[known][at])] = _NAME_SLOT
            capital[name[at]] = _NAME_SLOT
            follows = number[after]
            follows[first] = False
            for template in (placed, capital, plain):
                template[unit[at] & follows] = _UNIT_SLOT
        return Read(placed, capital, plain, known[at], ends[1:] - ends[0], coded)


def _windows(template: np.ndarray, ends: np.ndarray, size: int, other: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the windows of ``size`` known words within a text, or
    only of those that differ from the reading ``other``."""
    n = len(template) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    unknown = np.concatenate([[0], np.cumsum(template == _OTHER)])
    whole = unknown[size:] == unknown[:-size]
    if other is not None:
        differs = np.concatenate([[0], np.cumsum(template != other)])
        whole &= differs[size:] != differs[:-size]
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    at = np.flatnonzero(whole & (text[:n] == text[size - 1 :]))
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _FACTOR + template[at + k] + np.uint64(1)
    return hashes, at


def _all_windows(read: Read, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the windows in every reading."""
    found = [_windows(read.placed, read.ends, size), *(_windows(t, read.ends, size, read.placed) for t in (read.capital, read.plain))]
    return np.concatenate([h for h, _ in found]), np.concatenate([at for _, at in found])


class LeakFinder:
    """The window table of a set of questions."""

    def __init__(self, questions: list[str]):
        texts = pa.array(questions, pa.string())
        self.templates = Templates(texts)
        read = self.templates.of(texts)
        ends = read.ends
        self._plain, self._words = read.plain, read.words.dictionary_decode().to_pylist()
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        lengths = ends - starts
        # Without a plain word only the names themselves tell a question.
        worded = np.concatenate([[0], np.cumsum(read.capital > _UNIT_SLOT)])
        worded = worded[ends] > worded[starts]
        self._template = np.where(np.repeat(worded, lengths), read.placed, read.plain)
        fixed = np.concatenate([[0], np.cumsum(self._template > _UNIT_SLOT)])
        self._exact, self._strict = read.exact, np.repeat(fixed[ends] - fixed[starts] < FIXED_WORDS, lengths)
        self.sizes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.totals = np.zeros(len(questions), np.int64)
        for size in sorted({min(int(n), WINDOW) for n in lengths if n}):
            hashes, at = _windows(self._template, ends, size)
            item = np.searchsorted(ends, at, side="right")
            own = np.minimum(lengths[item], WINDOW) == size
            table = pd.DataFrame({"hash": hashes[own], "item": item[own], "at": at[own]}).drop_duplicates(["hash", "item"])
            self.totals += np.bincount(table["item"], minlength=len(questions))
            # The same windows in the other readings.
            hashes, at = _all_windows(read, size)
            own = np.isin(at, table["at"])
            more = pd.DataFrame({"hash": hashes[own], "item": np.searchsorted(ends, at[own], side="right"), "at": at[own]})
            table = pd.concat([table, more]).drop_duplicates().sort_values(["hash", "item", "at"])
            self.sizes[size] = tuple(table[c].to_numpy() for c in ("hash", "item", "at"))

    def _fits(self, read: Read, at: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """Whether each window of a text has the question's words, and names for its names,
        or the same names and numbers where the question has few words."""
        fits = np.ones(len(at), bool)
        for k in range(size):
            a, p = at + k, place + k
            fits &= ~self._strict[p] | (read.exact[a] == self._exact[p])
            fits &= (read.plain[a] == self._plain[p]) | ((self._template[p] == _NAME_SLOT) & (read.capital[a] == _NAME_SLOT))
        return fits

    def find(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """Each leak as text, question and the share of the question's windows that the text has."""
        read = self.templates.of(texts)
        ends, words = read.ends, read.words
        leaks = []
        for size, (hashes, items, places) in self.sizes.items():
            found, at = _all_windows(read, size)
            low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, side="right")
            hit = high > low
            count = (high - low)[hit]
            entry = np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = np.repeat(at[hit], count)
            fits = self._fits(read, at, places[entry], size)
            at, entry = at[fits], entry[fits]
            rows = pd.DataFrame({"at": at, "item": items[entry], "place": places[entry]}).drop_duplicates()
            rows["text"] = np.searchsorted(ends, rows["at"], side="right")
            have = rows.drop_duplicates(["text", "item", "place"]).groupby(["text", "item"]).size()
            share = have / self.totals[have.index.get_level_values("item")]
            enough = share[share * 100 >= MATCH_PERCENT]
            if len(enough):
                pairs = rows.set_index(["text", "item"]).loc[enough.index]
                for key, own in pairs.groupby(level=[0, 1]):
                    if self._occurs(own["at"].to_numpy(), own["place"].to_numpy(), int(self.totals[key[1]]), size, words):
                        leaks.append((int(key[0]), int(key[1]), float(enough[key])))
        return leaks

    def _occurs(self, at: np.ndarray, place: np.ndarray, total: int, size: int, words: pa.Array) -> bool:
        """Whether the windows found are consistent together, or those of one occurrence are and suffice.

        The windows of an occurrence are shifted against the question by about the same distance."""
        if self._consistent(at, place, size, words):
            return True
        shift = at - place
        order = np.argsort(shift, kind="stable")
        at, place, shift = at[order], place[order], shift[order]
        slack = total // 4
        shifts, exact = np.unique(shift, return_counts=True)
        low, high = np.searchsorted(shift, shifts - slack), np.searchsorted(shift, shifts + slack, side="right")
        for k in np.argsort(-exact, kind="stable"):
            if 100 * (high[k] - low[k]) < MATCH_PERCENT * total:
                continue
            near = low[k] + np.argsort(np.abs(shift[low[k] : high[k]] - shifts[k]), kind="stable")
            own = near[np.unique(place[near], return_index=True)[1]]  # the closest hit of each window
            if 100 * len(own) >= MATCH_PERCENT * total and self._consistent(at[own], place[own], size, words):
                return True
        return False

    def _consistent(self, at: np.ndarray, place: np.ndarray, size: int, words: pa.Array) -> bool:
        """Whether each slot value of the question is one value in the text, too."""
        filled: dict[str, Counter] = defaultdict(Counter)
        for a, p in {(a + k, p + k) for a, p in zip(at.tolist(), place.tolist(), strict=True) for k in range(size)}:
            if _OTHER < self._template[p] <= _UNIT_SLOT:
                filled[self._words[p].strip(_PUNCTUATION).lower()][words[a].as_py().strip(_PUNCTUATION).lower()] += 1
        total = sum(sum(c.values()) for c in filled.values())
        return 100 * sum(max(c.values()) for c in filled.values()) >= MATCH_PERCENT * total


def _finders(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, LeakFinder]]:
    """The questions in blocks of bounded size, with their ids."""
    expect_texts(benchmark)
    items = benchmark.filter(F.length(F.trim(F.col(text))) > 0).select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    blocks = -(-items.count() // BLOCK_ITEMS)
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        if block:
            yield [r.item_id for r in block], LeakFinder([r.text for r in block])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """A row for each document and question that leaked into it: ``doc_id``,
    ``item_id`` and ``share`` of the question's windows.

    Whole texts are searched.  Null and empty texts and questions have no leaks;
    a question of fewer than five words is one window; repeated rows repeat.  A
    question with fewer than FIXED_WORDS plain words is only found with its own names,
    numbers and units."""
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    schema = "doc_id long, item_id long, share double"
    found = spark.createDataFrame([], schema)
    for ids, finder in _finders(benchmark, item_id, item_text):
        shipped = spark.sparkContext.broadcast((ids, finder))

        def searched(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            ids, finder = shipped.value
            for part, leaks in _searched(batches, finder):
                texts, items, shares = zip(*leaks, strict=True) if leaks else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(texts, pa.int64())), pa.array([ids[i] for i in items], pa.int64()), pa.array(shares, pa.float64())],
                    ["doc_id", "item_id", "share"],
                )

        found = found.unionByName(rows.mapInArrow(searched, schema))
    return found


def _searched(batches: Iterator[pa.RecordBatch], finder: LeakFinder) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for lo, hi in in_blocks(pc.binary_length(batch["text"]).to_pylist(), _BATCH_BYTES):
            part = batch.slice(lo, hi - lo)
            yield part, finder.find(part["text"])


def _is_clean(shipped: Broadcast) -> Callable[[Column], Column]:
    """Whether a text holds none of the finder's questions."""

    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            kept = np.ones(len(batch), bool)
            texts = pa.array(batch.fillna(""), pa.string())
            for lo, hi in in_blocks(pc.binary_length(texts).to_pylist(), _BATCH_BYTES):
                kept[[lo + t for t, _, _ in shipped.value.find(texts.slice(lo, hi - lo))]] = False
            yield pd.Series(kept)

    return F.pandas_udf(clean, "boolean")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no question of the benchmark, with all their columns."""
    for _, finder in _finders(benchmark, item_id, item_text):
        docs = docs.filter(_is_clean(docs.sparkSession.sparkContext.broadcast(finder))(F.col(text)))
    return docs


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark questions found in each document."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
