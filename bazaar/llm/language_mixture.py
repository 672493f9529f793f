"""Language of documents as a mixture of languages.

Each language has a model of the next byte after the three before it, learned from
labelled texts. A word's likelihood in a language is the product over its bytes. A
document is a mixture in which each word comes from one language, and
expectation-maximisation finds the languages' parts. A language stays in the set only
if it raises the log likelihood by more than the penalty of the Bayesian information
criterion, half the logarithm of the number of words.

Byte sequences are hashed into a fixed number of cells. So the model has the same
size for any corpus, ``2 * CELLS`` numbers per language, and can be broadcast.
Documents are read whole and stay where they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5
CELLS = 1 << 16
SMOOTHING = 0.01
ITERATIONS = 8
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Numbers that a task works on at a time, bytes or words times languages; no effect on results.
SLICE = 1 << 20
RESULT = "struct<lang_pred:string,score:double,parts:map<string,double>>"


def _joined(texts: list[str | None]) -> np.ndarray:
    """Lower-cased texts end to end, spaces around each, so that none looks into the next."""
    return np.frombuffer("".join(f"   {(text or '').lower()} " for text in texts).encode("utf-8"), np.uint8)


def _cells(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte the cell of the three bytes before it, and of those with it."""
    padded = np.concatenate([np.full(3, 0x20, np.uint8), data]).astype(np.uint32)
    context = (padded[:-3] << np.uint32(16) | padded[1:-2] << np.uint32(8) | padded[2:-1]) * np.uint32(0x9E3779B1)
    whole = (context ^ context >> np.uint32(15) ^ padded[3:] * np.uint32(0x01000193)) * np.uint32(0x85EBCA77)
    shift = np.uint32(32 - CELLS.bit_length() + 1)
    return context >> shift, whole >> shift


def _sequence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for lang, text in zip(langs, batch["text"]):
            own = counts.setdefault(lang, np.zeros(2 * CELLS, np.int64))
            context, whole = _cells(_joined([text.as_py()]))
            np.add.at(own, context, 1)
            np.add.at(own, whole.astype(np.int64) + CELLS, 1)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(own[used])], ["lang", "cell", "n"])


class LanguageMixture:
    """Byte models by language, and the mixture of each text."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts`` has a row per cell, contexts first, and a column per language."""
        self.languages = languages
        self.context = np.log(counts[:CELLS] + 256 * SMOOTHING).astype(np.float32)
        self.whole = np.log(counts[CELLS:] + SMOOTHING).astype(np.float32)

    @classmethod
    def learn(cls, docs: DataFrame) -> LanguageMixture:
        """Learn from ``text, lang``. Rows that lack either do not count; the other columns do not matter."""
        known = docs.filter("lang is not null and text is not null").select("lang", "text")
        table = known.mapInArrow(_sequence_counts, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
        languages = sorted(table["lang"].unique().to_pylist())
        counts = np.zeros((2 * CELLS, len(languages)))
        places = {lang: i for i, lang in enumerate(languages)}
        counts[table["cell"].to_numpy(), [places[lang] for lang in table["lang"].to_pylist()]] = table["n"].to_numpy()
        return cls(languages, counts)

    def _words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of every word in every language, and the number of words of each text.

        Bytes are looked up in slices, so the work needs little more memory than its result.
        """
        data = _joined(texts)
        space = data <= 0x20
        after = np.concatenate([[True], space[:-1]])
        starts = np.flatnonzero(after & ~space)
        words = np.zeros((len(starts), len(self.languages)), np.float32)
        step = max(1, SLICE // len(self.languages))
        for begin in range(0, len(data), step):
            end, before = min(begin + step, len(data)), min(begin, 3)
            context, whole = (cells[before:] for cells in _cells(data[begin - before:end]))
            likely = self.whole[whole] - self.context[context]
            likely[space[begin:end] & after[begin:end]] = 0
            first, last = np.searchsorted(starts, [begin, end])
            if first and (first == len(starts) or starts[first] > begin):
                first -= 1  # the slice begins within this word
            if first < last:
                words[first:last] += np.add.reduceat(likely, np.maximum(starts[first:last] - begin, 0), axis=0, dtype=np.float64)
        ends = np.cumsum([len(f"   {text.lower()} ".encode()) for text in texts])
        return words, np.diff(np.searchsorted(starts, ends), prepend=0)

    @staticmethod
    def _fit(words: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts of the allowed languages in each text, and the text's log likelihood.

        ``words`` holds likelihoods relative to each word's best language; the text's is relative to these too.
        """
        text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        rows = max(1, SLICE // allowed.shape[1])
        parts = allowed / allowed.sum(axis=1, keepdims=True)

        def summed(measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            total = np.zeros(parts.shape)
            for begin in range(0, len(words), rows):
                own = text[begin:begin + rows]
                opens = np.flatnonzero(np.diff(own, prepend=-1))
                total[own[opens]] += np.add.reduceat(measure(words[begin:begin + rows] * parts[own]), opens, axis=0)
            return total

        for _ in range(ITERATIONS):
            parts = summed(lambda joint: joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)) / sizes[:, None]
        return parts, summed(lambda joint: np.log(np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)))[:, 0]

    def parts(self, texts: list[str]) -> np.ndarray:
        """Parts of the languages in each text; all texts must have a word.

        Starts from all languages and drops the one with the smallest part for as long
        as the penalised likelihood does not fall. Languages with less than a word are first
        tried together, which saves steps; if one of them is needed, they are tried singly.
        """
        words, sizes = self._words(texts)
        first = np.cumsum(sizes) - sizes
        single = np.add.reduceat(words, first, axis=0, dtype=np.float64)
        top = words.max(axis=1)
        single -= np.add.reduceat(top, first, dtype=np.float64)[:, None]
        words -= top[:, None]
        np.exp(words, out=words)
        penalty = np.log(sizes + 1) / 2
        allowed = np.ones(single.shape)
        parts, likely = self._fit(words, sizes, allowed)
        alone = likely - single.max(axis=1) <= penalty  # no second language can be worth its penalty
        parts[alone] = np.eye(len(self.languages))[single[alone].argmax(axis=1)]
        active, singly = np.flatnonzero(~alone), np.zeros(len(sizes), bool)
        while len(active):
            before = allowed[active]
            trial = before * (parts[active] * sizes[active, None] >= 1)
            one = singly[active] | (trial.sum(axis=1) == before.sum(axis=1)) | (trial.sum(axis=1) == 0)
            weakest = np.where(before > 0, parts[active], np.inf).argmin(axis=1)
            trial[one] = before[one]
            trial[one, weakest[one]] = 0
            chosen = words if len(active) == len(sizes) else words[np.repeat(np.isin(np.arange(len(sizes)), active), sizes)]
            new_parts, new_likely = self._fit(chosen, sizes[active], trial)
            dropped = before.sum(axis=1) - trial.sum(axis=1)
            better = new_likely + penalty[active] * dropped >= likely[active]
            kept = active[better]
            parts[kept], likely[kept], allowed[kept] = new_parts[better], new_likely[better], trial[better]
            again = ~better & (dropped > 1)
            singly[active[again]] = True
            active = active[better | again]
            active = active[allowed[active].sum(axis=1) > 1]
        return parts

    def identify(self, texts: list[str | None]) -> list[dict]:
        """``lang_pred, score, parts`` of each text."""
        found = [{"lang_pred": UNDETERMINED, "score": 0.0, "parts": {}} for _ in texts]
        lettered = [i for i, text in enumerate(texts) if text and self.languages and LETTER.search(text)]
        if lettered:
            for i, parts in zip(lettered, self.parts([texts[i] for i in lettered])):
                best = int(parts.argmax())
                own = {self.languages[k]: float(parts[k]) for k in np.flatnonzero(parts)}
                found[i] = {"lang_pred": self.languages[best], "score": min(1.0, float(parts[best])), "parts": own}
        return found


def language_of(text: Column, model: LanguageMixture) -> Column:
    """``struct<lang_pred, score, parts>`` of a text column.

    ``parts`` holds the languages of the text with their parts, ``lang_pred`` the
    largest one and ``score`` its part. Null texts and texts without a letter are
    ``und`` with score 0.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def languages(texts: pa.Array) -> pa.Array:
        model, found, part, size = sent.value, [], [], 0
        for text in texts.to_pylist():
            part.append(text)
            size += (len(text or "") + 4) * max(1, len(model.languages))
            if size >= SLICE:
                found += model.identify(part)
                part, size = [], 0
        found += model.identify(part)
        return pa.StructArray.from_arrays([
            pa.array([one["lang_pred"] for one in found], pa.string()), pa.array([one["score"] for one in found], pa.float64()),
            pa.array([[*one["parts"].items()] for one in found], pa.map_(pa.string(), pa.float64()))], ["lang_pred", "score", "parts"])

    return languages.asNondeterministic()(text)  # or Spark would run it once for each field that is used


def held_out(doc_id: str = "doc_id") -> Column:
    """One in ``FOLDS`` documents, by a checksum of the id; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def run_identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = LanguageMixture.learn(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("language"))
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score")
