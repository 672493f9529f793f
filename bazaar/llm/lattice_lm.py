"""Document likelihood under a subword lattice.

A word is drawn whole, or spelled by pieces of an existing vocabulary, one after the
other. Most words can be cut into pieces in many ways. The likelihood of a word is
the sum over all of them, found by a forward recursion in log space, and that of a
text is the product over its words and its end, since no piece reaches over the
space between two words. So each distinct word is solved once.

Whole words have the probability of their count in the training texts, less a
discount; the discounts' sum goes to spelling, which thereby covers new words. Each
language has a word distribution of its own, which falls back to that of all texts.
The language of a text to be scored is not used: its likelihood is the sum over the
languages, each weighted by its part of the training texts. The vocabulary is a rank file and has no probabilities. They are learned from all
distinct training words by expectation-maximisation, starting from the ranks. Only
sums per piece reach the driver.

Next to it stands a plain word model with additive smoothing, for comparison. At most
``FREQUENT`` words can each make up as large a part of all tokens as one in
``FREQUENT``; what both models say about those is broadcast. Other words are joined.

Letters A-Z are lower-cased, words stand between ASCII white space, and null texts
count as empty: they hold the end only.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F, types as T

from bazaar.llm.byte_bpe import RANK_FILE, read_ranks
from bazaar.llm.storage import stored

SMOOTHING = 0.1
FOLDS = 10
#: Languages beyond this many, the least frequent ones, share one word distribution.
MOST_LANGUAGES = 64
ITERATIONS = 3
FREQUENT = 500_000
LONGEST_BROADCAST = 64
#: Distinct words that a task counts at a time; no effect on results.
AT_ONCE = 200_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text; bytes know only ASCII letters and white space."""
    return (text or "").encode("utf-8").lower().split()


def _hashes(data: np.ndarray, places: list[int]) -> Iterator[np.ndarray]:
    """For length 1, 2, ...: a hash of the bytes of that length that end at each of the first ``places[length - 1]`` places."""
    own = data.astype(np.uint64) + np.uint64(1)
    shorter = np.zeros(len(data), np.uint64)
    for n in places:
        shorter = np.concatenate([np.zeros(1, np.uint64), shorter[:n - 1]]) * _FACTOR + own[:n]
        yield shorter


class Lattice:
    """Pieces with log probabilities, and the forward and backward passes over many words at once.

    The lattice is as wide as the longest piece.
    """

    def __init__(self, pieces: list[bytes], log_probs: np.ndarray):
        self.tables = []
        sizes = np.array([len(piece) for piece in pieces])
        for length in range(1, sizes.max() + 1):
            ids = np.flatnonzero(sizes == length).astype(np.int32)
            keys = np.zeros(len(ids), np.uint64)
            for column in np.frombuffer(b"".join(pieces[i] for i in ids), np.uint8).reshape(-1, length).T:
                keys = keys * _FACTOR + (column.astype(np.uint64) + np.uint64(1))
            order = np.argsort(keys)
            seen = np.zeros(1 << 20, bool)
            seen[keys >> np.uint64(44)] = True
            self.tables.append((keys[order], ids[order], seen))
        self.log_probs = np.append(log_probs, -np.inf)  # the last stands for "no piece"

    def _pieces(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece of each length that ends at each byte, one length after the other, and where each length begins.

        Words come longest first, so those that can hold a piece are at the front.
        """
        longest = min(len(self.tables), lengths[0])
        places = np.cumsum(lengths)[np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right") - 1]
        begins = np.cumsum(places) - places
        out = np.full(places.sum(), len(self.log_probs) - 1, np.int32)
        for row, hashes, (keys, ids, seen) in zip(np.split(out, begins[1:]), _hashes(data, places.tolist()), self.tables):
            maybe = np.flatnonzero(seen[hashes >> np.uint64(44)])
            if len(keys) and len(maybe):
                at = np.minimum(np.searchsorted(keys, hashes[maybe]), len(keys) - 1)
                hit = keys[at] == hashes[maybe]
                row[maybe[hit]] = ids[at[hit]]
        return out, begins

    def solve(self, words: list[bytes], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each word, and with ``counts`` the expected uses of each piece."""
        if not words:
            return np.zeros(0), None if counts is None else np.zeros(len(self.log_probs))
        lengths = np.array([len(word) + 1 for word in words])
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(b" " + words[i] for i in order), np.uint8)
        lengths = lengths[order]
        base = np.cumsum(lengths) - lengths + np.arange(len(words))  # a word of n bytes has n + 1 nodes
        byte = base - np.arange(len(words))
        pieces, begins = self._pieces(data, lengths)
        longer = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="right")  # words with at least t bytes

        forward = np.full(len(data) + len(words), -np.inf)
        forward[base] = 0.0

        def arcs(t: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            k, sizes = longer[t], np.arange(1, min(t, len(begins)) + 1)
            used = pieces[begins[: len(sizes), None] + byte[:k] + t - 1]
            return base[:k] + t, base[:k] + t - sizes[:, None], used

        def log_sum(values: np.ndarray) -> np.ndarray:
            top = values.max(axis=0)
            safe = np.where(np.isfinite(top), top, 0.0)
            with np.errstate(divide="ignore"):
                return safe + np.log(np.exp(values - safe).sum(axis=0))

        for t in range(1, lengths[0] + 1):
            ends, starts, used = arcs(t)
            forward[ends] = log_sum(forward[starts] + self.log_probs[used])
        scores = np.empty(len(words))
        total = forward[base + lengths]
        scores[order] = total
        if counts is None:
            return scores, None

        backward = np.full(len(forward), -np.inf)
        backward[base + lengths] = 0.0
        weight = np.log(counts[order]) - total
        uses = np.zeros(len(self.log_probs))
        for t in range(lengths[0], 0, -1):
            ends, starts, used = arcs(t)
            through = backward[ends] + self.log_probs[used]
            backward[starts] = np.logaddexp(backward[starts], through)
            uses += np.bincount(used.ravel(), np.exp(forward[starts] + through + weight[: len(ends)]).ravel(), len(uses))
        return scores, uses


def usable_pieces(rank_path: str) -> list[bytes]:
    """Pieces of a rank file that can occur in lower-cased text with a space before each word, by rank."""
    ranks = read_ranks(rank_path)
    usable = lambda piece: len(piece) == 1 or piece == piece.lower() and piece[1:].split() == [piece[1:]]
    return [piece for piece in sorted(ranks, key=ranks.__getitem__) if usable(piece)]


def _word_tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush(tallies: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
        for kind, tally in tallies.items():
            columns = [pa.array(tally.keys(), pa.binary()), pa.array([kind] * len(tally), pa.int32()), pa.array(tally.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "kind", "n"])
        tallies.clear()

    tallies: defaultdict[int, Counter] = defaultdict(Counter)
    for batch in batches:
        for kind, text in zip(batch["kind"].to_pylist(), batch["text"]):
            words = lower_words(text.as_py())
            tallies[kind].update(words if kind >= 0 else dict.fromkeys(words, 0))
            if sum(map(len, tallies.values())) > AT_ONCE:
                yield from flush(tallies)
    yield from flush(tallies)


def count_words(docs: DataFrame, kinds: int) -> DataFrame:
    """``word, n, n_0, n_1, ...`` for every word in ``text``: its count in all texts and by ``kind``.

    Texts of kind -1 add their words with a count of 0. Words are counted within
    tasks before they are shuffled.
    """
    by_kind = [F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(f"n_{kind}") for kind in range(kinds)]
    tallies = docs.select("kind", "text").mapInArrow(_word_tallies, "word binary, kind int, n long")
    return tallies.groupBy("word").agg(F.sum("n").alias("n"), *by_kind)


def learn_pieces(words: DataFrame, pieces: list[bytes], iterations: int = ITERATIONS) -> np.ndarray:
    """Natural log probabilities of the pieces, by expectation-maximisation over the column ``word``.

    Single bytes keep a small part of the mass, so that every word can be spelled.
    """
    context = words.sparkSession.sparkContext
    floor = np.array([SMOOTHING if len(piece) == 1 else 0.0 for piece in pieces])
    uses = 1.0 / (np.arange(len(pieces)) + 10.0)
    for _ in range(iterations):
        sent = context.broadcast((pieces, _log(uses / uses.sum())))

        def expected(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(*sent.value), np.zeros(len(sent.value[0]) + 1)
            for batch in batches:
                total += lattice.solve(batch["word"].to_pylist(), np.ones(len(batch)))[1]
            used = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "uses"])

        uses = floor.copy()
        for piece, n in words.select("word").mapInArrow(expected, "piece long, uses double").groupBy("piece").sum("uses").collect():
            uses[piece] += n
        sent.unpersist()
    return _log(uses / uses.sum())


def _log(values: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(values)


def _spell(words: DataFrame, pieces: list[bytes], log_probs: np.ndarray) -> DataFrame:
    """Add ``spelled``, the natural log probability of the word in pieces."""
    sent = words.sparkSession.sparkContext.broadcast((pieces, log_probs))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*sent.value)
        for batch in batches:
            yield batch.append_column("spelled", pa.array(lattice.solve(batch["word"].to_pylist())[0]))

    return words.mapInArrow(spelled, T.StructType([*words.schema, T.StructField("spelled", T.DoubleType())]))


def score_words(docs: DataFrame, pieces: list[bytes], texts: list[int]) -> tuple[DataFrame, dict]:
    """What the models say about each word of ``kind, text``, and about the end of a text.

    ``texts`` has the number of training texts of each kind. Returns ``word, n, base,
    scores`` with decimal log probabilities, one score for each kind, and a record of
    the same for the end, with ``tokens``, all training tokens.
    """
    counts = stored(count_words(docs, len(texts)), "word-counts")
    columns = ["n", *[f"n_{kind}" for kind in range(len(texts))]]
    tests = [F.col(c) for c in columns], [F.expr(f"int({c} > 0)") for c in columns], [F.expr(f"int(n = {k})") for k in (1, 2)]
    found = [int(value or 0) for value in counts.agg(*[F.sum(test) for group in tests for test in group]).first()]
    words, distinct, (once, twice) = found[: len(columns)], found[len(columns):-2], found[-2:]
    tokens = [n + ends for n, ends in zip(words, [sum(texts), *texts])]
    classes = tokens[0] + SMOOTHING * (distinct[0] + (sum(texts) > 0) + 1)
    discount = once / (once + 2 * twice) if twice else 0.5

    def backed_off(column: str, at: int, fallback: Column) -> Column:
        """Log probability of a count less the discount, plus the discounts' part of ``fallback``, a log probability."""
        rest = fallback + log10(max(discount * distinct[at], SMOOTHING) / max(tokens[at], 1))
        whole = F.log10((F.col(column) - discount) / max(tokens[at], 1))
        top = F.greatest(whole, rest)
        return F.when(F.col(column) > 0, top + F.log10(1 + F.pow(F.lit(10.0), F.least(whole, rest) - top))).otherwise(rest)

    spelled = _spell(counts, pieces, learn_pieces(counts.filter("n > 0"), pieces))
    overall = spelled.withColumn("overall", backed_off("n", 0, F.col("spelled") / log(10)))
    table = overall.select(
        "word", "n", F.log10((F.col("n") + SMOOTHING) / classes).alias("base"),
        F.array(*[backed_off(column, at, F.col("overall")) for at, column in enumerate(columns[1:], 1)]).alias("scores"))
    ends = [log10(ends / n) if ends else 0.0 for ends, n in zip(texts, tokens[1:])]
    return stored(table, "word-scores"), {"tokens": tokens[0], "n": sum(texts), "base": log10((sum(texts) + SMOOTHING) / classes), "scores": np.array(ends)}


def score_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """Score all texts of ``doc_id, text, lang`` under both models.

    One in ``FOLDS`` documents, by a checksum of the id, is held out from learning; a
    null id counts as empty text, whose checksum is 0. A null ``lang`` is a language of
    its own. Returns one row per input row: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``, the scores as decimal logarithms of the text's
    probability.
    """
    spark = docs.sparkSession
    learn = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS != 0
    docs = docs.select("doc_id", learn.alias("learn"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    by_lang = Window.orderBy(F.desc("n"), "lang")
    ranked = docs.filter("learn").groupBy("lang").agg(F.count("*").alias("n")).withColumn("at", F.least(F.row_number().over(by_lang), F.lit(MOST_LANGUAGES)) - 1)
    texts = [row[1] for row in ranked.groupBy("at").agg(F.sum("n")).orderBy("at").collect()] or [0]
    names = [row[0] for row in ranked.filter(F.col("at") < MOST_LANGUAGES - 1).orderBy("at").collect()]
    place = F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("lang")) - 1
    kind = F.when(~F.col("learn"), -1).when(place < 0, len(texts) - 1).otherwise(place).cast("int")
    table, end = score_words(docs.withColumn("kind", kind), usable_pieces(rank_path), texts)

    often = (F.col("n") * (FREQUENT // len(texts)) >= end["tokens"]) & (F.col("n") > 0) & (F.octet_length("word") <= LONGEST_BROADCAST)
    frequent = table.filter(often).toArrow().combine_chunks()
    scores = np.array(frequent["scores"].to_pylist(), float).reshape(-1, len(texts))
    sent = spark.sparkContext.broadcast((frequent["word"].to_pylist(), frequent["base"].to_numpy(), scores))
    head = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("scores", pa.list_(pa.float64()))])

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with the sums over its frequent words, and one for each of its other words."""
        names, bases, scores = sent.value
        index = {word: i for i, word in enumerate(names)}
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows, words, times, heads = [], [], [], []
                for row, doc_id, learn, text in zip(*[column.to_pylist() for column in batch.slice(at, 500).columns]):
                    tally = Counter(lower_words(text))
                    places = [index.get(word, -1) for word in tally]
                    known = np.array([place for place in places if place >= 0], np.int64)
                    n = np.array([count for count, place in zip(tally.values(), places) if place >= 0], np.int64)
                    others = [word for word, place in zip(tally, places) if place < 0]
                    rows += [row] * (1 + len(others))
                    words += [b" %d" % row, *others]  # no word holds a space, so a text's first row joins nothing
                    times += [0, *map(tally.__getitem__, others)]
                    heads.append({
                        "doc_id": doc_id, "held_out": not learn, "n_tokens": tally.total() + 1, "n_known": int(n.sum()) + (end["n"] > 0),
                        "base": float(n @ bases[known]) + end["base"], "scores": n @ scores[known] + end["scores"]})
                    heads += [None] * len(others)
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(words, pa.binary()), pa.array(times, pa.int64()), pa.array(heads, head)], ["row", "word", "times", "head"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "learn", "text")
    per_word = numbered.mapInArrow(tallied, "row long, word binary, times long, head struct<doc_id:long,held_out:boolean,n_tokens:long,n_known:long,base:double,scores:array<double>>")
    values = {"known": F.expr("int(n > 0)"), "base": F.col("base"), **{f"score_{kind}": F.col("scores")[kind] for kind in range(len(texts))}}
    sums = per_word.join(table, "word", "left").groupBy("row").agg(
        F.max("head").alias("head"), *[F.coalesce(F.sum(F.col("times") * value), F.lit(0)).alias(name) for name, value in values.items()])
    joint = [F.col("head.scores")[kind] + F.col(f"score_{kind}") + log10(n / sum(texts)) for kind, n in enumerate(texts) if n] or [F.col("head.scores")[0] + F.col("score_0")]
    top = F.array_max(F.array(*joint))
    return sums.select(
        "head.doc_id", "head.held_out", "head.n_tokens", (F.col("head.n_known") + F.col("known")).alias("n_known"),
        F.lit(end["tokens"]).cast("long").alias("train_tokens"), (F.col("head.base") + F.col("base")).alias("base_score"),
        (top + F.log10(sum(F.pow(F.lit(10.0), part - top) for part in joint))).alias("score"))


def run_score_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Likelihood of every document; the vocabulary folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), os.path.join(folder, RANK_FILE))
