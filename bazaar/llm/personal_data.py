"""Find personal data in texts: known forms by pattern, and other ways to write them by a learned model.

E-mail and IP addresses, payment card and phone numbers have known forms (``known_spans``).
People also write them otherwise: a phone number without its country, a card number with
dots, "name (at) host (dot) org". A semi-Markov conditional random field finds these. It
scores whole candidate spans, by their digit groups, separators, check digit and the word
before them, and a dynamic program over all ways to cut the text picks spans and kinds
together, so that no two overlap. Known forms always stay; the model only adds to them.

The model is learned from the documents themselves: from known spans, the same spans
written in other forms, and numbers of other sorts in their place. At most ``SAMPLE``
spans of a kind take part, chosen by a hash from all documents.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from math import exp, inf, log1p

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 400
CONTEXT = 24
#: Digit groups of a candidate number, and how many digits it has.
MOST_GROUPS = 8
LEAST_DIGITS, MOST_DIGITS = 7, 19
#: Log odds against no personal data that a span must have.
CERTAINTY = 2.0
LEARNING_ROUNDS = 6
STEP, DECAY = 0.3, 1e-3

#: Numbers lie within runs of these characters.
RUN = re.compile(r"[0-9+][0-9 ().+/-]*")
DIGITS = re.compile(r"[0-9]+")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: "at" as a sign or in brackets, with the name and host around it.
AT = re.compile(r"@|[(\[{] ?at ?[)\]}]")
NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]+ ?$")
HOST_AFTER = re.compile(r" ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[{] ?dot ?[)\]}]) ?[A-Za-z0-9-]{1,63}){1,6}")
LONGEST_NAME = 64
WORD_BEFORE = re.compile(r"([^\W\d_]+)\W*$")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def known_spans(text: str) -> list[Span]:
    """Personal data in known forms: kind, start and end in characters, by kind and start.

    Each pattern takes its leftmost matches that do not overlap. An IP address needs
    parts up to 255, a card number 16 to 19 digits with the right check digit, a phone
    number 8 to 15 digits. Time grows with the length of the text, whatever it holds.
    """
    found, last = [], 0
    for host in HOST.finditer(text):
        head = text[max(last, text.rfind("@", last, host.start()) + 1):host.start()]
        size = len(head) - len(head.rstrip(LOCAL))
        if size:
            last = host.end()
            found.append((0, host.start() - size, last))
    for run in RUN.finditer(text):
        for piece in re.finditer("[^/]+", run.group()) if len(run.group()) >= LEAST_DIGITS else ():
            part, at = piece.group(), run.start() + piece.start()
            found += [(1, at + m.start(), at + m.end()) for m in IP.finditer(part) if _is_ip(m.group())]
            for m in CARD.finditer(part):
                digits = re.sub("[^0-9]", "", m.group())
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((2, at + m.start(), at + m.end()))
            found += [(3, at + m.start(), at + m.end()) for m in PHONE.finditer(part) if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that may be personal data: up to eight neighbouring digit groups, and names with hosts."""
    found = []
    for run in RUN.finditer(text):
        groups = [(run.start() + m.start(), run.start() + m.end()) for m in DIGITS.finditer(run.group())] if len(run.group()) >= LEAST_DIGITS else []
        if groups and text[groups[0][0] - 1:groups[0][0]].isalpha():
            del groups[0]
        if groups and text[groups[-1][1]:groups[-1][1] + 1].isalpha():
            del groups[-1]
        for i, (start, _) in enumerate(groups):
            start -= text[start - 1:start] in ("+", "(")
            size = 0
            for first, end in groups[i:i + MOST_GROUPS]:
                size += end - first
                if size > MOST_DIGITS:
                    break
                if size >= LEAST_DIGITS:
                    found.append((start, end))
    for at in AT.finditer(text):
        name = NAME_BEFORE.search(text, max(0, at.start() - LONGEST_NAME - 1), at.start()) if at.start() else None
        host = HOST_AFTER.match(text, at.end())
        if name and host:
            found.append((name.start(), host.end()))
    return found


def features(text: str, start: int, end: int) -> list[str]:
    """What a span looks like as a whole, and what stands before it."""
    span = text[start:end]
    word = WORD_BEFORE.search(text[max(0, start - CONTEXT):start])
    found = ["any", f"before={word.group(1).lower() if word else ''}"]
    at = AT.search(span)
    if at:
        rest = span[at.end():]
        return [*found, "address", "sign" if at.group() == "@" else "word", f"labels={min(6, len(re.findall(r'[A-Za-z0-9-]+', re.sub('dot', '', rest))))}",
                f"letters at end={rest[-1:].isalpha()}", f"space={' ' in span}"]
    groups = DIGITS.findall(span)
    digits = "".join(groups)
    separators = "".join(sorted(set(DIGITS.sub("", span))))
    around = [bool(re.search(r"[0-9][ ().+/-]{0,2}$", text[max(0, start - 3):start])), bool(re.match(r"[ ().+/-]{0,2}[0-9]", text[end:end + 3]))]
    found += [f"digits={len(digits)}", f"groups={len(groups)}", f"separators={separators}", f"shape={'-'.join(str(len(group)) for group in groups)}", f"plus={span[0] == '+'}",
              f"goes on before={around[0]}", f"goes on after={around[1]}"]
    if len(digits) >= 13:
        found.append(f"check digit={passes_luhn(digits)}")
    if len(groups) == 4 and separators == ".":
        found.append(f"octets={_is_ip(span)}")
    return found


class Lattice:
    """All ways to cut a text into candidate spans of some kind and other text between them."""

    def __init__(self, spans: list[tuple[int, int]]):
        places = {place: i for i, place in enumerate(sorted({place for span in spans for place in span}))}
        self.nodes = len(places)
        self.arcs = sorted((places[end], places[start], i, kind) for i, (start, end) in enumerate(spans) for kind in range(len(KINDS)))

    def best(self, scores: list[list[float]]) -> list[tuple[int, int]]:
        """Span numbers and kinds of the cut with the highest sum of scores; other text scores 0."""
        best, back, arc = [0.0] * self.nodes, [None] * self.nodes, 0
        for node in range(self.nodes):
            if node:
                best[node] = best[node - 1]
            while arc < len(self.arcs) and self.arcs[arc][0] == node:
                _, start, span, kind = self.arcs[arc]
                if best[start] + scores[span][kind] > best[node]:
                    best[node], back[node] = best[start] + scores[span][kind], (start, span, kind)
                arc += 1
        chosen, node = [], self.nodes - 1
        while node >= 0:
            if back[node]:
                node, span, kind = back[node]
                chosen.append((span, kind))
            else:
                node -= 1
        return chosen[::-1]

    def chances(self, scores: list[list[float]]) -> list[tuple[int, int, float]]:
        """How likely each span has each kind, over all cuts weighted by the exponential of their scores."""
        ahead, behind = [0.0] * self.nodes, [0.0] * self.nodes
        into, out = defaultdict(list), defaultdict(list)
        for end, start, span, kind in self.arcs:
            into[end].append((start, scores[span][kind]))
            out[start].append((end, scores[span][kind]))
        for node in range(self.nodes):
            total = ahead[node - 1] if node else 0.0
            for start, score in into[node]:
                total = _added(total, ahead[start] + score)
            ahead[node] = total
        for node in reversed(range(self.nodes)):
            total = behind[node + 1] if node + 1 < self.nodes else 0.0
            for end, score in out[node]:
                total = _added(total, behind[end] + score)
            behind[node] = total
        whole = ahead[-1] if self.nodes else 0.0
        return [(span, kind, exp(ahead[start] + scores[span][kind] + behind[end] - whole)) for end, start, span, kind in self.arcs]


def _added(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    high, low = max(a, b), min(a, b)
    return high if low == -inf else high + log1p(exp(low - high))


def _other_form(kind: int, span: str, draw: random.Random) -> str:
    """The same data as people also write it."""
    digits = "".join(DIGITS.findall(span))
    if KINDS[kind] == "email":
        at, dot = draw.choice([(" @ ", "."), (" (at) ", "."), ("[at]", "[dot]"), (" (at) ", " (dot) ")])
        name, _, host = span.rpartition("@")
        return name + at + host.replace(".", dot)
    if KINDS[kind] == "card":
        mark = draw.choice([".", "/"])
        return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if KINDS[kind] == "phone" and len(digits) >= 10:
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        return draw.choice([span[1:], f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"{area} {office} {line}"])
    return span


def _other_number(draw: random.Random) -> str:
    """A number that is no personal data: a date, a time, a version, a book number, an amount or a plain count."""
    any_of = lambda size: "".join(draw.choices("0123456789", k=size))
    date = (f"{draw.randint(1900, 2100)}", f"{draw.randint(1, 12):02}", f"{draw.randint(1, 28):02}")
    card = any_of(16)
    return draw.choice([
        "-".join(date), "/".join(date), ".".join(date[::-1]), "".join(date), f"{'-'.join(date)} {any_of(2)}", "".join(date) + any_of(6), f"{date[0]}-{draw.randint(1900, 2100)}",
        f"{draw.randint(1, 30)}.{any_of(2)}.{any_of(1)}.{draw.randint(256, 9999)}", f"978-{any_of(1)}-{any_of(2)}-{any_of(6)}-{any_of(1)}", f"{any_of(2)} {any_of(3)} {any_of(3)}",
        f"{any_of(1)}.{any_of(draw.randint(7, 15))}", any_of(draw.randint(7, 15)), card if not passes_luhn(card) else card[:-1] + str((int(card[-1]) + 1) % 10)])


class SpanModel:
    """Weights of span features by kind."""

    def __init__(self, weights: dict[str, list[float]]):
        self.weights = weights

    def scores(self, text: str, spans: list[tuple[int, int]]) -> list[list[float]]:
        none = [0.0] * len(KINDS)
        own = [[self.weights.get(feature, none) for feature in features(text, *span)] for span in spans]
        return [[sum(weight[kind] for weight in weights) for kind in range(len(KINDS))] for weights in own]

    @classmethod
    def fit(cls, samples: list[tuple[int, str, str, str]], seed: int = 1) -> SpanModel:
        """Learn from ``kind, text before, span, text after`` by the likelihood of the right cuts."""
        draw, examples = random.Random(seed), []
        for kind, before, span, after in sorted(samples):
            before, after = re.sub(r"[0-9@+]", "", before), re.sub(r"[0-9@+]", "", after)
            for form, right in ((span, kind), (_other_form(kind, span, draw), kind), (_other_number(draw), None), (_other_number(draw), None)):
                text, own = before + form + after, (len(before), len(before) + len(form))
                spans = candidates(text)
                if spans and (right is None or own in spans):
                    truth = {(spans.index(own), right)} if right is not None else set()
                    examples.append((Lattice(spans), [features(text, *one) for one in spans], truth))
        weights = defaultdict(lambda: [0.0] * len(KINDS))
        squares = defaultdict(lambda: [1e-2] * len(KINDS))
        for _ in range(LEARNING_ROUNDS):
            draw.shuffle(examples)
            for lattice, found, truth in examples:
                scores = [[sum(weights[feature][kind] for feature in own) for kind in range(len(KINDS))] for own in found]
                for span, kind, chance in lattice.chances(scores):
                    miss = ((span, kind) in truth) - chance
                    if abs(miss) > 1e-3:
                        for feature in found[span]:
                            slope = miss - DECAY * weights[feature][kind]
                            squares[feature][kind] += slope * slope
                            weights[feature][kind] += STEP * slope / squares[feature][kind] ** 0.5
        return cls(dict(weights))

    @classmethod
    def learn(cls, docs: DataFrame) -> SpanModel:
        """Learn from the known spans of ``text``. Without any, the model finds nothing."""
        def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for value in batch[0]:
                    text = value.as_py() or ""
                    rows += [(kind, text[max(0, start - CONTEXT):start], text[start:end], text[end:end + CONTEXT]) for kind, start, end in known_spans(text)]
                columns = list(zip(*rows)) if rows else [[], [], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(column, pa.string()) for column in columns[1:]]], ["kind", "before", "span", "after"])

        found = docs.select("text").mapInArrow(spans, "kind int, before string, span string, after string").distinct()
        order = Window.partitionBy("kind").orderBy(F.xxhash64("before", "span", "after"), "before", "span", "after")
        chosen = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE).drop("place")
        return cls.fit([tuple(row) for row in chosen.collect()])

    def spans(self, text: str) -> list[tuple[int, int, int, bool]]:
        """``kind, start, end, known`` of all personal data, by kind and start."""
        known = known_spans(text)
        if not self.weights:
            return [(*one, True) for one in known]
        taken, free, at = sorted((start, end) for _, start, end in known), [], 0
        for start, end in sorted(candidates(text)):
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                free.append((start, end))
        scores = [[score - CERTAINTY for score in one] for one in self.scores(text, free)]
        added = [(kind, *free[span], False) for span, kind in Lattice(free).best(scores)] if free else []
        return sorted([(*one, True) for one in known] + added)


def personal_data(text: Column, model: SpanModel) -> Column:
    """``array<struct<kind, start, end, known>>`` of a text column, ordered by kind and start.

    Places count characters from 0, the end is exclusive. ``known`` tells known forms
    from what the model added. Null and empty texts have none.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,known:boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        model = sent.value
        return pa.array([[(KINDS[kind], *rest) for kind, *rest in model.spans(text.as_py() or "")] for text in texts], pa.list_(span))

    return found.asNondeterministic()(text)  # or Spark would run it once for each use of its result


def run_find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts of known forms, and all spans as ``kind:start:end`` lists."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), SpanModel.learn(docs)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    known = F.filter("found", lambda s: s["known"])
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
