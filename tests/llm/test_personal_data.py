"""Personal data: known forms against plain patterns, cuts against all cuts, other forms in new texts.

All names, addresses and numbers are made up for the tests.
"""

import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from bazaar.llm import personal_data as personal
from tests.llm.builders import documents, empty_documents, odd_documents, prose

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def meets(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == 1:
        return all(int(part) <= 255 for part in match.split("."))
    if kind == 2:
        return 16 <= len(digits) <= 19 and sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == 0 or 8 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, *m.span()) for kind, pattern in enumerate(PLAIN) for m in re.finditer(pattern, text) if meets(kind, m.group())]


def test_known_forms_equal_plain_patterns():
    draw = random.Random(1)
    parts = ["1", "2", "255", "256", "007", "4111111111111111", "+", " ", "-", ".", "(", ")", "/", "a", "b_", "@", "é", "a@b.c", "1.2.3.4", "+1 555 12345678"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert personal.known_spans(text) == plain_spans(text), text


def test_time_grows_with_length_only():
    for text in ("x" * 300_000, "1" * 300_000, "1." * 150_000, "@a.b" * 80_000, "+(" * 150_000, "a@" * 150_000):
        personal.known_spans(text)
        personal.candidates(text)


def test_best_cut_and_chances_equal_all_cuts():
    draw = random.Random(2)
    for _ in range(40):
        spans = list({tuple(sorted(draw.sample(range(8), 2))) for _ in range(4)})
        scores = [[draw.uniform(-2, 3) for _ in personal.KINDS] for _ in spans]
        cuts = []
        for size in range(len(spans) + 1):
            for chosen in itertools.combinations(range(len(spans)), size):
                if all(spans[a][1] <= spans[b][0] or spans[b][1] <= spans[a][0] for a, b in itertools.combinations(chosen, 2)):
                    cuts += [list(zip(chosen, kinds)) for kinds in itertools.product(range(len(personal.KINDS)), repeat=size)]
        total = lambda cut: sum(scores[span][kind] for span, kind in cut)
        lattice = personal.Lattice(spans)
        assert total(lattice.best(scores)) == pytest.approx(max(map(total, cuts)))
        whole = sum(math.exp(total(cut)) for cut in cuts)
        for span, kind, chance in lattice.chances(scores):
            assert chance == pytest.approx(sum(math.exp(total(cut)) for cut in cuts if (span, kind) in cut) / whole)


def people(draw):
    area, office, line = draw.randint(200, 999), draw.randint(100, 999), draw.randint(1000, 9999)
    card = f"{draw.randint(10**14, 10**15 - 1)}"
    card = next(card + d for d in "0123456789" if personal.passes_luhn(card + d))
    card = card if len(card) == 16 else next(c for c in (f"{draw.randint(10**15, 10**16 - 1)}" for _ in itertools.count()) if personal.passes_luhn(c))
    return {"phone": (f"+1 ({area}) {office}-{line}", f"{area}-{office}-{line}"), "email": (f"ann.{line}@mail.example.com", f"ann.{line} (at) mail.example.com"),
            "card": (card, ".".join(card[i:i + 4] for i in range(0, 16, 4))), "ip": (f"10.{area % 255}.0.{office % 255}", None)}


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(5)
    texts = [f"{prose(i, 9)} {form} {prose(-i - 1, 9)}" for i in range(80) for form, _ in people(draw).values()]
    return personal.SpanModel.learn(documents(spark, texts))


def test_finds_other_forms_in_new_texts_and_leaves_other_numbers(model):
    draw, right, all_of_them = random.Random(6), 0, 0
    for i in range(60):
        for kind, (form, other) in people(draw).items():
            before = prose(1000 + i, 7) + " "
            assert (personal.KINDS.index(kind), len(before), len(before) + len(form), True) in model.spans(before + form + " end")
            if other:
                all_of_them += 1
                right += model.spans(before + other + " end") == [(personal.KINDS.index(kind), len(before), len(before) + len(other), False)]
    assert right >= 0.9 * all_of_them
    others = ["2024-05-01 10:30", "20240501103000", "978-3-16-148410-0", "3.14159265358", "1999-2004", "12 345 678", "10.15.7.300", "4111111111111112", "id 123456789012"]
    assert sum(bool(model.spans(f"{prose(i, 5)} {number} end")) for i, number in enumerate(others)) <= 1


def test_odd_rows(spark, model):
    docs = odd_documents(spark)
    found = docs.select("text", personal.personal_data(F.col("text"), model).alias("found")).collect()
    assert len(found) == docs.count() and all(row["found"] == [] for row in found)
    unlearned = personal.SpanModel.learn(empty_documents(spark))
    assert unlearned.spans("call 555-123-4567 or +1 555 123 4567") == [(3, 21, 36, True)]
