"""Document operators against brute-force versions and exact round trips."""

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from bazaar.llm import byte_bpe, language_mixture, lattice_lm, mixing, repeated_passages, secrets, sharding, simhash
from bazaar.llm.components import connected_components
from tests.llm.builders import documents, empty_documents, odd_documents, prose


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def test_bpe_matches_another_encoder_and_decodes(spark, rank_path):
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(rank_path), special_tokens={})
    texts = ["", None, "Hello  world,\n\n it's 42.", "naïve 日本語 👍🏽", "   a\u0085b ", "<|endoftext|>", "=====  ====", "word, word. x" * 50]
    bpe = byte_bpe.ByteBpe(spark, rank_path)
    df = documents(spark, texts).select("text", bpe.encode(F.col("text")).alias("ids"))
    for row in df.select("text", "ids", bpe.decode(F.col("ids")).alias("back"), bpe.offsets(F.col("text"), F.col("ids")).alias("spans")).collect():
        text = row.text or ""
        assert row.ids == peer.encode_ordinary(text) and bytes(row.back).decode() == text
        assert all(0 <= a < b <= len(text) for a, b in row.spans)
        assert {i for a, b in row.spans for i in range(a, b)} == set(range(len(text)))


def test_simhash_groups_equal_brute_force(spark):
    base = prose(5, 300).split()
    texts = [" ".join(base), " ".join(base[:-1] + ["new"]), " ".join(base).upper(), prose(6, 200), None, "", "one two", "one two", prose(7, 3)]
    texts += [" ".join(base[:i] + ["odd"] + base[i + 1:]) for i in range(5, 50, 5)]

    def slow(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [slow(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.product(range(len(texts)), repeat=2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group[i] = min(group[i], group[j])
    got = {row.doc_id: (row.fingerprint % (1 << 64), row.component_id) for row in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}


def test_shard_search_finds_all_groups():
    draw = np.random.default_rng(3)
    values = sorted({int(v) for v in draw.integers(0, 1 << 9, 120)})
    links = simhash.shard_links(values, 1)
    label = {v: v for v in values}
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    slow = {v: v for v in values}
    for _ in values:
        for a, b in itertools.combinations(values, 2):
            if (a ^ b).bit_count() <= 1:
                slow[a] = slow[b] = min(slow[a], slow[b])
    assert label == slow


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 30)}, 200: 200, 201: 200}


def test_shards_are_even_and_reproducible(spark):
    for n in (0, 1, 2, 17, 1000):
        rows = spark.range(n)
        got = sorted(map(tuple, sharding.assign_shards(rows, 4).collect()))
        assert got == sorted(map(tuple, sharding.assign_shards(rows.repartition(5), 4).collect()))
        assert [row[1] for row in got] == list(range(n))
        assert sorted((row[2], row[3]) for row in got) == sorted((i % 4, i // 4) for i in range(n))


def test_highest_quotients(spark):
    draw = np.random.default_rng(1)
    for seats in (0, 1, 7, 100, 1001):
        votes = [0, *draw.integers(1, 1000, 9).tolist(), 50_000]
        won = [0] * len(votes)
        for _ in range(seats):
            won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        table = spark.createDataFrame([(i, v, seats) for i, v in enumerate(votes)], "party int, votes long, seats long")
        assert {r.party: r.quota for r in mixing.sainte_lague(table, "votes", "seats", [], ["party"]).collect()} == dict(enumerate(won))


def test_mix_meets_targets(spark):
    docs = documents(spark, [prose(i, 20 + i % 50) for i in range(400)], sources=["a", None, "b", "c", "a", "a"])
    rows = mixing.mix_sources(docs.withColumn("size", mixing.word_count(F.col("text")))).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for row in rows:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert 0 <= row.taken <= 2 * row["size"] and row.copies in (0, 1, 2)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS for s in sizes)


def test_secrets_and_redaction(spark):
    # Invented credentials, for this test only.
    texts = ["token=abc api_key: 'abcdef1'", "secret=token: abcdefgh", "é AKIA" + "Z9" * 10 + "!", "x " + "0f" * 15, "key Xk9fQ2mZ7vLp3RtY8wBn5cHd end",
             "id 550e8400-e29b-41d4-a716-446655440000", "aB1" * 2000, "plain words only", None, ""]
    docs = documents(spark, texts)
    got = [[(s.kind, s.start, s.end) for s in row.secrets] for row in secrets.find_secrets(docs).orderBy("doc_id").collect()]
    assert got == [[("assign", 10, 27)], [], [("access", 2, 26)], [("hex", 2, 32)], [("random_text", 4, 28)], [], [], [], [], []]
    clean = [row.text for row in secrets.redact(docs).orderBy("doc_id").collect()]
    assert clean[0] == "token=abc [secret]'" and clean[4] == "key [secret] end" and clean[7:] == texts[7:]


def test_random_strings_of_one_case(spark):
    # Invented keys, for this test only.
    texts = ["use k7zq2mx9vt4hw8rj3np6ysl5gu0b now", "seed JB5WY3DPEHPK3PXQ7MZT2VLN", "k7zq2mx9v-t4hw8rj3n-p6ysl5gu0b", "blog/2019/05/3d-printing-for-beginners-and-makers", "THE-2ND-LARGEST-CITY-OF-THE-NORTH"]
    got = [[(s.kind, s.start, s.end) for s in row.secrets] for row in secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[("random_lower", 4, 32)], [("random_upper", 5, 29)], [("random_lower", 0, 30)], [], []]


def test_keys_beside_known_forms_and_allowed_parts(spark):
    # Invented keys, for this test only.
    key = "Xk9fQ2mZ7vLp3RtY8wBn5cHd"
    before = ["0f" * 16 + "/", "sample/", "2024-01-02-", "550e8400-e29b-41d4-a716-446655440000_", "é " + "=" * 9 + "x" * 9 + "/"]
    texts = [f"{start}{key}{end}" for start in before for end in ("", "/example")] + ["2024-01-02-550e8400-e29b-41d4-a716-446655440000", "sample/" + "0F3A9C5B" * 3]
    rows = secrets.redact(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text.replace("/", "").replace("_", "") for row in rows] == [
        f"{start}{end}" for start in ["[secret][secret]", "sample[secret]", "2024-01-02[secret]", "550e8400-e29b-41d4-a716-446655440000[secret]", "é " + "=" * 9 + "x" * 9 + "[secret]"]
        for end in ("", "example")] + [texts[-2], "sample[secret]"]


def test_sliding_entropy(spark):
    strings = ["abcdefghij" * 3, "a" * 40, "aabbccddeeffgghhiijjkk", "short", "".join(map(chr, range(65, 91))) + "A" * 30]
    window = secrets.WINDOW

    def slow(text):
        parts = [Counter(text[i:i + window]) for i in range(len(text) - window + 1)]
        return max((-sum(c / window * math.log2(c / window) for c in part.values()) for part in parts), default=0.0)

    got = [row[0] for row in documents(spark, strings).orderBy("doc_id").select(secrets.highest_entropy(F.col("text"))).collect()]
    assert got == pytest.approx([slow(text) for text in strings], abs=1e-9)


def test_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b" ", b" a", b"ab", b"ba", b" ab", b"abab", b" aabbabba", b"abbabbaabab"]
    odds = np.arange(1, len(pieces) + 1) / 55
    chance, words, counts = dict(zip(pieces, odds)), [b"a", b"abab", b"babba", b"aabbab", b"aabbabbaabab"], np.array([1.0, 2, 3, 4, 5])
    totals, uses = [], Counter()
    for word, n in zip(words, counts):
        text, ways = b" " + word, []
        for cuts in itertools.product([0, 1], repeat=len(text) - 1):
            at = [0, *[i for i, cut in enumerate(cuts, 1) if cut], len(text)]
            parts = [text[a:b] for a, b in zip(at, at[1:])]
            if all(part in chance for part in parts):
                ways.append((math.prod(chance[part] for part in parts), parts))
        totals.append(sum(p for p, _ in ways))
        for p, parts in ways:
            for part in parts:
                uses[part] += n * p / totals[-1]
    scores, expected = lattice_lm.Lattice(pieces, np.log(odds)).solve(words, counts)
    assert np.exp(scores) == pytest.approx(totals) and expected[:-1] == pytest.approx([uses[piece] for piece in pieces])


def test_long_pieces_are_usable(rank_path):
    assert {b" something", b" different", b" information"} <= set(lattice_lm.usable_pieces(rank_path))


def test_document_scores(spark, rank_path):
    langs = ["aa", "bb"]
    texts = [prose(i, 60, langs[i % 2]) for i in range(300)] + [None, ""]
    rows = lattice_lm.score_documents(documents(spark, texts, langs), rank_path).collect()
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))}
    words = [(text or "").lower().split() + [None] for text in texts]
    seen = Counter(word for i, own in enumerate(words) if not held[i] for word in own)
    for row in rows:
        own = words[row.doc_id]
        base = sum(math.log10((seen[w] + 0.1) / (seen.total() + 0.1 * (len(seen) + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[row.doc_id], len(own), sum(seen[w] > 0 for w in own), seen.total())
        assert row.base_score == pytest.approx(base)
    unseen = [row for row in rows if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)


def test_languages_of_mixed_texts(spark):
    learned = documents(spark, [prose(i, 50, ["aa", "bb"][i % 2]) for i in range(60)], ["aa", "bb"])
    model = language_mixture.LanguageMixture.learn(learned)
    found = model.identify([prose(900, 40), prose(901, 40, "bb"), prose(902, 60) + " " + prose(903, 20, "bb"), None, "12 !?", ""])
    assert [one["lang_pred"] for one in found] == ["aa", "bb", "aa", "und", "und", "und"]
    assert found[0]["parts"] == {"aa": 1.0} and found[2]["parts"]["bb"] == pytest.approx(0.25, abs=0.05)
    assert model.identify([prose(900, 40)]) == model.identify([prose(5, 9, "bb"), prose(900, 40)])[1:]


def test_language_work_in_slices_and_by_hand(monkeypatch):
    draw = np.random.default_rng(5)
    model = language_mixture.LanguageMixture(list("abcdef"), draw.integers(0, 40, (2 * language_mixture.CELLS, 6)).astype(float))
    texts = [" Ünï  two words", "x" * 300, prose(1, 120) + "\n\t " + prose(2, 9, "bb"), "a", prose(3, 40)]
    whole, parts = model._words(texts), model.parts(texts)
    words = []
    for text in texts:
        context, cells = language_mixture._cells(language_mixture._joined([text]))
        each, at = model.whole[cells] - model.context[context], 0
        for word in re.findall(rb"[ \t\n]+|[^ \t\n]+", f"   {text.lower()} ".encode()):
            if word.strip():
                words.append(each[at:at + len(word) + 1].sum(axis=0))  # with the space that ends it
            at += len(word)
    assert np.allclose(whole[0], words, rtol=1e-4) and whole[1].tolist() == [len(text.split()) for text in texts]
    for size in (6, 50, 777):
        monkeypatch.setattr(language_mixture, "SLICE", size)
        assert np.allclose(model._words(texts)[0], whole[0], rtol=1e-4) and np.allclose(model.parts(texts), parts, atol=1e-4)


def test_weakest_language_is_worth_its_penalty():
    draw = np.random.default_rng(6)
    model = language_mixture.LanguageMixture(list("abcdef"), draw.integers(0, 40, (2 * language_mixture.CELLS, 6)).astype(float))
    for seed in range(60):
        text = prose(seed, 3 + seed)
        words, sizes = model._words([text])
        relative = np.exp(words - words.max(axis=1)[:, None])
        parts = model.parts([text])
        fewer = (parts > 0).astype(float)
        if fewer.sum() > 1:
            likely = model._fit(relative, sizes, fewer.copy())[1]
            fewer[0, np.where(parts[0] > 0, parts[0], np.inf).argmin()] = 0
            assert model._fit(relative, sizes, fewer)[1] + np.log(sizes + 1) / 2 < likely


def test_passages_that_a_document_repeats_itself(spark):
    passage = prose(80, 60)
    texts = [f"{passage} {prose(81, 40)} {passage} {prose(82, 40)} {passage}", prose(83, 300), "la " * 500]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert {row.doc_id for row in rows} == {0, 2} and all(row.first_doc_id == row.doc_id for row in rows)
    again = sorted((row.start, row.end) for row in rows if row.doc_id == 0)
    places = [m.start() for m in re.finditer(passage, texts[0])][1:]
    assert len(again) == 2 and all(place <= start and end <= place + len(passage) + 1 and end - start > len(passage) / 2 for place, (start, end) in zip(places, again))


def test_frequent_and_rare_passages_are_found_alike(spark, monkeypatch):
    texts = [f"{prose(i, 40)} {prose(90 + i % 3, 60)}" for i in range(12)]
    found = lambda: sorted(map(tuple, repeated_passages.repeated_passages(documents(spark, texts)).collect()))
    many = found()
    monkeypatch.setattr(repeated_passages, "FREQUENT_DIGESTS", 2)
    assert found() == many and {row[0] for row in many} == set(range(3, 12))


def test_shared_passages_survive_insertions(spark):
    passage = prose(70, 80)
    texts = [prose(1, 200), f"{prose(2, 90)} {passage} {prose(3, 50)}", f"é {passage}", prose(4, 150), f"{prose(5, 31)}\n{passage}.", "ha " * 300, "well ha " + "ha " * 200]
    got = {row.doc_id: row for row in repeated_passages.repeated_passages(documents(spark, texts)).collect()}
    assert set(got) == {2, 4, 5, 6} and got[2].first_doc_id == got[4].first_doc_id == 1
    assert got[5].first_doc_id == got[6].first_doc_id == 5
    for doc_id in (2, 4):
        found = texts[doc_id][got[doc_id].start:got[doc_id].end]
        assert found in passage + "." and len(found) > len(passage) / 2


OPERATORS = {
    "passages": repeated_passages.repeated_passages,
    "languages": lambda docs: docs.withColumn("found", language_mixture.language_of(F.col("text"), language_mixture.LanguageMixture.learn(docs))),
    "groups": simhash.near_duplicate_groups,
    "secrets": secrets.find_secrets,
    "redacted": secrets.redact,
    "mixed": lambda docs: mixing.mix_sources(docs.withColumn("size", mixing.word_count(F.col("text")))),
    "shards": sharding.assign_shards,
    "scores": lambda docs: lattice_lm.score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    odd = odd_documents(spark)
    rows = OPERATORS[name](odd).collect()
    assert len(rows) == odd.count() or name == "passages" and {row.doc_id for row in rows} == {2, 8, 10}
    assert OPERATORS[name](empty_documents(spark)).collect() == []


def test_random_strings_without_digits_and_many_matches(spark):
    # Invented keys, for this test only.
    texts = ["use xKfQmZvLpRtYwBncHdqwe7 now", "qWxKfTmZvLpRtYwBncHdQweU", "InternationalBusinessMachinesOfTheNorth", "HTTPServerConnectionFactoryBuilder2024",
             " ".join(f"{i:024x}" for i in range(5000)) + " token=abcdef"]
    docs = documents(spark, texts)
    got = [[(s.kind, s.start, s.end) for s in row.secrets] for row in secrets.find_secrets(docs).orderBy("doc_id").collect()]
    assert got[:4] == [[("random_text", 4, 26)], [("random_letters", 0, 24)], [], []]
    assert got[4] == [("hex", 25 * i, 25 * i + 24) for i in range(5000)] + [("assign", 125_000, 125_012)]
    assert secrets.redact(docs).filter("doc_id = 4").first().text == "[secret] " * 5000 + "[secret]"


def test_known_forms_equal_plain_patterns(spark):
    # Made-up text pieces that put the patterns side by side and into each other.
    draw = random.Random(9)
    pieces = ["token", "api_key", "=", ": ", "'", "abc123", "AKIA" + "Q7" * 8, "0f" * 12, "é", " ", "x", "a", "secret"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(400)]
    plain = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    for row in secrets.find_secrets(documents(spark, texts)).collect():
        expected = sorted((m.start(), i, m.end(), kind) for i, (kind, (pattern, fits)) in enumerate(plain.items()) for m in re.finditer(pattern, row.text) if fits(m))
        assert [tuple(s) for s in row.secrets if s.kind in plain] == expected
