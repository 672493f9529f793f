"""Find secrets in texts: known forms, and strings that look random.

Three kinds of known forms are matched by pattern (``PATTERNS``). Beyond them,
long strings are searched for a stretch of ``WINDOW`` characters whose Shannon
entropy is high for the character class of the string: hexadecimal digits reach
less of it than letters of one case with digits, and those less than letters of both
cases. Long strings in one case without digits are taken for words. The window slides by one
character at a time; the entropy follows from the counts of the character that
enters and of the one that leaves. Known forms and allowed parts are cut out of a long
string first; what remains on either side is searched like any other string.

Everything is a Spark expression. Patterns run over whole texts; the sliding
window runs over the few long strings that are no words. Time grows with the length of
a text, however many matches it holds. Null and empty texts have no secrets.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, pattern of the whole match, and a pattern that the match must also meet.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$""",
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", None),
    "hex": (r"[0-9a-f]{24,}", None),
}
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Character class, pattern of the whole string, the bits per character that make it look random, and how many
#: characters must stand outside words. Paths and titles are mostly in one case, and as varied as keys.
CLASSES = {
    "random_hex": (r"^(?=.*[0-9])(?=.*[A-Fa-f])[/_+-]*[0-9A-Fa-f]+[/_+-]*$", 3.0, 1),
    "random_text": (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]).+$", 3.7, 1),
    "random_lower": (r"^(?=.*[0-9])(?=.*[a-z])[^A-Z]+$", 3.5, WINDOW),
    "random_upper": (r"^(?=.*[0-9])(?=.*[A-Z])[^a-z]+$", 3.4, WINDOW),
    "random_letters": (r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[A-Za-z]{20})[^0-9]+$", 3.7, WINDOW),
}
#: One or more words written together, with capitals in their usual places, and a number at the end.
WORD = r"^(?:[A-Z]*+[a-z]{2,}+|(?:An|As|At|By|Id|If|In|Is|My|No|Of|On|Or|To)(?![a-z]))*+[A-Z]*[a-z]{0,2}[0-9]{0,4}$"
#: Parts of long strings that are no secrets: UUIDs, dates, placeholders, alphabets, repeated characters.
ALLOWED = (
    r"(?i)(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])"
    r"|(?<![0-9a-z])[0-9]{4}-[01][0-9]-[0-3][0-9](?![0-9])"
    r"|example|sample|dummy|changeme|placeholder|0123456789|abcdefgh(?:ijklmnopqrstuvwxyz)?"
    r"|(.)\1{5,}"
)

SUMMED_AT_ONCE = 64
#: Stand for the characters of a secret until it is replaced. No text has them, as they are no characters.
FIRST_BLACK, NEXT_BLACK = "\ufdd0", "\ufdd1"
#: Column that holds what is left of the texts while they are searched.
REST = "_text_left_to_search"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def running_sums(sizes: Column) -> Column:
    """Sums of the first 1, 2, ... numbers. Parts are summed first, as building a long array number by number takes the square of its length."""
    def summed(part: Column, start: Column) -> Column:
        step = lambda sums, size: F.concat(sums, F.array(F.element_at(sums, -1) + size))
        return F.slice(F.aggregate(part, F.array(start), step), 2, SUMMED_AT_ONCE)

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, size: total + size))
        step = lambda starts, total: F.concat(starts, F.array(F.element_at(starts, -1) + total))
        return bound(F.aggregate(totals, F.array(F.lit(0)), step), lambda starts: F.flatten(F.transform(parts, lambda part, i: summed(part, starts[i]))))

    first = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(SUMMED_AT_ONCE))
    return bound(F.transform(first, lambda at: F.slice(sizes, at, SUMMED_AT_ONCE)), joined)


def split_up(text: Column, pattern: str, body: Callable[[Column, Column], Column]) -> Column:
    """``body(gaps, found)``: the leftmost matches that do not overlap, and the text before each and after the last."""
    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: bound(
        F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array(text)), lambda gaps: body(gaps, found)))


def put_back(gaps: Column, found: Column) -> Column:
    """The text again, with other strings in the place of the matches."""
    return F.array_join(F.zip_with(gaps, found, lambda gap, one: F.concat(gap, F.coalesce(one, F.lit("")))), "")


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, as ``array<struct<start, end, found>>``.

    Positions count characters from 0, the end is exclusive.
    """
    def placed(gaps: Column, found: Column) -> Column:
        sizes = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, one: F.length(gap) + F.length(one))
        span = lambda end, one: F.struct((end - F.length(one)).alias("start"), end.alias("end"), one.alias("found"))
        return F.when(F.size(found) > 0, F.zip_with(running_sums(sizes), found, span)).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))

    return split_up(text, pattern, placed)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` characters in a row.

    With counts ``c`` of the window's characters it is ``log2(window) - sum(c * log2(c)) / window``.
    ``rise[c]`` is what that sum gains when a count grows from ``c`` to ``c + 1``.
    Strings shorter than the window have entropy 0.
    """
    rise = F.array(*[F.lit((c + 1) * log2(c + 1) - (c * log2(c) if c else 0.0)) for c in range(window + 1)])

    def best(codes: Column) -> Column:
        start = F.struct(F.array_repeat(F.lit(0), F.array_max(codes)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))

        def slide(state: Column, at: Column) -> Column:
            return bound(F.struct(codes[at].alias("enters"), F.when(at >= window, codes[F.greatest(at - window, F.lit(0))]).otherwise(0).alias("leaves")), lambda move: moved(state, at, move["enters"], move["leaves"]))

        def moved(state: Column, at: Column, enters: Column, leaves: Column) -> Column:
            gain = rise[state["counts"][enters - 1]]
            loss = F.when(leaves > 0, rise[state["counts"][F.greatest(leaves, F.lit(1)) - 1] - 1]).otherwise(0.0)
            counts = F.transform(state["counts"], lambda count, i: count + (i + 1 == enters).cast("int") - (i + 1 == leaves).cast("int"))
            total = state["sum"] + gain - loss
            return F.when(enters == leaves, state).otherwise(F.struct(
                counts.alias("counts"), total.alias("sum"), F.when(at >= window - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least")))

        places = F.sequence(F.lit(0), F.size(codes) - 1)
        return F.aggregate(places, start, slide, lambda state: F.lit(log2(window)) - state["least"] / window)

    coded = bound(F.split(string, ""), lambda chars: bound(F.array_distinct(chars), lambda kinds: bound(
        F.transform(chars, lambda char: F.array_position(kinds, char).cast("int")), best)))
    return F.when(F.length(string) >= window, coded).otherwise(0.0)


def _spans(found: Column, kind: str) -> Column:
    rank = [*PATTERNS, *CLASSES].index(kind)
    spans = F.transform(found, lambda m: F.struct(m["start"], F.lit(rank), m["end"], F.lit(kind)))
    return spans.cast("array<struct<start:int,rank:int,end:int,kind:string>>")


def _known_form(text: Column, kind: str) -> Column:
    pattern, also = PATTERNS[kind]
    found = matches(text, pattern)
    return _spans(F.filter(found, lambda m: m["found"].rlike(also)) if also else found, kind)


def _looks_random(strings: Column, kind: str) -> Column:
    """Strings of a character class, of those that belong to no earlier class, with a stretch of high entropy."""
    pattern, bits, least = CLASSES[kind]
    earlier = [CLASSES[other][0] for other in CLASSES][: [*CLASSES].index(kind)]

    def random(m: Column) -> Column:
        own = m["found"].rlike(pattern)
        for other in earlier:
            own &= ~m["found"].rlike(other)
        return own & (_outside_words(m["found"]) >= least) & (highest_entropy(m["found"]) >= bits)

    return _spans(F.filter(strings, random), kind)


def _outside_words(string: Column) -> Column:
    """Characters in those parts of a string that are more than words with a number at their end."""
    return F.length(F.array_join(F.filter(F.split(string, "[/_+-]"), lambda part: ~part.rlike(WORD)), ""))


def _candidate(string: Column) -> Column:
    """Whether a long string has letters, and digits or both cases, and is more than words with numbers at their ends."""
    return string.rlike("[A-Za-z]") & string.rlike("[0-9]|^(?=.*[A-Z]).*[a-z]") & (_outside_words(string) > 0)


def _blackened(string: Column) -> Column:
    return F.concat(F.lit(FIRST_BLACK), F.repeat(F.lit(NEXT_BLACK), F.length(string) - 1))


def _without_known_forms(docs: DataFrame, rest: str) -> DataFrame:
    """Black out known forms in the column ``rest``, character by character. Each kind is a step of its own, as Spark can't resolve all in one expression."""
    def without(pattern: str, also: str | None) -> Column:
        def black(one: Column) -> Column:
            return F.when(one.rlike(also), _blackened(one)).otherwise(one) if also else _blackened(one)

        return F.when(F.col(rest).rlike(pattern), split_up(F.col(rest), pattern, lambda gaps, found: put_back(gaps, F.transform(found, black)))).otherwise(F.col(rest))

    for pattern, also in PATTERNS.values():
        docs = docs.withColumn(rest, without(pattern, also))
    return docs


def _random_parts(string: Column) -> Column:
    """Spans of a long string that look random, once allowed parts are cut out."""
    rest = split_up(string, ALLOWED, lambda gaps, found: put_back(gaps, F.transform(found, lambda one: F.repeat(F.lit(" "), F.length(one)))))
    strings = F.filter(bound(rest, lambda rest: matches(rest, CANDIDATE)), lambda m: _candidate(m["found"]))
    return bound(strings, lambda found: F.concat(*[_looks_random(found, kind) for kind in CLASSES]))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: ``array<struct<start, rank, end, kind>>``, ordered by start and kind.

    ``rank`` is the kind's place in the list of kinds. A column of that name is
    replaced. Strings that look random have the name of their class as kind.
    """
    def moved(m: Column) -> Column:
        return F.transform(_random_parts(m["found"]), lambda s: F.struct((s["start"] + m["start"]).alias("start"), s["rank"].alias("rank"), (s["end"] + m["start"]).alias("end"), s["kind"].alias("kind")))

    whole = F.coalesce(text, F.lit(""))
    known = F.flatten(F.array(*[_known_form(whole, kind) for kind in PATTERNS]))
    rest = _without_known_forms(docs.withColumns({"secrets": known, REST: whole}), REST)
    strings = rest.withColumn(REST, F.filter(matches(F.col(REST), CANDIDATE), lambda m: _candidate(m["found"])))
    return strings.withColumn("secrets", F.array_sort(F.concat("secrets", F.flatten(F.transform(REST, moved))))).drop(REST)


def redact(docs: DataFrame, mark: str = "[secret]", text: str = "text") -> DataFrame:
    """Replace every secret in the texts by ``mark``.

    Texts without secrets, null ones included, stay as they are.
    """
    def cleaned(string: Column) -> Column:
        black = lambda rest, s: F.overlay(rest, F.repeat(F.lit(NEXT_BLACK), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"])
        first = lambda rest, s: F.overlay(black(rest, s), F.lit(FIRST_BLACK), s["start"] + 1, F.lit(1))
        return F.when(_candidate(string), F.aggregate(_random_parts(string), string, first)).otherwise(string)

    rest = _without_known_forms(docs.withColumn(REST, F.col(text)), REST)
    clean = rest.withColumn(REST, split_up(F.col(REST), CANDIDATE, lambda gaps, found: put_back(gaps, F.transform(found, cleaned))))
    written = mark.replace("\\", "\\\\").replace("$", "\\$")
    marked = F.regexp_replace(REST, f"{FIRST_BLACK}{NEXT_BLACK}*", written)
    return clean.withColumn(text, F.when(F.contains(F.col(REST), F.lit(FIRST_BLACK)), marked).otherwise(F.col(text))).drop(REST)


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts per known kind, and all spans as ``kind:start:end`` lists."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["rank"] < len(PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
