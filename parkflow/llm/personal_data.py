"""Spans of personal data in whole texts, with DataFrame functions only.

Addresses, network addresses, card and phone numbers follow fixed rules. For credentials,
names and phone numbers written without a country code there is no such rule, so three
labelers vote on each candidate: its form, a word list, and the words in front of it.
Expectation-maximisation over the vote patterns of the whole corpus estimates how far each
labeler can be relied on, and the resulting probabilities train the classifier that decides.
A candidate is described by a few small codes, so the corpus counts that the driver reads are
bounded, however many candidates there are.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.llm.components import stored
from parkflow.operators.common import compute_once

#: Possessive groups match the same texts as plain ones here, in linear time and without recursion.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
#: Shorter numbers can't be cards, and no longer one starts inside them.
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

#: Candidates that labelers vote on: mixed runs of letters and digits, capitalised words, grouped digits.
CREDENTIAL = r"(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+(?!@)"
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Se\u00f1ora?|Dear|Contact|Name"
NAME = rf"(?!(?:{TITLES})\b)\p{{Lu}}\p{{Ll}}++(?:\x20\p{{Lu}}\p{{Ll}}++){{1,2}}+"
LOCAL_PHONE = r"(?<![+(.,/])[(0-9][0-9()\x20/-]{5,}[0-9]"
CANDIDATE = rf"(?<![\p{{L}}0-9_-])(?:{CREDENTIAL}|{NAME}|{LOCAL_PHONE})"
#: What a text must hold to have a match at all; much faster to look for.
NEEDED = {"email": "@", "phone": "+"}

#: Kinds in the order in which spans with the same start are listed.
KINDS = [*BASE, "person", "credential"]

CREDENTIAL_NAMES = "token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key"
GIVEN_NAMES = ("Alice Anna Antonio Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emma Eva Francisco Hans Heinz Isabel James "
               "Jan Jean Jennifer John Jose Juan Julia Karl Klaus Laura Linda Louis Lucia Manuel Maria Marie Mark Martin Mary Michael "
               "Michel Nicole Patricia Paul Peter Petra Philippe Pierre Robert Sabine Sarah Sofia Susan Thomas Ursula William Wolfgang").split()
FREE_AND_MOBILE = r"^\(?0(?:800|1[567][0-9]|6[0-9]{2}|7[0-9]{3})"

#: Running sums are built in blocks, or their time would grow with the square of their number.
BLOCK = 256
#: Characters before a candidate that labelers look at.
BEFORE = 32


def bound(value: Column, body) -> Column:
    """An expression over a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(steps: Column) -> Column:
    """The running sums of an array column of longs."""
    def add(sums, step):
        return F.concat(sums, F.array(F.element_at(sums, -1) + step))

    starts = F.sequence(F.lit(0), F.greatest(F.size(steps) - 1, F.lit(0)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda start: F.slice(steps, start + 1, F.lit(BLOCK)))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda total, step: total + step))
    before = F.aggregate(totals, F.array(F.lit(0).cast("long")), add)
    return bound(before, lambda known: F.flatten(F.transform(
        blocks, lambda block, i: F.slice(F.aggregate(block, F.array(F.get(known, i)), add), F.lit(2), F.lit(BLOCK)))))


def with_places(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add, for each pattern, its matches (found_NAME), the text between them (rest_NAME) and where matches begin (at_NAME)."""
    names = list(patterns)
    none = F.array().cast("array<string>")

    def found(n):
        matches = F.regexp_extract_all(F.col(text), F.lit(patterns[n]), F.lit(0))
        return F.when(F.col(text).contains(NEEDED[n]), matches).otherwise(none) if n in NEEDED else matches

    df = compute_once(df, **{f"found_{n}": found(n) for n in names})
    df = compute_once(df, **{f"rest_{n}": F.when(F.size(f"found_{n}") > 0, F.split(F.col(text), patterns[n], -1)).otherwise(none) for n in names})

    def steps(n):
        def step(match, i):
            last = F.when(i > 0, F.length(F.get(f"found_{n}", i - 1))).otherwise(0)
            return F.coalesce(F.length(F.get(f"rest_{n}", i)) + last, F.lit(0)).cast("long")
        return F.transform(f"found_{n}", step)

    df = compute_once(df, **{f"steps_{n}": steps(n) for n in names})
    return compute_once(df, **{f"at_{n}": running(F.col(f"steps_{n}")) for n in names})


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a number of at most 20 digits is right."""
    padded = F.lpad(number, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    return sum(F.substring(padded if i % 2 == 0 else doubled, i, 1).cast("int") for i in range(1, 21)) % 10 == 0


def accepted(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(?:0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits(match)) <= 19, passes_luhn(digits(match))).otherwise(False)
    return F.length(digits(match)).between(9, 15) if kind == "phone" else F.lit(True)


def span(start: Column, kind: Column, match: Column) -> Column:
    """Spans sort by start, then kind."""
    return F.struct(start.alias("start"), kind.cast("int").alias("kind"), (start + F.length(match)).alias("end"))


def base_spans(kind: str) -> Column:
    number, found = F.lit(KINDS.index(kind)), f"found_{kind}"
    each = F.transform(found, lambda m, i: F.struct(span(F.get(f"at_{kind}", i), number, m).alias("span"), accepted(kind, m).alias("ok")))
    return F.transform(F.filter(each, lambda s: s["ok"]), lambda s: s["span"])


def vote(yes: Column, no: Column | None = None) -> Column:
    """'y' for, 'n' against, '-' for no opinion."""
    votes = F.when(yes, "y")
    return (votes if no is None else votes.when(no, "n")).otherwise("-")


def described(match: Column, before: Column) -> Column:
    """A candidate as text: the number of its kind, three votes, and two traits. Null if it is none."""
    after_name = before.rlike(rf"(?i)(?:{CREDENTIAL_NAMES})\W{{0,5}}$")
    parts = {
        "credential": [vote(match.rlike(r"(?:[0-9]+[A-Za-z]+){3}"), ~match.rlike("[0-9][A-Za-z]+[0-9]")), vote(after_name),
                       vote(before.rlike(r"[=:]\s*[\"']?$"), before.rlike(r"[/.]$"))],
        "person": [vote(F.lit(False), match.rlike(r"(\p{L}+)\x20\1")), vote(F.substring_index(match, " ", 1).isin(GIVEN_NAMES)),
                   vote(before.rlike(rf"\b(?:(?:{TITLES})[.:]?|name is|dear|contact)\s$"))],
        "phone": [vote(match.rlike(r"^\(?0[1-9]|^\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}$"), match.rlike(r"^[0-9]{1,4}[/-][0-9]{1,2}[/-][0-9]{1,4}$")),
                  vote(match.rlike(FREE_AND_MOBILE)), vote(before.rlike(r"(?i)\b(?:tel|telefon|t[e\u00e9]l[e\u00e9]phone|phone|call|fax|mobile?|cell)\b[\s.:]*$"))],
    }
    traits = [F.least(F.floor(F.length(match) / 8), F.lit(9)).cast("string"), vote(before.rlike(r"\s$"), before == "")]

    def code(kind):
        return F.concat(F.lit(str(KINDS.index(kind))), *parts[kind], *traits)

    return (F.when(match.rlike(r"^\p{Lu}\p{Ll}+\x20"), code("person"))
            .when(match.rlike("[A-Za-z]"), code("credential"))
            .when(F.length(digits(match)).between(7, 11), code("phone")))


def candidates() -> Column:
    """What labelers voted on, as (span, code)."""
    def each(match, i):
        code = described(match, F.right(F.get("rest_other", i), F.lit(BEFORE)))
        return F.struct(span(F.get("at_other", i), F.left(code, F.lit(1)), match).alias("span"), code.alias("code"))

    return F.filter(F.transform("found_other", each), lambda c: c["code"].isNotNull())


#: Votes seen before any data, (for, against, none): those of spans that are personal data, and of others.
EXPECTED = {True: {"y": 8, "n": 0.5, "-": 6}, False: {"y": 0.5, "n": 4, "-": 12}}
#: Candidates seen before any data: personal data, and others.
EXPECTED_SPANS = {True: 1, False: 9}


def odds(rows: list[tuple[str, int]], chances: dict[str, float], fields: int) -> dict[str, float]:
    """The log odds that each pattern is personal data, its first ``fields`` codes being independent."""
    sums = {y: Counter() for y in (True, False)}
    totals = {y: EXPECTED_SPANS[y] + sum(n * (chances[c] if y else 1 - chances[c]) for c, n in rows) for y in sums}
    for code, n in rows:
        for y in sums:
            for field in enumerate(code[1:1 + fields]):
                sums[y][field] += n * (chances[code] if y else 1 - chances[code])

    def chance(y, field):
        seen = EXPECTED[y] if field[0] < 3 else {"": 12}
        return (sums[y][field] + seen.get(field[1], 1)) / (totals[y] - EXPECTED_SPANS[y] + sum(seen.values()))

    return {code: math.log(totals[True] / totals[False]) + sum(math.log(chance(True, f) / chance(False, f)) for f in enumerate(code[1:1 + fields]))
            for code, _ in rows}


def personal_codes(counts: dict[str, int], rounds: int = 50) -> list[str]:
    """The codes that are personal data, given how often each occurs in the corpus.

    For each kind, expectation-maximisation over the three votes gives every code a chance; a
    classifier over votes and traits is then fitted to these chances. Codes that no labeler
    voted for are never personal data.
    """
    found = []
    for kind in sorted({code[0] for code in counts}):
        rows = [(code, n) for code, n in sorted(counts.items()) if code[0] == kind]
        chances = {code: min(0.95, 0.01 + 0.45 * code[1:4].count("y")) for code, _ in rows}
        for _ in range(rounds):
            chances = {code: 1 / (1 + math.exp(-min(max(x, -30), 30))) for code, x in odds(rows, chances, 3).items()}
        found += [code for code, x in odds(rows, chances, 5).items() if x > 0 and "y" in code[1:4]]
    return found


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: counts by fixed rule, and all spans, in code points with exclusive ends.

    ``base`` lists what the fixed rules find, ``spans`` that and what the classifier adds, both
    as kind:start:end by start. A null text is empty. Every row is judged on its own, so
    repeated rows and rows without an id are kept as they are.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    placed = with_places(source, "text", BASE | {"other": CANDIDATE})
    base = F.array_sort(F.concat(*map(base_spans, BASE)))
    found = stored(compute_once(placed, base=base, others=candidates()).select("doc_id", "base", "others"), "personal-data")
    counts = found.select(F.explode("others.code").alias("code")).groupBy("code").count().collect()
    chosen = personal_codes({r["code"]: r["count"] for r in counts})
    added = F.transform(F.filter("others", lambda c: c["code"].isin(chosen)), lambda c: c["span"])
    added = F.filter(added, lambda s: ~F.exists(F.col("base"), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))

    def number(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    spans = found.select("doc_id", *map(number, BASE), "base", F.array_sort(F.concat("base", added)).alias("spans"))
    return spans.withColumns({"base": listed(F.col("base")), "spans": listed(F.col("spans"))})
