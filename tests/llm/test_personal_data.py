"""Personal data by fixed rules against plain Python, and what the classifier adds. All data is made up."""

import random
import re

from parkflow.llm.personal_data import find_personal_data, personal_codes, running
from pyspark.sql import functions as F

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(number):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def expected(text):
    found = []
    for rank, (kind, rule) in enumerate(RULES.items()):
        for m in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                  "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if ok:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(f[2] for f in sorted(found))


def test_fixed_rules(spark, docs, no_docs):
    rng = random.Random(5)
    parts = ["a.b+c@mail.example", "x@y@z.example.org", "@", "1.2.3.4", "255.1.1.256", "001.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "4111  1111", "+1 (555) 123-4567", "+49-30-1234", "++12 345 678 90", "日本𝒳", "é", " ", " ", "\n", ".", "-", "%", "_", "(", "12", "3", "a@b.c._x@d.e"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(400)]
    texts += [None, "", "9" * 20000, "4111111111111111," * 700, "a" * 300000, "1.2" * 3000, "-" * 100000 + "@b.c"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    # The plain rules would take minutes on a very long run of letters.
    assert {r.doc_id: r.base for r in rows} == {i: expected("" if t == "a" * 300000 else t) for i, t in enumerate(texts)}
    assert all(r.n_email + r.n_ip + r.n_card + r.n_phone == len([s for s in r.base.split(",") if s]) for r in rows)
    assert find_personal_data(docs).count() == docs.count() and find_personal_data(no_docs).count() == 0


def test_running_sums(spark):
    for n in (0, 1, 255, 256, 257, 1000):
        steps = spark.range(1).select(F.array_sort(F.sequence(F.lit(1).cast("long"), F.lit(n).cast("long"))).alias("s") if n else F.array().cast("array<long>").alias("s"))
        assert steps.select(running(F.col("s"))).first()[0] == [i * (i + 1) // 2 for i in range(1, n + 1)]


def test_labelers_find_what_rules_do_not(spark):
    plain = [f"The river was calm in spring. Green Hills were seen {i} times. Order AB12345678901234567 left." for i in range(60)]
    telling = [('my token = "9f8e7d6c5b4a39281706f5e4"', 'credential'), ("Dear Maria Lopez, thank you", "person"), ("phone: 030 1234567 please", "phone")] * 12
    docs = spark.createDataFrame(list(enumerate(plain + [t for t, _ in telling])), "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert not any(rows[i] for i in range(len(plain)))
    for i, (text, kind) in enumerate(telling):
        found = re.fullmatch(r"(\w+):(\d+):(\d+)", rows[len(plain) + i])
        assert found and found[1] == kind
        assert text[int(found[2]):int(found[3])] in ("9f8e7d6c5b4a39281706f5e4", "Maria Lopez", "030 1234567")
    assert personal_codes({}) == [] and personal_codes({"4---2-": 5}) == []
