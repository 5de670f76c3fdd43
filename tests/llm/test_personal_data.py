"""Pattern spans equal a plain search; secrets are learnt from weak votes."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from riskframe.llm import personal_data as pd

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x or 0) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(found))


def test_pattern_spans_equal_plain_search(spark):
    rng = random.Random(8)
    # All addresses and numbers are made up.
    parts = ["joe.b@mail.example.com", "a@b.c_d@e.org", "x@y", "10.0.0.1", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 010-9999", "+49 30 1234567 ", "+1", "5500000000000004", "é🙂", ".", " ", "-", "@", "007.01.1.2", "word", "\n", "12", "+"]
    texts = [None, "", "a" * 60_000, "1" * 30_000, "a@b" + ".c" * 20_000, "+1" + "(" * 9000, *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(500))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(pd.with_pattern_spans(frame).select("doc_id", pd._listed("_base")).collect())
    for k, text in enumerate(texts):
        if text is None or len(text) < 1000 or text[0] == "1":
            assert got[k] == plain_spans(text), text
    assert got[2] == "" and got[4] == "email:0:40003" and got[5] == ""


def test_a_text_full_of_numbers(spark):
    """A made-up table of 200,000 numbers with one card number among them."""
    text = "\n".join(f"{k % 977}\t{k % 89}.5" for k in range(100_000)) + "\n4111 1111 1111 1111\n"
    begin = time.perf_counter()
    row = spark.createDataFrame([(text,)], "text string").transform(pd.with_pattern_spans).select(pd._listed("_base")).first()
    assert row[0] == f"card:{len(text) - 20}:{len(text) - 1}" and time.perf_counter() - begin < 60


def test_secrets_are_found_and_ordinary_strings_left(spark):
    rng = random.Random(9)
    hexes = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    # Made-up credentials and harmless strings.
    secret = [f'token = "{hexes(40)}" end' for _ in range(40)] + [f"password={hexes(18)} end" for _ in range(40)] + [
        "key AKIA" + "".join(rng.choices("ABCDEFGH234567", k=16)) for _ in range(20)]
    plain = [f"see chapter-number-{k} there" for k in range(100)] + ["1234567890123456 no card", "mail joe@example.com", None, ""]
    frame = spark.createDataFrame([(None if k == 3 else k, t, "x") for k, t in enumerate(secret + plain)], "doc_id long, text string, kind string")
    rows = pd.find_personal_data(frame).withColumn("masked", pd.masked_text(F.col("_text"), F.col("_spans"))).collect()
    by_text = {r.text: r for r in rows}
    assert len(rows) == len(secret + plain)
    assert all([s.kind for s in by_text[t]._spans] == ["secret"] and "[SECRET]" in by_text[t].masked for t in secret)
    assert not any(s.kind == "secret" for t in plain for s in by_text[t]._spans)
    assert by_text["mail joe@example.com"].masked == "mail [EMAIL]" and by_text[secret[41]].masked == "password=[SECRET] end"
    assert pd.find_personal_data(frame.limit(0)).count() == 0


def test_masking_of_overlapping_spans(spark):
    # A made-up number that is both a card and a phone number.
    frame = spark.createDataFrame([(1, "é call +4111 1111 1111 1111 or a@b.cc now")], "doc_id long, text string")
    row = pd.with_pattern_spans(frame).select(pd.masked_text(F.col("_text"), F.col("_base")).alias("m"), "_base").first()
    assert row.m in ("é call [PHONE] or [EMAIL] now", "é call +[CARD] or [EMAIL] now"), row
