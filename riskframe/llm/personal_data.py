"""Personal data in texts: fixed patterns, and secrets found by weak supervision.

E-mail and IP addresses, card and phone numbers follow patterns.  Secrets such
as passwords, tokens and access keys don't, so several weak labelers vote on
each string that could be one: a pattern of known key formats, a gazetteer of
words that announce a secret, and two looks at the context.
Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is and how likely each string is a secret.  From these a
final classifier learns which shapes of strings are secrets, so it also judges
strings on which no labeler speaks.

All work on texts is in Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import read_documents

KINDS = ("email", "ip", "card", "phone", "secret")
#: Possessive repeats and the look behind keep the search linear on long runs; the matches are the leftmost ones.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A string of 12 or more letters, digits and signs with a digit among them.
_CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"
_BYTE_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Formats of access keys that services publish.
_KEY_FORMATS = r"^(?:AKIA[0-9A-Z]{12,}|gh[pousr]_[0-9A-Za-z]{20,}|sk[-_][0-9A-Za-z_-]{16,}|xox[abprs]-[0-9A-Za-z-]{10,}|eyJ[0-9A-Za-z_-]{16,})$"
#: Words that announce a secret, in the languages of the corpus.
_ANNOUNCE = r"(?i)(?:password|passwd|pwd|passwort|kennwort|contraseña|clave|mot de passe|secret|token|api[ _-]?key|access[ _-]?key|bearer)[^A-Za-z0-9]*$"
CONTEXT = 24
#: Each labeler, with the most that it can be taken to vote for strings that are
#: no secrets.  Without these bounds the larger kind of secret would define all.
LABELERS = {"format": 0.001, "announced": 0.05, "assigned": 0.1, "mixed": 0.3}
ROUNDS = 50


def _matches(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """The matches whose value is to be kept: array of (start, end, value), in
    code points.  Splitting at the matches leaves the gaps, whose lengths give
    the places.  Only kept matches are gathered on the way, so a text full of
    others takes time in proportion to its length."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(keep(pair["value"]), F.concat(state["found"], F.array(match))).otherwise(state["found"]).alias("found"))

    pairs = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda state: state["found"])).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE_PART}(?:\.{_BYTE_PART}){{3}}$"),
            "card": F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False),
            "phone": F.length(digits).between(10, 15)}[kind]


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def with_pattern_spans(documents: DataFrame) -> DataFrame:
    """Add ``_text`` (a missing text is empty) and ``_base``, the spans (start,
    rank, end, kind) of the four fixed kinds in order of place and kind."""
    found = documents.withColumn("_text", F.coalesce("text", F.lit(""))).withColumns({f"_{k}": _matches(F.col("_text"), p, partial(_valid, k)) for k, p in _PATTERNS.items()})
    spans = [_spans(k, F.col(f"_{k}")) for k in _PATTERNS]
    return found.withColumn("_base", F.array_sort(F.concat(*spans))).drop(*(f"_{k}" for k in _PATTERNS))


#: Shapes of a candidate, each with the number of values it takes.
_SHAPES = {"length": 4, "letters": 4, "signs": 2}


def _candidates(rows: DataFrame) -> DataFrame:
    """Add ``_candidates``: strings outside the fixed kinds, with ``key``, one
    number that holds the labelers' votes and the shape."""
    def look(m: Column) -> Column:
        value = m["value"]
        before = F.substring(F.col("_text"), F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
        votes = (value.rlike(_KEY_FORMATS), before.rlike(_ANNOUNCE), before.rlike("[=:]\\s*[\"']?$"), value.rlike("(?:[A-Za-z]++[0-9]++){3}"))
        length, case = F.length(value), lambda pattern: value.rlike(pattern).cast("int")
        shape = {"length": (length >= 16).cast("int") + (length >= 24).cast("int") + (length >= 40).cast("int"),
                 "letters": case("[a-z]") + 2 * case("[A-Z]"), "signs": case("[+/_-]")}
        key = F.lit(0)
        for part, size in [*((v.cast("int"), 2) for v in votes), *((shape[k], n) for k, n in _SHAPES.items())]:
            key = key * size + part
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), key.alias("key"))

    free = lambda m: ~F.exists("_base", lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"]))
    return rows.withColumn("_found", _matches(F.col("_text"), _CANDIDATE, lambda value: F.lit(True))).withColumn("_candidates", F.transform(F.filter("_found", free), look)).drop("_found")


def _keys() -> dict[int, tuple[tuple[int, ...], tuple[int, ...]]]:
    """Votes and shape for each key."""
    return {k: (v[:len(LABELERS)], v[len(LABELERS):]) for k, v in enumerate(product(*[range(2)] * len(LABELERS), *(range(n) for n in _SHAPES.values())))}


def estimate_reliability(counts: dict[tuple[int, ...], float]) -> tuple[float, list[tuple[float, float]]]:
    """Share of secrets, and for each labeler how often it votes for a secret
    and for another string, from how often each combination of votes occurs."""
    share, rates = 0.5, [(0.7, min(0.1, most)) for most in LABELERS.values()]
    for _ in range(ROUNDS):
        weight = {v: n * _posterior(v, share, rates) for v, n in counts.items()}
        secret, total = sum(weight.values()), sum(counts.values())
        share = (secret + 1) / (total + 2)
        rates = [((sum(w for v, w in weight.items() if v[j]) + 0.7) / (secret + 1),
                  min(most, (sum(counts[v] - w for v, w in weight.items() if v[j]) + 0.1) / (total - secret + 1)))
                 for j, most in enumerate(LABELERS.values())]
    return share, rates


def _posterior(votes: tuple[int, ...], share: float, rates: list[tuple[float, float]]) -> float:
    odds = math.log(share / (1 - share)) + sum(math.log(a / b) if v else math.log((1 - a) / (1 - b)) for v, (a, b) in zip(votes, rates))
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def train_secret_classifier(rows: DataFrame) -> list[int]:
    """Keys that count as secrets.  The votes on all candidates give each a
    probability; weighed by these, the shapes of secrets and of other strings
    are counted, and both kinds of evidence decide on every possible key."""
    keys = _keys()
    # A key has at most 512 values, so this aggregate is small whatever the corpus.
    counts = {r.key: r.n for r in rows.select(F.explode("_candidates.key").alias("key")).groupBy("key").agg(F.count("*").alias("n")).collect()}
    votes: dict[tuple[int, ...], float] = {}
    for key, n in counts.items():
        votes[keys[key][0]] = votes.get(keys[key][0], 0) + n
    share, rates = estimate_reliability(votes)
    shapes = {(j, x): [1.0, 1.0] for j, n in enumerate(_SHAPES.values()) for x in range(n)}
    totals = [1.0, 1.0]
    for key, n in counts.items():
        p = _posterior(keys[key][0], share, rates)
        for side, weight in enumerate((n * p, n * (1 - p))):
            totals[side] += weight
            for j, x in enumerate(keys[key][1]):
                shapes[j, x][side] += weight

    def secret(v: tuple[int, ...], shape: tuple[int, ...]) -> bool:
        p = _posterior(v, share, rates)
        odds = math.log(max(p, 1e-12) / max(1 - p, 1e-12))
        return any(v) and odds + sum(math.log(shapes[j, x][0] / totals[0] * totals[1] / shapes[j, x][1]) for j, x in enumerate(shape)) > 0

    return [key for key, (v, shape) in keys.items() if secret(v, shape)]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with ``_text``, ``_base`` (see ``with_pattern_spans``) and
    ``_spans``, which also has the secrets that the classifier finds.

    Texts without personal data, and missing ones, have empty arrays.  Secrets
    never overlap a span of the fixed kinds; those may overlap each other."""
    rows = _candidates(with_pattern_spans(documents))
    secrets = train_secret_classifier(_candidates(with_pattern_spans(documents.select("text"))))
    chosen = F.filter("_candidates", lambda c: c["key"].isin(secrets) if secrets else F.lit(False))
    return rows.withColumn("_spans", F.array_sort(F.concat("_base", _spans("secret", chosen)))).drop("_candidates")


def masked_text(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] < state["at"], "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))


def _if_kind(kind: str, span: Column) -> Column:
    return F.when(span["kind"] == kind, 1)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Find personal data in all documents: the number of spans of each fixed
    kind, a digest of those, and the list of all spans."""
    found = find_personal_data(read_documents(spark, base).select("doc_id", "text"))
    counts = [F.size(F.array_compact(F.transform("_base", partial(_if_kind, k)))).cast("long").alias(f"n_{k}") for k in _PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed("_base"), 256).alias("base_sha256"), _listed("_spans").alias("spans"))
