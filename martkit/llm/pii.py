"""Personal data in text, found by labelers that vote and a classifier that learns from the votes.

Strict patterns find the base spans: e-mail addresses, IP addresses, payment cards and
international phone numbers. Looser patterns add candidates, such as national phone numbers and
disguised addresses. Labelers then vote on every candidate by its pattern, by lists of known
domains and codes, by the words before it and by what it touches. Nobody labels any data:
expectation-maximisation estimates how reliable each labeler is from how often they agree over
the whole corpus. It needs only the counts of the vote patterns, which are few. A logistic
classifier over the spans' features learns the resulting probabilities and decides about the
candidates. Base spans always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.wordhash import mixed
from martkit.session import cut_lineage
from martkit.sources.files import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run without a match is left at once: trying its later digits would take quadratic time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NATIONAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")
DISGUISED_EMAIL = re.compile(
    r"(?i)\b[a-z0-9_%+-][a-z0-9._%+-]{0,63} ?[(\[] ?at ?[)\]] ?[a-z0-9-]{1,63}(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[a-z0-9-]{2,63})+"
)
ANY_SIGN = re.compile(r"[0-9@]|[(\[] ?[aA][tT] ?[)\]]")

#: Top-level domains in wide use.
DOMAINS = frozenset("com org net edu gov io info biz us uk de fr es it nl ch at be eu ca au jp cn in br mx".split())
#: Words before a span that speak for personal data, and words that speak against it.
CUES = re.compile(
    r"(?i)\b(?:phone|call|tel|telephone|mobile|cell|fax|contact|e-?mail|mail|write|reach|card|visa|mastercard|ip|address"
    r"|telefon|anruf|handy|kontakt|karte|téléphone|appel|courriel|carte|teléfono|llam\w+|correo|tarjeta)\b\W*$"
)
COUNTER_CUES = re.compile(
    r"(?i)\b(?:version|release|isbn|issn|doi|order|invoice|serial|part|model|page|section|chapter|equation|figure|price)\b\W*$"
)
CONTEXT_CHARS = 24
FEATURE_BITS = 14
#: Candidates that the span classifier is fitted on.
FIT_ROWS = 20_000


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``, which is far quicker than trying every word as a local part."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the strict patterns, leftmost and without overlaps within a kind, in text order."""
    found = [("email", *span) for span in _emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def loose_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further candidates that do not overlap a taken span."""
    found = [("phone", *m.span()) for m in NATIONAL_PHONE.finditer(text)]
    found += [("email", *m.span()) for m in DISGUISED_EMAIL.finditer(text)]
    starts, ends = np.array([s for _, s, _ in taken]), np.array([e for _, _, e in taken])
    return [span for span in found if not ((starts < span[2]) & (ends > span[1])).any()]


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> list[int]:
    """One vote per labeler: 2 for personal data, 0 against, 1 without an opinion."""
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    known = 1
    if kind == "email":
        known = 2 if re.split(r"[^A-Za-z]+", span.rstrip(")]"))[-1].lower() in DOMAINS else 0
    elif kind == "ip":
        known = 0 if span.startswith(("0.", "127.", "255.")) else 2
    elif kind == "phone":
        known = 0 if re.search(r"^\+0|(\d)\1{6}", span) else 1
    touches = text[start - 1 : start] + text[end : end + 1]
    return [
        2 if strict else 1,
        known,
        2 if CUES.search(before) else 0 if COUNTER_CUES.search(before) else 1,
        0 if re.search(r"[\w/=#]", touches) else 1,
        2 if re.search(r"[()\s-]", span) and kind == "phone" else 1,
    ]


def span_features(text: str, kind: str, start: int, end: int) -> list[int]:
    """Hashed features: the kind, the span's shape and its parts, and the words around it."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", text[start:end]))
    around = text[max(0, start - CONTEXT_CHARS) : start].lower().split()[-2:] + text[end : end + 12].lower().split()[:1]
    parts = [kind, f"{kind} {shape[:24]}", *(f"{kind} {shape[i : i + 3]}" for i in range(min(len(shape), 24) - 2))]
    codes = [int.from_bytes(p.encode()[:24].ljust(24, b"\0"), "little") % (2**61 - 1) for p in parts + [f"~{w}" for w in around]]
    return sorted(set((mixed(np.array(codes, dtype=np.uint64)) >> np.uint64(64 - FEATURE_BITS)).tolist()))


SPANS = "array<struct<kind: string, start: bigint, end: bigint, base: boolean, votes: int, features: array<int>>>"


def candidate_spans(text: Column) -> Column:
    """All candidates of each whole text in text order, with their votes as one number and their features."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            spans = []
            if text and ANY_SIGN.search(text):
                strict = base_spans(text)
                known = set(strict)
                for span in sorted(strict + loose_spans(text, strict), key=lambda s: (s[1], KINDS.index(s[0]))):
                    code = 0
                    for vote in votes(text, *span, span in known):
                        code = 3 * code + vote
                    kind, start, end = span
                    features = span_features(text, *span)
                    spans.append(
                        {"kind": kind, "start": start, "end": end, "base": span in known, "votes": code, "features": features}
                    )
            rows.append(spans)
        member = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_(), "votes": pa.int32()}
        return pa.array(rows, pa.list_(pa.struct([*member.items(), ("features", pa.list_(pa.int32()))])))

    return find(text)


LABELERS = 5


def vote_probabilities(patterns: pd.DataFrame, rounds: int = 50) -> np.ndarray:
    """For each row ``(votes, n)`` the probability of personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth. For each, the rates of its three votes are
    estimated for true and for false candidates, starting from the belief that votes are mostly right.
    """
    votes_by_labeler = np.stack([patterns["votes"].to_numpy() // 3**i % 3 for i in reversed(range(LABELERS))], axis=1)
    count = patterns["n"].to_numpy(dtype=float)
    belief = np.clip(0.5 + 0.2 * (votes_by_labeler - 1).sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for weight in (count * (1 - belief), count * belief):
            rates = np.stack([np.bincount(v, weight, minlength=3) + 1.0 for v in votes_by_labeler.T])
            rates /= rates.sum(axis=1, keepdims=True)
            prior = (weight.sum() + 1) / (count.sum() + 2)
            logs.append(np.log(prior) + np.log(rates[np.arange(LABELERS), votes_by_labeler]).sum(axis=1))
        belief = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return belief


def fit_spans(features: list[np.ndarray], targets: np.ndarray, epochs: int = 5) -> np.ndarray:
    """Weights of a logistic classifier that predicts the probabilities ``targets``; the last one is the bias."""
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    random = np.random.default_rng(7)
    for epoch in range(epochs):
        for row in random.permutation(len(features)):
            active = np.append(features[row], 1 << FEATURE_BITS)
            error = 1 / (1 + np.exp(-np.clip(weights[active].sum(), -30, 30))) - targets[row]
            weights[active] -= 0.2 / (1 + epoch) * error
    return weights


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every document; ``spans`` has the ``kind``, ``start``, ``end`` and ``base`` of each finding.

    Positions count characters and ``end`` is exclusive. NULL and empty texts have no spans; repeated
    rows and missing identifiers give a row each. The classifier is fitted on at most ``FIT_ROWS``
    candidates, picked by hash; votes are counted over all of them.
    """
    found = cut_lineage(documents.select(F.col(id_col).alias("id"), candidate_spans(F.col(text_col)).alias("spans")))
    spans = found.select("id", F.explode("spans").alias("span")).select("id", "span.*")
    patterns = spans.groupBy("votes").count().withColumnRenamed("count", "n").orderBy("votes").toPandas()
    probability = dict(zip(patterns["votes"], vote_probabilities(patterns)))
    pick = F.xxhash64(F.col("id").cast("string"), "start", "kind")
    sample = spans.orderBy(pick, "id", "start", "end").limit(FIT_ROWS).select("votes", "features").toPandas()
    targets = sample["votes"].map(probability).to_numpy(dtype=float)
    weights = fit_spans([np.asarray(f, dtype=np.int64) for f in sample["features"]], targets)

    @F.arrow_udf("array<boolean>")
    def accept(features: pa.Array) -> pa.Array:
        rows = [[bool(weights[f].sum() + weights[-1] > 0) for f in row] for row in features.to_pylist()]
        return pa.array(rows, pa.list_(pa.bool_()))

    judged = found.withColumn("accepted", accept(F.col("spans.features")))
    kept = F.filter("spans", lambda span, i: span["base"] | F.get("accepted", i))
    plain = F.transform(kept, lambda s: F.struct(*(s[name].alias(name) for name in ("kind", "start", "end", "base"))))
    return judged.select("id", plain.alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of base spans of each kind, a digest of them, and all spans found."""
    base = F.filter("spans", lambda span: span["base"])
    kinds = F.transform(base, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )
