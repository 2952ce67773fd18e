"""Personal data and credentials in texts, by rules and weak supervision.

E-mail and IP addresses, card numbers and international phone numbers have
strict forms and are always reported.  Other strings are candidates: values
assigned to a name, opaque keys, grouped numbers such as national phone or
identity numbers, and what the gazetteers know, persons by their given names
and addresses by their street words.  Nobody has labelled them, so several
labelers vote on each one: by its form, by the gazetteers, by cue words before
it and by its surroundings.  Expectation-maximisation estimates from their
agreement how reliable each labeler is and how likely each candidate is
private; a logistic classifier of the spans is trained on these probabilities
and decides.

Votes and features have few values, so the corpus reaches the driver as counts
of their combinations, and the classifier as the set of accepted ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.texts import return_memory
from adpulse.session import small_batches
from adpulse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("secret", "key", "number", "address", "person")

# Frequent given names in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """
    Alejandro Alexander Alice Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Ben Brian Camille Carlos
    Carmen Catherine Charles Charlotte Chloé Christian Christine Christopher Claire Claudia Daniel David Diego Dominique
    Eduardo Elena Elizabeth Emily Emma Eric Fernando Francisco Franz François Frank George Hans Heinrich Helen Henry
    Inés Isabel Jacques James Jane Javier Jean Jennifer Jessica Joachim Johann John Jorge Joseph José Juan Julia Julie
    Karen Karin Karl Katharina Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel Marc Maria Marie Mark Markus
    Martin Mary María Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivier Pablo Patricia Patrick Paul
    Pedro Peter Philippe Pierre Rafael Richard Robert Rosa Ruth Sabine Sandra Sarah Sofía Sophie Stefan Stephen Steven
    Susan Teresa Thomas Ursula Wolfgang
    """.split()
)
# Street words after a house number and a name, before a name, and at the end of a name.
STREETS_AFTER = "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Court|Square|Terrace"
STREETS_BEFORE = "[Cc]alle|[Aa]venida|[Pp]laza|[Pp]aseo|[Rr]ue|[Aa]venue|[Bb]oulevard|[Pp]lace|[Qq]uai"
STREETS_WITHIN = "straße|strasse|weg|platz|gasse|allee"
# Words that stand where a secret would, but are none.
STAND_INS = frozenset("disabled encrypted incorrect mandatory optional password placeholder protected redacted required undefined".split())

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: what fails at its start fails later as well.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATES = (
    ("secret", re.compile(r"(?<![A-Za-z_])[A-Za-z_ñ]{2,24} ?[=:] ?[\"']?([A-Za-z0-9+/_-]{8,})")),
    ("key", re.compile(r"(?<![A-Za-z0-9])((?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16,})")),
    ("number", re.compile(r"(?<![0-9A-Za-z.,+-])(\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,5}){1,4})(?![0-9A-Za-z,])")),
    (
        "address",
        re.compile(
            rf"\b([0-9]{{1,5}} (?:[A-Z][\w'-]{{1,30}} ){{1,3}}(?:{STREETS_AFTER})"
            rf"|(?:{STREETS_BEFORE}) (?:[\w'-]{{1,30}} ){{0,3}}[A-Z][\w'-]{{1,30}},? [0-9]{{1,4}}"
            rf"|[A-Z]\w{{1,30}}(?:{STREETS_WITHIN}) [0-9]{{1,4}})\b"
        ),
    ),
    ("person", re.compile(r"\b([A-Z][^\W\d_]+(?: [A-Z]\.)?(?:[ -][A-Z][^\W\d_]+){1,3})\b")),
)
SECRET, _, NUMBER, ADDRESS, PERSON = range(len(_CANDIDATES))
# What a text with a candidate of each kind contains; most texts lack it and are not searched.
_SIGNS = tuple(map(re.compile, ("[=:]", "[0-9]", "[0-9]", "[0-9]", "[A-Z]")))
_PASSWORD_CUES = re.compile(r"(?:pass(?:word|wd|wort|phrase)?|pwd|token|secret|contraseña)\W{0,5}$", re.I)
_PRIVATE_CUES = re.compile(
    r"(?:pass(?:word|wd|wort|phrase)?|pwd|token|secret|key|auth|contraseña|ssn|iban|konto|tel|phone|mobile|fax|telefon|teléfono|téléphone"
    r"|address|adresse|dirección|lives at|wohnhaft|domicilio|domicile"
    r"|\b(?:name|nombre|nom|contact|kontakt|contacto|patient|paciente|customer|kunde|cliente|client))\W{0,5}$",
    re.I,
)
_PUBLIC_CUES = re.compile(r"(?:version|page|isbn|issn|figure|table|date|order|release|seite|página)\W{0,5}$", re.I)
_STRICT = re.compile(r"[0-9a-f]{16,}|[A-Z0-9]{16,}|\(?[0-9]{3}\)?[ .-][0-9]{2,3}[ .-][0-9]{4}")
_DATE = re.compile(r"(?:19|20)[0-9]{2}[ .-][0-9]{2}(?:[ .-][0-9]{2})?|[0-9]{2}[ .-][0-9]{2}[ .-](?:19|20)[0-9]{2}")

# Characters within which other personal data count as near.
NEARBY = 80
LABELERS = 7
FEATURES = (len(MORE_KINDS), 3, 4, 2, 3, 2)

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all strict forms, in order; kinds count from 0."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() <= 37 and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _is_candidate(kind: int, text: str, start: int, end: int) -> bool:
    value = text[start:end]
    if kind == PERSON:
        return re.split("[ -]", value, maxsplit=1)[0] in GIVEN_NAMES
    if kind == NUMBER:
        return len(_digits(value)) >= 7
    if kind != SECRET or _digits(value):
        return True
    return value.lower() not in STAND_INS and bool(_PASSWORD_CUES.search(text[max(0, start - 24) : start]))


def _cue(before: str) -> int:
    return 2 if _PRIVATE_CUES.search(before) else 0 if _PUBLIC_CUES.search(before) else 1


def _votes(kind: int, text: str, start: int, end: int, near: bool) -> list[int]:
    """One vote per labeler: 2 private, 0 public, 1 abstains."""
    value, before = text[start:end], text[max(0, start - 24) : start]
    known = kind in (ADDRESS, PERSON)
    varied = len(set(value)) / min(len(value), 16)
    cue = _cue(before)
    return [
        2 if _STRICT.fullmatch(value) else 1,
        2 if known else 1,
        # Most persons that a text just mentions are no secret.
        0 if kind == PERSON and cue == 1 else cue,
        2 if before.rstrip("\"' ")[-1:] in ("=", ":") else 1,
        1 if known else 2 if varied >= 0.5 else 0 if varied < 0.25 else 1,
        0 if _DATE.fullmatch(value) or kind < ADDRESS and 0 < len(_digits(value)) < 5 else 1,
        2 if near else 0 if kind == PERSON else 1,
    ]


def _features(kind: int, text: str, start: int, end: int, near: bool) -> list[int]:
    value = text[start:end]
    length = 0 if end - start < 12 else 1 if end - start < 20 else 2
    letters = 2 * any("A" <= c <= "Z" for c in value) + any("a" <= c <= "z" for c in value)
    assigned = text[max(0, start - 1) : start] in ("=", '"', "'", ":")
    return [kind, length, letters, int(assigned), _cue(text[max(0, start - 24) : start]), int(near)]


def candidate_spans(text: str, taken: list[Span]) -> list[tuple[Span, int]]:
    """Candidates clear of ``taken`` and of each other, each with the code of its votes and features."""
    found: list[tuple[Span, int]] = []
    # One byte per character: 1 if a span covers it.  Work stays in proportion to the text.
    strict = bytearray(len(text))
    for start, _, end in taken:
        strict[start:end] = b"\1" * (end - start)
    busy = bytearray(strict)
    for kind, (_, pattern) in enumerate(_CANDIDATES):
        for m in pattern.finditer(text) if _SIGNS[kind].search(text) else ():
            start, end = m.span(1)
            if busy.find(1, start, end) >= 0 or not _is_candidate(kind, text, start, end):
                continue
            near = strict.find(1, max(0, start - NEARBY), end + NEARBY) >= 0
            values = _votes(kind, text, start, end, near) + _features(kind, text, start, end, near)
            found.append(((start, len(KINDS) + kind, end), int(np.ravel_multi_index(values, (3,) * LABELERS + FEATURES))))
            busy[start:end] = b"\1" * (end - start)
    return found


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[str, list[Span], list[tuple[Span, int]]]]]]:
    mark = re.compile("[0-9@]")
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part, found = batch.slice(k, 500), []
            for text in part["text"].to_pylist():
                text = text or ""
                strict = strict_spans(text) if mark.search(text) else []
                found.append((text, strict, candidate_spans(text, strict)))
            yield part, found
    return_memory()


def estimate_privacy(votes: np.ndarray, seen: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that candidates with these votes are private (Dawid-Skene with two classes).

    A labeler's chances of each vote start in favour of what the vote says
    and keep a few pseudo-counts of it, so that the classes can't swap.
    """
    start = np.array([[0.6, 0.3, 0.1], [0.1, 0.3, 0.6]])
    chance, private = np.repeat(start[:, None], votes.shape[1], 1), 0.5
    for _ in range(rounds):
        odds = np.log([1 - private, private])[:, None] + sum(np.log(chance[:, j, votes[:, j]]) for j in range(votes.shape[1]))
        posterior = 1 / (1 + np.exp(odds[0] - odds[1]))
        weight = np.stack([1 - posterior, posterior]) * seen
        private = (weight[1].sum() + 5) / (seen.sum() + 10)
        for j in range(votes.shape[1]):
            counts = np.stack([np.bincount(votes[:, j], w, 3) for w in weight]) + 10 * start
            chance[:, j] = counts / counts.sum(1, keepdims=True)
    return posterior


def _design(features: np.ndarray) -> np.ndarray:
    columns = [np.ones(len(features))]
    for j, size in enumerate(FEATURES):
        columns += [features[:, j] == v for v in range(1, size)]
    return np.stack(columns, 1).astype(float)


def fit_classifier(features: np.ndarray, target: np.ndarray, seen: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic classifier for probabilities ``target``, with a small ridge penalty."""
    x, w = _design(features), np.zeros(_design(features[:0]).shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (seen * (target - p)) - w
        w = w + np.linalg.solve((x * (seen * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return w


@dataclass
class SpanModel:
    """Weights of the span classifier."""

    weights: np.ndarray

    def accepts(self) -> np.ndarray:
        """Whether spans with each combination of features are private."""
        every = np.stack(np.unravel_index(np.arange(np.prod(FEATURES)), FEATURES), 1)
        return _design(every) @ self.weights > 0


def learn_spans(docs: DataFrame) -> SpanModel:
    """Train the span classifier on the candidates of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _texts(batches):
            codes, seen = np.unique([c for *_, more in found for _, c in more], return_counts=True)
            yield pa.record_batch({"code": pa.array(codes.astype(np.int64)), "seen": pa.array(seen)})

    counts = docs.select("text").mapInArrow(count, "code long, seen long").groupBy("code").agg(F.sum("seen").alias("seen"))
    with small_batches(docs.sparkSession):
        counts = counts.toArrow()
    codes, seen = counts["code"].to_numpy(), counts["seen"].to_numpy()
    values = np.stack(np.unravel_index(codes, (3,) * LABELERS + FEATURES), 1)
    if not len(codes):
        return SpanModel(np.zeros(_design(values[:, LABELERS:]).shape[1]))
    return SpanModel(fit_classifier(values[:, LABELERS:], estimate_privacy(values[:, :LABELERS], seen), seen))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{(KINDS + MORE_KINDS)[kind]}:{start}:{end}" for start, kind, end in spans)


def _with_spans(docs: DataFrame, model: SpanModel, names: dict[str, str], values: Callable) -> DataFrame:
    accepts = model.accepts()
    kept = [c for c in docs.columns if c not in names]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _texts(batches):
            rows = []
            for text, strict, more in found:
                rows.append(values(text, strict, sorted(strict + [s for s, c in more if accepts[c % len(accepts)]])))
            columns = dict(zip(kept, part.select(kept).columns, strict=True))
            for k, (name, kind) in enumerate(names.items()):
                columns[name] = pa.array([r[k] for r in rows], pa.int64() if kind == "long" else pa.string())
            yield pa.record_batch(columns)

    empty = {n: F.lit(None).cast(kind) for n, kind in names.items()}
    return docs.mapInArrow(find, docs.select(kept).withColumns(empty).schema)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the number of spans of each strict kind, ``strict``, ``spans`` and their number ``n_spans`` to ``docs``.

    ``strict`` and ``spans`` list ``kind:start:end`` in order of start, in characters, the end
    exclusive; ``spans`` has the accepted candidates as well.  A null text
    has no spans.
    """

    def values(text: str, strict: list[Span], spans: list[Span]) -> list:
        return [*(sum(s[1] == k for s in strict) for k in range(len(KINDS))), _listed(strict), _listed(spans), len(spans)]

    names = {f"n_{k}": "long" for k in KINDS} | {"strict": "string", "spans": "string", "n_spans": "long"}
    return _with_spans(docs, model, names, values)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets; null stays null."""

    def values(text: str, strict: list[Span], spans: list[Span]) -> list:
        out, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                out += [text[done:start], f"<{(KINDS + MORE_KINDS)[kind]}>"]
            done = max(done, end)
        return ["".join(out) + text[done:]]

    clean = _with_spans(docs.withColumn("_null", F.col("text").isNull()).withColumn("_text", F.lit("")), model, {"_text": "string"}, values)
    return clean.select(*[F.when(~F.col("_null"), F.col("_text")).alias("text") if c == "text" else c for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_spans(docs))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("strict", 256).alias("base_sha256"), "spans", "n_spans")
