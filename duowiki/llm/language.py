"""Language identification in two steps: the language family first, then
one-versus-one linear support vector machines among its languages."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 2048
PER_LANGUAGE = 500
UNKNOWN = "und"

# Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk", "bs"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "bn", "mr", "ne", "pa", "gu", "ur"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}


def features(text: str) -> np.ndarray:
    """Hashed counts of the three-byte sequences of a whole text in lower
    case, as square roots scaled to length 1."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(21)
    x = np.sqrt(np.bincount(grams, minlength=FEATURES)).astype(np.float32)
    return x / max(np.linalg.norm(x), 1e-9)


def fit_svm(x: np.ndarray, positive: np.ndarray, steps: int = 150, decay: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes
    weighing alike, by accelerated gradient steps.  The last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead + ((share * y * slack) @ x - decay * ahead) / 2
        w, ahead = step, step + t / (t + 3) * (step - w)
    return w


@dataclass
class LanguageModel:
    families: list[list[str]] = field(default_factory=list)
    family_weights: np.ndarray | None = None
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1: how clearly the decisions
        that led to it were taken."""
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x, margin, languages = np.append(features(text), np.float32(1)), 2.0, self.families[0]
        if len(self.families) > 1:
            scores = self.family_weights @ x
            best = int(scores.argmax())
            margin, languages = float(scores[best] - np.delete(scores, best).max()), self.families[best]
        votes: Counter = Counter(dict.fromkeys(languages, 0.0))
        decided = {}
        for a, b in itertools.combinations(languages, 2):
            s = float(self.pairs[a, b] @ x)
            votes[a if s >= 0 else b] += 1 + min(abs(s), 1e3) * 1e-6  # ties go to the clearer votes
            decided[a, b] = s
        language = max(languages, key=votes.__getitem__)
        margin = min([margin, *(2 * (s if a == language else -s) for (a, b), s in decided.items() if language in (a, b))])
        return language, float(1 / (1 + np.exp(-2 * np.clip(margin, -10, 10))))


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from the texts of (doc_id, text, lang).

    About ``per_language`` documents of each language, chosen by a hash of
    their id, are turned into features by the executors; the model is fitted
    to those.  Each also lends a short and a very short passage, so that short
    texts are recognised.  Rows without a language or a letter teach nothing.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                middle = len(text) // 2
                for part in (text, text[middle:middle + 200], text[middle:middle + 40]):
                    if any(map(str.isalpha, part)):
                        rows.append((lang, features(part).astype(np.float16).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.binary()))],
                                             ["lang", "x"])

    labelled = labelled.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))  # one row per language
    chosen = (labelled.join(F.broadcast(sizes), "lang")
              .filter(F.pmod(F.xxhash64("doc_id"), F.col("n")) < per_language).select("lang", "text"))
    rows = sorted((r.lang, bytes(r.x)) for r in chosen.mapInArrow(examples, "lang string, x binary").collect())
    if not rows:
        return LanguageModel()
    langs = np.array([lang for lang, _ in rows])
    x = np.frombuffer(b"".join(x for _, x in rows), np.float16).reshape(-1, FEATURES).astype(np.float32)
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        groups.setdefault(_FAMILY.get(lang, f"only {lang}"), []).append(str(lang))
    families = list(groups.values())
    weights = np.array([fit_svm(x, np.isin(langs, f)) for f in families]) if len(families) > 1 else None
    pairs = {}
    for a, b in itertools.chain.from_iterable(itertools.combinations(f, 2) for f in families):
        of_pair = np.isin(langs, (a, b))
        pairs[a, b] = fit_svm(x[of_pair], langs[of_pair] == a)
    return LanguageModel(families, weights, pairs)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to ``docs``, judging by the whole text alone.
    ``und`` with score 0 stands for null texts and texts without a letter.
    Columns of ``docs`` that already have one of these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
                       + ["lang_pred string", "score double"])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*names, "lang_pred", "score"])

    return docs.mapInArrow(predicted, schema)
