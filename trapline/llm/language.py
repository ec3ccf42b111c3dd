"""Language identification in two steps: the family first, then the language.

Closely related languages share most letter groups, so one flat classifier
spends its capacity on telling distant languages apart.  Here linear support
vector machines first choose the language family, and others, trained only on
the languages of that family, choose the language.  Both steps decide one
versus one: a machine for each pair, and the side with the best votes wins.

Features are the square roots of hashed counts of one, two and three letters
(bytes) in a row, over the whole text, scaled to unit length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 2048
PIECE = 1 << 20  # bytes turned to features at once
LETTER = re.compile(r"[^\W\d_]")

# ISO 639-1 codes by family.  A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "da de en is nb nl nn no sv".split(),
    "romance": "ca es fr gl it oc pt ro".split(),
    "slavic": "be bg cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tr tt uz".split(),
    "iranian": "fa ku ps tg".split(),
    "indic": "bn gu hi mr ne pa ur".split(),
    "dravidian": "kn ml ta te".split(),
    "semitic": "am ar he mt".split(),
    "malayic": "id ms".split(),
}
_FAMILY_OF = {code: name for name, codes in FAMILIES.items() for code in codes}
# Everything in ASCII that is not a letter separates words.
_SPACED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def features(text: str) -> np.ndarray:
    """The letter-group vector of a whole text, with a constant last entry."""
    data = b" " + text.lower().encode("utf-8", "surrogatepass").translate(_SPACED) + b" "
    counts = np.zeros(DIMENSIONS, np.int64)
    for i in range(0, len(data), PIECE):
        b = np.frombuffer(data, np.uint8, min(PIECE + 2, len(data) - i), i).astype(np.uint32)
        two = b[:-1] * np.uint32(257) + b[1:]
        three = two[:-1] * np.uint32(257) + b[2:]
        for h in (b[:PIECE], two[:PIECE] + np.uint32(1 << 20), three[:PIECE]):
            counts += np.bincount((h * np.uint32(2654435761)) >> np.uint32(21), minlength=DIMENSIONS)
    v = np.sqrt(counts)
    return np.append(v / np.linalg.norm(v), 1.0).astype(np.float32)


def _support_vectors(x: np.ndarray, side: np.ndarray, cost: float = 10.0, passes: int = 15) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by dual coordinate
    descent (Hsieh et al. 2008); ``side`` is +1 or -1."""
    w, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    curve = 1 / (2 * cost)
    q = np.einsum("ij,ij->i", x, x) + curve
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            slope = side[i] * (x[i] @ w) - 1 + curve * alpha[i]
            new = max(0.0, alpha[i] - slope / q[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * side[i] * x[i]
                alpha[i] = new
    return w


@dataclass
class PairwiseMachines:
    """One linear machine for each pair of classes."""
    classes: list[str]
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseMachines:
        classes = sorted(set(labels))
        weights = [_support_vectors(x[rows := np.isin(labels, pair)],
                                    np.where(labels[rows] == pair[0], 1.0, -1.0))
                   for pair in combinations(classes, 2)]
        return cls(classes, np.array(weights) if weights else None)

    def choose(self, x: np.ndarray) -> tuple[str, float]:
        """The class with the best mean vote, and that vote (0 to 1)."""
        if self.weights is None:
            return self.classes[0], 1.0
        first = 1 / (1 + np.exp(-4 * np.clip(self.weights @ x, -50, 50)))
        votes = np.zeros(len(self.classes))
        for (a, b), p in zip(combinations(range(len(votes)), 2), first):
            votes[a] += p
            votes[b] += 1 - p
        best = int(votes.argmax())
        return self.classes[best], float(votes[best] / (len(votes) - 1))


@dataclass
class LanguageModel:
    families: PairwiseMachines | None = None
    languages: dict[str, PairwiseMachines] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        if self.families is None or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        x = features(text)
        family, sure = self.families.choose(x)
        language, surer = self.languages[family].choose(x)
        return language, sure * surer


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; null for null texts."""
    return text.rlike(r"\p{L}")


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       rows_per_language: int = 500, min_rows: int = 3) -> LanguageModel:
    """Train on a random sample of about ``rows_per_language`` texts for each
    language that has ``min_rows`` labelled texts with letters.

    The driver gets one feature vector for each sampled text, not the text.
    Rows with a null text or language are not used.  Without any labelled
    rows the model answers ``und`` for every text.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l")) \
        .where(has_letter(F.col("t")) & F.col("l").isNotNull())
    sizes = {r["l"]: r["count"] for r in rows.groupBy("l").count().where(F.col("count") >= min_rows).collect()}
    if not sizes:
        return LanguageModel()

    @F.pandas_udf("binary")
    def vector(texts):
        return texts.map(lambda t: features(t).tobytes())
    sample = rows.sampleBy("l", {k: min(1.0, rows_per_language / n) for k, n in sizes.items()}, seed=7)
    got = sample.select("l", vector("t").alias("v")).collect()
    x = np.array([np.frombuffer(r["v"], np.float32) for r in got])
    labels = np.array([r["l"] for r in got])
    family = np.array([_FAMILY_OF.get(code, code) for code in labels])
    return LanguageModel(
        PairwiseMachines.fit(x, family),
        {f: PairwiseMachines.fit(x[family == f], labels[family == f]) for f in sorted(set(family))})


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, higher: surer).

    ``lang_pred`` is a language the model has learned, or ``und`` with score 0
    for null texts and texts without a letter.  Columns of these two names are
    replaced; all others stay.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict(F.col(text)).alias("_found")) \
        .select(*kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
