"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its byte bigrams and trigrams, hashed into a fixed
number of places and scaled to length one. Each language's training vectors are clustered,
so that prose, lists and other styles get centroids of their own. A text gets the language
of the centroid with the highest cosine, and is rejected if even that one is too far away.
How far that is follows from the training texts: one half of them is scored by centroids of
the other, and the limit lies below almost all of these scores. Short texts have few n-grams
and lower cosines in any language, so their limit is lower.

Training reads at most about ``TRAINING_ROWS`` labelled texts, shared equally between the
languages and chosen by a hash of their ids; everything else covers all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpath.llm.tables import utf8

TRAINING_ROWS = 4_000
CENTROIDS = 4
PLACES = 4_096

# Cosine below which a text belongs to no known language, if there are fewer than ``SCORED``
# training texts to set the limit by. Otherwise it is ``MARGIN`` times the score that all but
# a thousandth of them reach.
NEAREST = 0.05
SCORED = 200
MARGIN = 0.6

# Different n-grams from which a text's cosine is taken as it is.
FULL = 256

# A-Z become a-z; other ASCII characters but letters separate words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _places(grams: np.ndarray, factor: int) -> np.ndarray:
    return (grams * np.uint32(factor)) >> np.uint32(32 - PLACES.bit_length() + 1)


def frequencies(texts: list[bytes]) -> np.ndarray:
    """Damped n-gram counts of each text, one row of ``PLACES`` numbers each."""
    out = np.zeros((len(texts), PLACES), np.float32)
    for row, text in zip(out, texts):
        a = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
        pairs = a[:-1] | a[1:] << np.uint32(8)
        row += np.bincount(_places(pairs, 0x9E3779B1), minlength=PLACES)
        if len(a) > 2:
            row += np.bincount(_places(pairs[:-1] | a[2:] << np.uint32(16), 0x85EBCA6B), minlength=PLACES)
    return np.log1p(out, out=out)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _fullness(found: np.ndarray) -> np.ndarray:
    """The part of the limit that applies to texts with these n-gram counts."""
    return np.sqrt(np.minimum(np.count_nonzero(found, axis=1) / FULL, 1))


def _clustered(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from vectors far apart."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.concatenate([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()][None]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([
            vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)
        ]))
    return centres


def _limit(unit: np.ndarray, langs: np.ndarray, full: np.ndarray, centroids: int) -> float:
    """The cosine that a full text must reach, from scores of texts that their centroids didn't learn."""
    if len(unit) < SCORED:
        return NEAREST
    half = np.random.default_rng(0).permutation(len(unit)) % 2 == 0
    scores = []
    for learned in (half, ~half):
        centres = [_clustered(unit[learned & (langs == lang)], centroids) for lang in np.unique(langs[learned])]
        scores.append((unit[~learned] @ np.concatenate(centres).T).max(axis=1) / np.maximum(full[~learned], 1e-9))
    return max(NEAREST, MARGIN * float(np.quantile(np.concatenate(scores), 0.001)))


@dataclass
class Languages:
    """A fitted classifier: inverse document frequencies and labelled centroids."""

    weights: np.ndarray
    centroids: np.ndarray
    labels: list[str]
    limit: float = NEAREST

    def nearest(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The closest centroid's language, its cosine and the text's ``_fullness`` for each text."""
        labels, scores, full = [], [np.zeros(0)], [np.zeros(0)]
        for i in range(0, len(texts), 256):
            found = frequencies(texts[i:i + 256])
            cosines = _unit(found * self.weights) @ self.centroids.T
            labels += [self.labels[j] for j in cosines.argmax(axis=1)]
            scores.append(cosines.max(axis=1))
            full.append(_fullness(found))
        return labels, np.clip(np.concatenate(scores), 0, 1), np.concatenate(full)


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS, centroids: int = CENTROIDS) -> Languages | None:
    """Learn from ``labelled(doc_id, text, lang)``; None if it has no text with a language.

    Rows with a null text or language teach nothing.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    each = rows / len(counts)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    draw = F.pmod(F.xxhash64(F.lit("training"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = usable.where(draw < share[F.col("lang")]).select("lang", utf8("text").alias("bytes"))

    def vectors(batches):
        for batch in batches:
            yield pd.DataFrame({
                "lang": batch["lang"], "vector": [v.tobytes() for v in frequencies(list(batch["bytes"]))]
            })

    found = sample.mapInPandas(vectors, "lang string, vector binary").toPandas()
    found = found.sort_values(["lang", "vector"])
    if found.empty:
        return fit(labelled, 10 * rows, centroids)
    matrix = np.stack([np.frombuffer(v, np.float32) for v in found["vector"]])
    weights = (np.log((1 + len(matrix)) / (1 + (matrix > 0).sum(axis=0))) + 1).astype(np.float32)
    unit = _unit(matrix * weights)
    parts = {lang: _clustered(unit[(found["lang"] == lang).to_numpy()], centroids) for lang in found["lang"].unique()}
    limit = _limit(unit, found["lang"].to_numpy(str), _fullness(matrix), centroids)
    return Languages(weights, np.concatenate(list(parts.values())), [x for x, c in parts.items() for _ in c], limit)


def identify(languages: Languages | None, text: str = "text", nearest: float | None = None) -> Column:
    """Column ``struct(lang, score, accepted)`` with the language of the ``text`` column.

    Texts that are null or have no letter get ``und`` and score 0 and are rejected, as is
    every text when there was nothing to learn from. Other texts get the nearest language
    and its cosine, and are rejected if that is below ``nearest``, by default the fitted limit;
    for short texts it is lower.
    """
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if languages is None:
        return unknown

    limit = languages.limit if nearest is None else nearest

    @F.pandas_udf("struct<lang:string,score:double,accepted:boolean>")
    def closest(texts: pd.Series) -> pd.DataFrame:
        labels, scores, full = languages.nearest(list(texts))
        return pd.DataFrame({"lang": labels, "score": scores.astype(float), "accepted": scores >= limit * full})

    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), closest(utf8(text))).otherwise(unknown)


def in_known_language(docs: DataFrame, languages: Languages | None) -> DataFrame:
    """``docs`` without the texts that ``identify`` rejects, every column as it was."""
    return docs.where(identify(languages)["accepted"])
