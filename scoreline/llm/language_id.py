"""Language identification in two levels.

A text is the distribution of its letter trigrams. Linear support vector machines
first tell language families apart, then, one against one, the languages within the
family; each level takes the class that wins most of its comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.llm.textbatch import binary_runs, map_text, text_bytes, texts_of

BINS = 2048
SLICE_BYTES = 2 << 20  # of text at a time: about 30 bytes of working memory for each
UNKNOWN = "und"
PER_LANGUAGE = 800  # labelled documents of each language that the machines are trained on
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk", "be"],
}


def trigram_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin of the trigram around every byte (``BINS`` where there is no letter), and
    the first and last such place of each text. Case and signs make no difference."""
    raw, ends = text_bytes(texts)
    fold = np.zeros(256, np.uint32)
    fold[128:] = np.arange(128, 256)
    for k in range(26):
        fold[ord("a") + k] = fold[ord("A") + k] = ord("a") + k
    code = np.concatenate([[0], fold[raw], [0]]).astype(np.uint32)
    inner = ends[1:-1]
    before, after = code[:-2].copy(), code[2:].copy()
    before[inner[inner < len(raw)]] = 0  # texts don't touch
    after[inner[inner > 0] - 1] = 0
    mixed = (before * np.uint32(65599) + code[1:-1]) * np.uint32(65599) + after
    bins = (mixed * np.uint32(0x9E3779B1) >> np.uint32(21)).astype(np.int64)
    bins[code[1:-1] == 0] = BINS
    return bins, ends[:-1], ends[1:]


def distributions(texts: pa.Array) -> np.ndarray:
    """Share of each bin among the trigrams of each text."""
    bins, start, end = trigram_bins(texts)
    rows = np.stack([np.bincount(bins[a:b], minlength=BINS + 1)[:BINS] for a, b in zip(start, end)]).astype(np.float32)
    return rows / np.maximum(rows.sum(1, keepdims=True), 1)


def train_machine(rows: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights (the last is the offset) of a linear machine with squared hinge loss,
    both classes weighing the same, by accelerated gradient descent."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(np.float32)
    rate = 1 / (2 * ((rows**2).sum(1) * share).sum() + penalty)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        moved = ahead - rate * (penalty * ahead - 2 * (share * sign * slack) @ rows)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


@dataclass
class Level:
    """One-against-one machines between the ``classes`` of a level."""

    classes: list[str]
    weights: np.ndarray  # a row for each pair of classes

    @classmethod
    def train(cls, rows: np.ndarray, names: np.ndarray) -> Level:
        classes, weights = sorted(set(names)), []
        for a, b in combinations(classes, 2):
            own = (names == a) | (names == b)
            weights.append(train_machine(rows[own], np.where(names[own] == a, 1, -1).astype(np.float32)))
        return cls(classes, np.array(weights, np.float32).reshape(-1, BINS + 1))

    def choose(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class and its confidence, from a row of margins a pair."""
        wins, least = np.zeros((2, len(self.classes), margins.shape[1]))
        least += np.inf
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins):
            for own, value in ((a, margin), (b, -margin)):
                wins[own] += (value > 0) + 1e-3 * np.tanh(value)
                least[own] = np.minimum(least[own], value)
        best = wins.argmax(0)
        return best, 1 / (1 + np.exp(-3 * least[best, np.arange(len(best))]))


@dataclass
class LanguageModel:
    """The families' level and a level of languages for each family."""

    families: Level | None = None
    languages: dict[str, Level] | None = None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of each text; ``und`` and 0 without letters."""
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if self.families is None or not len(texts):
            return names, scores
        bins, start, end = trigram_bins(texts)
        letters = np.concatenate([[0], np.cumsum(bins < BINS)])
        count = np.maximum(1, letters[end] - letters[start])

        def margins(level: Level) -> np.ndarray:
            out = np.empty((len(level.weights), len(texts)))
            for row, w in zip(out, level.weights):
                total = np.concatenate([[0.0], np.cumsum(np.append(w[:BINS], 0)[bins], dtype=np.float64)])
                row[:] = (total[end] - total[start]) / count + w[BINS]
            return out

        family, sure = self.families.choose(margins(self.families))
        for k, name in enumerate(self.families.classes):
            own = family == k
            if own.any():
                level = self.languages[name]
                best, within = level.choose(margins(level))
                names[own] = np.array(level.classes, object)[best[own]]
                scores[own] = (sure * within)[own]
        unread = ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        names[unread], scores[unread] = UNKNOWN, 0.0
        return names, scores


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          families: dict[str, list[str]] = FAMILIES, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on at most ``per_language`` labelled documents of each language, those of
    smallest id hash. Rows without text, id or language are ignored; a language outside
    ``families`` is a family of its own; without labels every text is ``und``."""
    known = docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"), docs[lang_col].alias("_lang"))
    # Twice the rows wanted are drawn where they lie, so that the ranking stays small.
    drawn = known.groupBy("_lang").agg((2 * per_language / F.count("*")).alias("_share"))
    sample = (known.dropna().join(F.broadcast(drawn), "_lang")  # a row for each language
              .filter(F.xxhash64("_id").cast("double") / 2.0**64 + 0.5 < F.col("_share")))
    rows = map_text(sample, "_text", ["_id", "_lang"], [T.StructField("_bins", T.BinaryType())],
                    lambda part: [binary_runs((distributions(texts_of(part, "_text")) * 65535).astype(np.uint16).ravel(),
                                              np.full(part.num_rows, BINS))], SLICE_BYTES)
    order = Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id")
    rows = rows.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_language).select("_lang", "_bins").collect()
    if not rows:
        return LanguageModel()
    names = np.array([r["_lang"] for r in rows], object)
    shares = np.frombuffer(b"".join(r["_bins"] for r in rows), np.uint16).reshape(-1, BINS).astype(np.float32) / 65535
    family_of = {lang: family for family, members in families.items() for lang in members}
    groups = np.array([family_of.get(n, n) for n in names], object)
    return LanguageModel(Level.train(shares, groups),
                         {g: Level.train(shares[groups == g], names[groups == g]) for g in set(groups)})


def add_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", into: tuple[str, str] = ("lang_pred", "score"),
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the predicted language of every whole text
    and a score from 0 to 1. Null texts and texts without a letter are ``und`` with
    score 0. Columns named as in ``into`` are replaced."""
    def step(part: pa.RecordBatch) -> list[pa.Array]:
        names, scores = model.predict(texts_of(part, text_col))
        return [pa.array(names, pa.string()), pa.array(scores)]

    return map_text(docs, text_col, docs.columns if keep is None else keep,
                    [T.StructField(into[0], T.StringType()), T.StructField(into[1], T.DoubleType())], step, SLICE_BYTES)
