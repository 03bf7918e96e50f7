"""Toxicity scores for texts whose words may be disguised.

A disguised word is read as a noisy channel's output: each sign stands for the letters
it resembles or for nothing, and repeated or separated letters may be padding. A
character trigram model of the whole corpus picks the likeliest reading by Viterbi
decoding. The restored text is then scored by how often its words, and their
beginnings, occur in documents labelled as toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.llm.textbatch import Words, map_text, slices, text_bytes, texts_of
from scoreline.session import ship_package

LETTERS = 28  # 0 outside words, 1 to 26 for a to z, 27 for any other letter
# What a sign may stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
# Costs (-ln P) of reading a sign as a letter, any letter behind a star, a separator,
# padding by a letter said twice, and a sign that stands for nothing.
SIGN_COST, HIDDEN_COST, SEPARATOR_COST, REPEAT_COST, NOTHING_COST = 1.0, 0.5, 0.5, 5.0, 8.0
TRIM = ".,;:?\"'()[]{}<>%&#*~^=/\\`´’“”«»¿¡-_…"
DISGUISED = r"[a-z].*[0-9@$|+*._~!(€£-]|[0-9@$|+*._~!(€£-].*[a-z]|" + "|".join(c * 3 for c in "abcdefghijklmnopqrstuvwxyz")
DOUBLED = "|".join(c * 2 for c in "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"(?<!\S)\S(?:[ \n]\S){2,}(?!\S)")
SPACED_RE2 = r"(^|\s)\S[ \n]\S[ \n]\S(\s|$)"
# Signs that join words written without a space between them.
JOINED = r"[\pL\pN@$*!][\t-\r\x{a0},;:/\\.…–—()\"&-]+[\pL\pN@$]"
JOINTS = r"[\t-\r\x{a0},;:/\\.…–—()\"&-]+"
SLICE_BYTES = 2 << 20  # of text at a time, so that a worker needs little memory
MAX_LABELLED = 20_000  # labelled documents that the words are learned from
# A word's toxicity is bad / (bad + CLEAN_WEIGHT * good + doubt). The doubt is what chance
# may give one of e**LUCK words, and at least a share of all toxic documents.
LUCK, DOUBT_SHARE = 11, 0.015
WORD_SHARE = 0.6  # of a beginning's toxic finds; when one word has more, it stands for itself
CLEAN_WEIGHT = 5  # a clean document speaks louder against a word than a toxic one for it


def letter_codes() -> np.ndarray:
    """Class of each UTF-8 byte; 255 for bytes within a character."""
    codes = np.zeros(256, np.uint8)
    for k in range(26):
        codes[ord("a") + k] = codes[ord("A") + k] = k + 1
    codes[0x80:0xC0], codes[0xC0:] = 255, 27
    return codes


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each letter follows two others within words."""
    raw, ends = text_bytes(texts)
    code = letter_codes()[raw]
    code = np.concatenate([[0, 0], code[code != 255], [0]]).astype(np.int32)
    before = np.where(code[1:-1] == 0, 0, code[:-2])  # nothing before a word's first letter
    return np.bincount((before * LETTERS + code[1:-1]) * LETTERS + code[2:], minlength=LETTERS**3)


def corpus_trigrams(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Trigram counts over all documents; each task sends its sums."""
    ship_package(docs.sparkSession)

    def run(batches):
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for part in slices(batch, text_col, SLICE_BYTES):
                total += trigram_counts(texts_of(part, text_col))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    rows = docs.select(docs[text_col]).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    total = np.zeros(LETTERS**3, np.int64)
    for row in rows.collect():  # at most LETTERS**3 rows
        total[row["gram"]] = row["n"]
    return total


def costs_of(counts: np.ndarray) -> np.ndarray:
    """-ln P(letter | two before), smoothed by P(letter | one before)."""
    grams = counts.reshape(LETTERS, LETTERS, LETTERS).astype(float)
    pairs = grams.sum(0) + 0.1
    pairs /= pairs.sum(1, keepdims=True)
    grams = grams + 2 * pairs
    return -np.log(grams / grams.sum(2, keepdims=True))


def restore(word: str, costs: list) -> str:
    """The likeliest reading of a disguised word in lower case."""
    states = {(0, 0): (0.0, None)}  # last two letters -> cost, path
    for i, sign in enumerate(word):
        if "a" <= sign <= "z":
            arcs = [(ord(sign) - 96, sign, 0.0)]
        elif sign in LOOKS_LIKE:
            arcs = [(ord(c) - 96, c, SIGN_COST) for c in LOOKS_LIKE[sign]]
        elif sign.isalpha():
            arcs = [(27, sign, 0.0)]
        elif sign == "*" and word[i - 1 : i].isalpha() and word[i + 1 : i + 2].isalpha():
            arcs = [(c - 96, chr(c), HIDDEN_COST) for c in range(97, 123)]
        else:
            arcs = []
        if sign.isalpha():
            skip = REPEAT_COST if word[i - 1 : i] == sign else None
        else:
            skip = NOTHING_COST if arcs else SEPARATOR_COST
        following = {}
        for (a, b), (cost, path) in states.items():
            row = costs[a][b]
            for code, letter, extra in arcs:
                total = cost + extra + row[code]
                if total < following.get((b, code), (np.inf,))[0]:
                    following[b, code] = total, (letter, path)
            if skip is not None and cost + skip < following.get((a, b), (np.inf,))[0]:
                following[a, b] = cost + skip, path
        states = following
    path, out = min((cost + costs[a][b][0], n, path) for n, ((a, b), (cost, path)) in enumerate(states.items()))[2], []
    while path:
        out.append(path[0])
        path = path[1]
    return "".join(reversed(out))


@dataclass
class ToxicityModel:
    """Letter costs, and the toxicity of words and beginnings of words."""

    costs: np.ndarray
    features: list[str] = field(default_factory=list)
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    base: float = 0.0

    def __post_init__(self):
        self.rows = self.costs.tolist()

    def restored(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """The restored form of each word, which of them have a second reading and what it is.

        A letter said twice may be padding or spelling, so such words have both readings.
        """
        plain = pc.replace_substring_regex(pc.utf8_trim(pc.utf8_lower(words), TRIM), r"[^\pL\pN]{2,}$", "")
        noisy = pc.match_substring_regex(plain, DISGUISED).to_numpy(zero_copy_only=False)
        twice = np.flatnonzero(pc.match_substring_regex(plain, DOUBLED).to_numpy(zero_copy_only=False) & ~noisy)
        second = pa.array([restore(w, self.rows) for w in plain.take(twice).to_pylist()], pa.string())
        if noisy.any():
            restored = pa.array([restore(w.rstrip("!"), self.rows) for w in plain.filter(pa.array(noisy)).to_pylist()], pa.string())
            plain = pc.replace_with_mask(plain, pa.array(noisy), restored)
        return plain, twice, second

    def read(self, texts: pa.Array) -> tuple[Words, list[tuple[int, str]]]:
        """The texts' words, and those that were written as separate letters, restored, with
        the number of their text."""
        flat = pc.replace_substring(texts, "\n", " ")
        words, spaced = Words(flat), []
        for i in np.flatnonzero(pc.match_substring_regex(flat, SPACED_RE2).to_numpy(zero_copy_only=False)):
            for run in SPACED.findall(flat[int(i)].as_py()):
                read = restore(run.lower(), self.rows)
                spaced += [(int(i), read[k:]) for k in range(max(1, len(read) - 3))]
        return words, spaced

    def word_sets(self, texts: pa.Array) -> pa.Array:
        """The distinct restored words of each text in byte order, with spaces between."""
        if not len(texts):
            return pa.array([], pa.string())
        words = Words(pc.replace_substring(texts, "\n", " "))
        plain, twice, second = self.restored(words.distinct)
        readings = pa.concat_arrays([plain, second]).dictionary_encode()
        order = pc.sort_indices(readings.dictionary).to_numpy()
        rank = np.argsort(order)[readings.indices.to_numpy()]
        other = rank[: len(plain)].copy()
        other[twice] = rank[len(plain) :]
        doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets)) * len(order)
        doc, word = np.divmod(np.unique(np.concatenate([doc + r[words.codes] for r in (rank, other)])), len(order))
        ends = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, readings.dictionary.take(order[word])), " ")

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Toxicity of each word as written: the most that one of its readings has, or, of
        words joined by signs, one of the parts."""
        found = self.best_reading(words)
        joined = np.flatnonzero(pc.match_substring_regex(words, JOINED).to_numpy(zero_copy_only=False))
        if len(joined):
            parts = pc.split_pattern_regex(words.take(joined), JOINTS)
            single = parts.flatten().dictionary_encode()
            owner = np.repeat(joined, pc.list_value_length(parts).to_numpy())
            np.maximum.at(found, owner, self.best_reading(single.dictionary)[single.indices.to_numpy()])
        return found

    def best_reading(self, words: pa.Array) -> np.ndarray:
        """Toxicity of each word taken as one, in its more toxic reading."""
        plain, twice, second = self.restored(words)
        found = self.toxicity_of(plain)
        found[twice] = np.maximum(found[twice], self.toxicity_of(second))
        return found

    def toxicity_of(self, words: pa.Array) -> np.ndarray:
        """Toxicity of each restored word: the most that it or one of its beginnings has."""
        found = np.append(self.values, 0.0)
        known = pa.array(self.features, pa.string())
        best = np.zeros(len(words))
        for form in forms(words):
            at = pc.fill_null(pc.index_in(form, value_set=known), len(self.features)).to_numpy()
            best = np.maximum(best, found[at])
        return best

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score of each text, 0 to 1: that of its most toxic word."""
        if not len(texts):
            return np.zeros(0)
        words, spaced = self.read(texts)
        out = np.maximum.reduceat(self.word_scores(words.distinct)[words.codes], words.offsets[:-1])
        if spaced:
            np.maximum.at(out, [i for i, _ in spaced], self.toxicity_of(pa.array([w for _, w in spaced])))
        return np.maximum(out, self.base)


def forms(words: pa.Array) -> list[pa.Array]:
    """Each word's features: its first four and five letters, and itself marked as whole.
    Words of two or three letters are whole only, single letters nothing."""
    size = pc.utf8_length(words)
    return [pc.if_else(pc.greater_equal(size, 4), pc.utf8_slice_codeunits(words, 0, n), "") for n in (4, 5)] + [
        pc.if_else(pc.greater_equal(size, 2), pc.binary_join_element_wise(words, "$", ""), "")]


def feature_counts(sets: pa.Array, toxic: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Features and the number of toxic and of other word sets that hold them."""
    words = Words(sets)
    doc = np.repeat(np.arange(len(sets)), np.diff(words.offsets))
    found = pa.concat_arrays(forms(words.distinct)).dictionary_encode()
    codes, size = found.indices.to_numpy().reshape(3, -1), len(found.dictionary)
    doc, feature = np.divmod(np.unique(np.concatenate([doc * size + c[words.codes] for c in codes])), size)
    bad = toxic[doc]
    return found.dictionary, np.bincount(feature[bad], minlength=size), np.bincount(feature[~bad], minlength=size)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model: letters from all ``docs``, words from at most ``max_labelled`` of
    the documents that ``labels`` (id and 0 or 1) covers, chosen by a hash of the id.
    Of documents with the same words and label, which are copies, one counts. Null ids and labels are ignored; without labels every score is 0."""
    model = ToxicityModel(costs_of(corpus_trigrams(docs, text_col)))
    chosen = (labels.select(labels[id_col].alias("_id"), (labels[label_col] == 1).alias("_toxic")).dropna()
              .orderBy(F.xxhash64("_id"), "_toxic").limit(max_labelled))
    known = (docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))
             .join(F.broadcast(chosen), "_id"))  # max_labelled small rows at most
    sets = map_text(known, "_text", ["_toxic"], [T.StructField("_words", T.StringType())],
                    lambda part: [model.word_sets(texts_of(part, "_text"))], SLICE_BYTES).distinct()

    def run(batches):
        for batch in batches:
            for part in slices(batch, "_words", SLICE_BYTES):
                toxic = part.column("_toxic").to_numpy(zero_copy_only=False).astype(bool)
                names, bad, good = feature_counts(texts_of(part, "_words"), toxic)
                yield pa.RecordBatch.from_arrays([names, pa.array(bad), pa.array(good)], names=["feature", "bad", "good"])
                whole = [pa.array([x]) for x in (None, int(toxic.sum()), int((~toxic).sum()))]
                yield pa.RecordBatch.from_arrays([whole[0].cast(pa.string()), *whole[1:]], names=["feature", "bad", "good"])

    counts = sets.mapInArrow(run, "feature string, bad long, good long").groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    whole = F.col("feature").endswith("$")
    begins = counts.filter(whole & (F.col("bad") > 0)).select(
        "bad", F.explode(F.array(*[F.substring("feature", 1, n) for n in (4, 5)])).alias("feature"))
    shared = begins.filter(~whole).groupBy("feature").agg(F.sum("bad").alias("words"), F.max("bad").alias("most")).filter(
        F.col("most") <= WORD_SHARE * F.col("words"))
    rows = (counts.join(shared, "feature", "left").filter(F.col("feature").isNull() | whole | F.col("words").isNotNull())
            .filter("feature IS NULL OR (feature != '' AND bad > good AND bad > 2)")
            .orderBy(F.col("feature").isNotNull(), F.desc("bad"), "feature").collect())  # words of max_labelled texts
    if not rows or rows[0]["feature"] is not None or not rows[0]["bad"]:
        return model
    rate = rows[0]["bad"] / (rows[0]["bad"] + rows[0]["good"])
    bad, good = (np.array([r[c] for r in rows[1:]], float) for c in ("bad", "good"))
    doubt = max(DOUBT_SHARE * rows[0]["bad"], LUCK / -np.log(min(rate, 0.9)))
    values = bad / (bad + CLEAN_WEIGHT * good + doubt)
    return ToxicityModel(model.costs, [r["feature"] for r in rows[1:]], values, 0.1 * rate)


def add_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "toxicity",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with a score from 0 to 1 for every whole text.

    Null and empty texts get the model's lowest score. Repeated rows are scored alike.
    A column named ``into`` is replaced.
    """
    return map_text(docs, text_col, docs.columns if keep is None else keep, [T.StructField(into, T.DoubleType())],
                    lambda part: [pa.array(model.score(texts_of(part, text_col)))], SLICE_BYTES)
