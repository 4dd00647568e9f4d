"""Language identification by a chain of labelled words.

Every word gets scores from its affixes, its character n-grams and a lexicon
of whole words; learned transitions tie neighbouring words together, so that
a foreign passage inside a text is labelled as such.  A document's language
is the one that holds most of its words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import chain_crf
from tidemark.llm.batches import add_columns, text_bytes

#: Label of a text that is null or has no letter.
UNDETERMINED = "und"
#: Features hash into this many weights per language.
FEATURES = 1 << 18
#: Labelled documents that training reads for each language, about, and the
#: characters of each: the bound on the training sample.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 200, 3000
LANGUAGE_COLUMNS = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("certainty", T.DoubleType())])

_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(1, 1 << 32, 256, dtype=np.uint32)
_POWER = np.uint32(0x9E3779B1) ** np.arange(256, dtype=np.uint32)
_LETTER = re.compile(r"[^\W\d_]")
#: ASCII bytes other than letters separate words.
_SEPARATE = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class WordFeatures:
    """Active features of the words of several texts, end to end."""

    features: list[np.ndarray]  # hashed n-grams, one array for each length; 0 where there is none
    word_at: np.ndarray  # offset of the space before each word
    lexicon: np.ndarray  # hash of each whole word
    text_of: np.ndarray  # text that holds each word


def word_features(texts: pa.Array) -> WordFeatures:
    """Features of every word, computed for all texts at once.

    N-grams of up to four bytes include the space on either side of a word,
    so that those at its ends are its prefixes and suffixes.
    """
    parts = [b" " + b" ".join((t or "").lower().encode().translate(_SEPARATE).split()) for t in texts.to_pylist()]
    counts = np.array([0 if len(p) == 1 else p.count(b" ") for p in parts], dtype=np.int64)
    data = np.frombuffer(b"".join(p for p in parts if len(p) > 1) + b"   ", dtype=np.uint8)
    n = len(data) - 3
    space = data == 32
    word_at = np.flatnonzero(space[:n])
    one = _BYTE[data]
    two = one[:-1] * np.uint32(0x85EBCA6B) + one[1:]
    three = two[:-1] * np.uint32(0xC2B2AE35) + one[2:]
    four = three[:-1] * np.uint32(0x27D4EB2F) + one[3:]

    def bucket(grams: np.ndarray, crosses: np.ndarray | None) -> np.ndarray:
        found = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(14)).astype(np.int32)
        return found if crosses is None else np.where(crosses, 0, found)

    crosses = space[1: n + 1]
    features = [bucket(two[:n], None), bucket(three[:n], crosses), bucket(four[:n], crosses | space[2: n + 2])]
    if len(word_at):
        place = np.arange(n) - np.repeat(word_at, np.diff(np.append(word_at, n)))
        whole = np.add.reduceat(one[:n] * _POWER[place & 255], word_at, dtype=np.uint32)
        lexicon = bucket(whole, None)
    else:
        lexicon = np.zeros(0, np.int32)
    return WordFeatures(features, word_at, lexicon, np.repeat(np.arange(len(parts)), counts))


@dataclass
class LanguageModel:
    """Learned scores: one row of weights for each hashed feature."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def words(self, found: WordFeatures) -> np.ndarray:
        """Probability of each language for each word."""
        if not len(found.word_at) or not self.languages:
            return np.zeros((0, len(self.languages)))
        total = sum(self.weights[f] for f in found.features)
        emissions = np.add.reduceat(total, found.word_at, axis=0) + self.weights[found.lexicon]
        starts = np.append(True, found.text_of[1:] != found.text_of[:-1])
        return chain_crf.marginals(emissions.astype(float), starts, self.transitions)

    def documents(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language of each text, the share of its words that are in it, and
        how sure the languages of its single words are."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        found = word_features(texts)
        words = self.words(found)
        shares = np.stack([np.bincount(found.text_of, words[:, j], len(texts)) for j in range(len(self.languages))], 1)
        total = shares.sum(1)
        best = shares.argmax(1)
        score = np.where(total > 0, shares.max(1) / np.maximum(total, 1e-9), 0.0)
        names = [self.languages[b] if n and _LETTER.search(t or "") else UNDETERMINED
                 for b, n, t in zip(best, total, texts.to_pylist())]
        certainty = np.bincount(found.text_of, words.max(1), len(texts)) / np.maximum(total, 1e-9)
        known = np.array(names) != UNDETERMINED
        return names, np.clip(np.where(known, score, 0.0), 0.0, 1.0), np.clip(np.where(known, certainty, 0.0), 0.0, 1.0)


def fit(texts: list[str], languages: list[str], seed: int = 11) -> LanguageModel:
    """Learn from texts that are labelled as a whole.

    So that transitions see changes of language, the texts are cut into
    passages of 10 to 60 words, which are dealt out at random and laid in a
    row as code-switched text.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    passages = []
    for text, language in zip(texts, languages):
        words = text.split()
        at = 0
        while at < len(words):
            size = int(rng.integers(10, 60))
            passages.append((" ".join(words[at: at + size]), names.index(language)))
            at += size
    passages = [passages[i] for i in rng.permutation(len(passages))]
    found = word_features(pa.array([p for p, _ in passages], pa.string()))
    n = len(found.word_at)
    if not n:
        return LanguageModel(names, np.zeros((FEATURES, len(names)), np.float32), np.zeros((len(names),) * 2))
    labels = np.array([label for _, label in passages])[found.text_of]
    owner = np.repeat(np.arange(n), np.diff(np.append(found.word_at, len(found.features[0]))))
    features = np.concatenate([*found.features, found.lexicon]).astype(np.int64)
    owners = np.concatenate([owner] * len(found.features) + [np.arange(n)])
    used = features > 0
    chains = np.arange(n) % 2000 == 0
    weights, transitions = chain_crf.train(features[used], owners[used], labels, chains, FEATURES, len(names), rounds=12)
    weights[0] = 0
    return LanguageModel(names, weights.astype(np.float32), transitions)


def train(labelled: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
          sample: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Fit a model on a bounded sample of ``labelled``.

    About ``sample`` documents of each language are picked by a hash of their
    id, with at most ``chars`` characters of each.  Rows with a null text or
    label are left out; without any labelled row every text is undetermined.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in usable.groupBy(F.col(lang)).count().collect()}
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    picked = F.lit(False)
    for name, size in sizes.items():
        picked = picked | ((F.col(lang) == name) & (draw < sample / size))
    rows = usable.where(picked).select(F.substring(text, 1, chars), lang).limit(2 * sample * max(1, len(sizes))).collect()
    rows.sort()
    return fit([r[0] for r in rows], [r[1] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``certainty`` to every document.

    ``score`` is the share of the text's words in that language, from 0 to 1.
    ``certainty`` is the mean probability of each word's own best language: it
    stays high where a text changes between known languages.  A text that is
    null or has no letter is ``und``, with 0 for both.  Repeated
    rows get equal results; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        names, *scores = shared.value.documents(texts)
        return [pa.array(names, pa.string()), *(pa.array(s, pa.float64()) for s in scores)]

    return add_columns(docs, text, LANGUAGE_COLUMNS, compute, keep)
