"""SentencePiece encoding and decoding with bounded memory.

A text is segmented by a streaming Viterbi search.  Only the positions from
which a piece can still start are alive; as soon as the best paths to all of
them pass through one boundary, everything before it is final and its ids are
committed.  The search so keeps a window of a few times the longest piece,
whatever the length of the text.
"""

from __future__ import annotations

import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.batches import add_columns

SPACE = "▁"
PIECES = T.StructType([T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
#: Segmented words and tested pairs that one worker remembers.
REMEMBERED = 1 << 19


class Vocabulary:
    """Pieces and scores of a SentencePiece model file.

    Unigram models score a path by the sum of its pieces' scores.  In a BPE
    model the scores are merge priorities: a path is valid if the merges
    leave each two neighbouring pieces apart, and exactly one path is valid.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = proto.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces:
            raise ValueError("only models that leave characters and white space as they are can be used")
        kinds = proto.SentencePiece
        self.merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.prefix = norm.add_dummy_prefix
        self.ids, self.scores, self.bytes, self.byte_ids, self.unknown = {}, {}, [], {}, 0
        for i, piece in enumerate(proto.pieces):
            self.bytes.append(piece.piece.replace(SPACE, " ").encode())
            if piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
            elif piece.type == kinds.BYTE:
                self.byte_ids[int(piece.piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece.piece[3:5], 16)])
            else:
                self.bytes[i] = " ⁇ ".encode() if piece.type == kinds.UNKNOWN else b""
                self.unknown = i if piece.type == kinds.UNKNOWN else self.unknown
        self.longest = max(map(len, self.ids), default=1)
        pieces = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            pieces.add_word(piece, (len(piece), self.ids[piece], score))
        pieces.make_automaton()
        #: Finds all pieces in a text, by their ends and the longest first.
        self.matches = pieces.iter
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        #: No piece goes on after a word's end, so that words can be segmented on their own.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.words: dict[str, array] = {}
        self.pairs: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Join neighbours into the piece of highest priority until none is left."""
        parts, score = list(text), self.scores.get
        joined = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while joined:
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def apart(self, pair: int, left: str, right: str) -> bool:
        """Whether merging leaves these neighbouring pieces as they are, remembered under ``pair``."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[pair] = self.merged(left + right) == [left, right]
        return known

    def segment(self, text: str) -> list[str]:
        """Pieces of the best path.  Back pointers are kept for a window of
        positions only; pieces are committed as it moves on."""
        known_pair, merges, size, window = self.pairs.get, self.merges, len(self.bytes), 5 * self.longest
        pieces, done, reached = [], 0, 0
        # On the best path to done, done + 1, ...: the start of the last piece, and
        # the path's score or, in a BPE model, the id of that piece.
        back, best = [0], [0]
        for at, (length, piece, score) in self.matches(text):
            end = at + 1 - done
            if end > reached:  # the first piece that ends here
                if end == reached + 1 and back[reached] >= 0:
                    back.append(-1)
                    best.append(0)
                else:
                    self._reach(text, back, best, end, done)
                if end >= window:
                    meet = self._boundary(back, done, end + done - self.longest)
                    pieces += self._path(text, back, done, meet)
                    back, best, end, done = back[meet - done:], best[meet - done:], end - (meet - done), meet
                reached = end
            elif merges and back[end] >= 0:
                continue
            start = end - length
            if start < 0:
                continue
            if not merges:
                score += best[start]
                if back[end] < 0 or score > best[end]:
                    back[end], best[end] = start + done, score
                continue
            if start + done:
                pair = best[start] * size + piece
                apart = known_pair(pair)
                if apart is None:
                    apart = self.apart(pair, text[back[start]: start + done], text[start + done: at + 1])
                if not apart:
                    continue
            back[end], best[end] = start + done, piece
        self._reach(text, back, best, len(text) - done + 1, done)
        return pieces + self._path(text, back, done, len(text))

    def _reach(self, text: str, back: list[int], best: list[float], end: int, done: int) -> None:
        """Go on to ``end``.  A character that no piece covers stands alone; in
        a BPE model its negative code point serves as its id."""
        while len(back) <= end:
            if back[-1] < 0:
                before = len(back) - 2
                back[-1] = before + done
                best[-1] = -ord(text[before + done]) if self.merges else best[before] + self.unknown_score
            back.append(-1)
            best.append(0)

    @staticmethod
    def _boundary(back: list[int], done: int, first: int) -> int:
        """The latest boundary that the best paths to all positions from
        ``first`` on share."""
        alive = {done + i for i in range(first - done, len(back)) if back[i] >= 0}
        while len(alive) > 1:
            latest = max(alive)
            alive.remove(latest)
            alive.add(back[latest - done])
        return alive.pop()

    @staticmethod
    def _path(text: str, back: list[int], start: int, end: int) -> list[str]:
        pieces, done = [], start
        while end > start:
            pieces.append(text[back[end - done]: end])
            end = back[end - done]
        return pieces[::-1]

    def _ids(self, text: str) -> array:
        out = array("i")
        for piece in self.segment(text):
            known = self.ids.get(piece)
            if known is not None:
                out.append(known)
            elif self.byte_ids:
                out.extend(self.byte_ids[b] for b in piece.encode())
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def encode(self, text: str) -> array:
        """Piece ids of a text."""
        if not text:
            return array("i")
        text = (SPACE if self.prefix else "") + text.replace(" ", SPACE)
        if not self.by_word:
            return self._ids(text)
        out, words = array("i"), self.words
        for word in re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text):
            known = words.get(word)
            if known is None:
                known = self._ids(word)
                if len(word) <= 64:
                    if len(words) >= REMEMBERED:
                        words.clear()
                    words[word] = known
            out += known
        return out

    def decode(self, ids: array | list[int]) -> str:
        """The text of piece ids; bytes that are not UTF-8 become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model, kept with its caches while a worker lives."""
    key = hash(model)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(model)
    return _loaded[key]


def encode(docs: DataFrame, model_file: str | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``piece_ids`` and the text ``decoded`` from them.

    ``model_file`` is a SentencePiece model (default: ``piece_bpe_32k.model``
    in the folder named by TOKENIZER_DIR).  A null text has null ids and a
    null decoded text, an empty one has no ids.  Decoding gives the text back,
    but for U+2581, which the format uses for a space.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        vocabulary = _vocabulary(model.value)
        ids, ends, decoded, missing = array("i"), [0], [], []
        for value in texts.to_pylist():
            found = vocabulary.encode(value or "")
            ids += found
            ends.append(len(ids))
            missing.append(value is None)
            decoded.append(None if value is None else vocabulary.decode(found))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()),
                                         mask=pa.array(missing, pa.bool_()))
        return [lists, pa.array(decoded, pa.string())]

    return add_columns(docs, text, PIECES, compute, keep)
