"""SentencePiece encoding and decoding with a weighted transducer.

The vocabulary is compiled into a transducer from normalised text to piece ids:
one arc for each piece and, for characters outside the vocabulary, one that
writes their bytes.  Composing it with a text gives a lattice, and the ids lie on
its shortest path in the tropical semiring (least total weight).

* Unigram models: an arc weighs the negative log probability of its piece.
* BPE models: a sequence of pieces is what the merges produce exactly if that
  holds for every two neighbours, so an arc may only follow pieces it is stable
  next to; just one path remains, and the arcs weigh nothing.

Text is encoded in units that no piece crosses (words with the spaces before
them), and each worker remembers the units it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Entries of each memory of a worker; a full one starts anew.
MEMORY = 200_000
#: Longer units are not remembered.
LONG_UNIT = 40
#: Texts whose units are encoded, and returned, together.
TEXTS_AT_ONCE = 200
NORMAL, UNKNOWN, BYTE = 1, 2, 6


@dataclass
class Vocabulary:
    """What a model file says: its pieces in id order and its spacing rules."""

    pieces: list[tuple[str, float, int]]
    merges: bool
    dummy_prefix: bool
    squeeze: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or model.trainer_spec.model_type not in (1, 2):
            raise ValueError("only unigram and BPE models with the identity character map can be compiled")
        return cls([(p.piece, p.score, p.type) for p in model.pieces], model.trainer_spec.model_type == 2,
                   rules.add_dummy_prefix, rules.remove_extra_whitespaces)


class Transducer:
    """A compiled vocabulary with the methods ``encode`` and ``decode``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.rules = vocabulary
        self.ids = {p: i for i, (p, _, kind) in enumerate(vocabulary.pieces) if kind == NORMAL}
        self.scores = {p: s for p, s, kind in vocabulary.pieces if kind == NORMAL}
        self.bytes = [i for i, (_, _, kind) in enumerate(vocabulary.pieces) if kind == BYTE]
        self.unknown = next(i for i, (_, _, kind) in enumerate(vocabulary.pieces) if kind == UNKNOWN)
        #: Every ending of a piece, and whether it is a piece itself.
        self.endings = {p[k:]: p[k:] in self.ids for p in self.ids for k in range(len(p))}
        self.worst = 10 - min(self.scores.values())
        whole = any(re.search(f"[^{SPACE}]{SPACE}", p) or len(p) > 1 and "\n" in p for p in self.ids)
        self.unit = re.compile("(?s).+" if whole else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.output = [self._written(i, p, kind) for i, (p, _, kind) in enumerate(vocabulary.pieces)]
        self.known_units: dict[str, bytes] = {}
        self.known_pairs: dict[tuple[str, str], bool] = {}

    def _written(self, number: int, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([self.bytes.index(number)])
        return piece.replace(SPACE, " ").encode() if kind == NORMAL else " ⁇ ".encode() * (kind == UNKNOWN)

    def _merged(self, text: str) -> list[str]:
        """The pieces that merging neighbours, best score first, makes of a short text."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                     if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, left: str, right: str) -> bool:
        """Whether an arc for ``right`` may leave the state that ``left`` leads to ("": the start)."""
        if len(self.known_pairs) >= MEMORY:
            self.known_pairs.clear()
        known = self.known_pairs[left, right] = self._merged(left + right) == [p for p in (left, right) if p]
        return known

    def _shortest_paths(self, units: list[str]) -> Iterator[tuple[str, list[str]]]:
        """The pieces on the lightest path through the lattice of each unit.

        Sorted units share the lattice of the characters they begin with.
        """
        merges, endings, pairs = self.rules.merges, self.endings, self.known_pairs
        weight, last, before = [0.0], [""], ""
        for text in sorted(units):
            shared = len(commonprefix((before, text)))
            del weight[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                best, arc = float("inf"), ""
                for start in range(end - 1, -1, -1):
                    piece = text[start:end]
                    is_piece = start == end - 1 or endings.get(piece)
                    if is_piece is None:
                        break  # no piece ends in these characters
                    if is_piece:
                        if merges:
                            follows = pairs.get((last[start], piece))
                            if self._follows(last[start], piece) if follows is None else follows:
                                best, arc = 0.0, piece
                                break  # no other piece can end here
                        elif (total := weight[start] - self.scores.get(piece, -self.worst)) < best:
                            best, arc = total, piece
                weight.append(best)
                last.append(arc)
            before = text
            path, end = [], len(text)
            while end:
                path.append(last[end])
                end -= len(last[end])
            yield text, path[::-1]

    def _written_ids(self, path: list[str]) -> bytes:
        found: list[int] = []
        for piece in path:
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
        return np.array(found, np.int32).tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for a null or empty text."""
        cut = []
        for text in texts:
            text = text or ""
            if self.rules.squeeze:
                text = re.sub(" +", " ", text.strip(" "))
            cut.append(self.unit.findall((SPACE * self.rules.dummy_prefix + text).replace(" ", SPACE)) if text else [])
        if len(self.known_units) >= MEMORY:
            self.known_units.clear()
        known = self.known_units
        new = {unit for units in cut for unit in units if unit not in known}
        known.update((unit, self._written_ids(path)) for unit, path in self._shortest_paths(new))
        found = [np.frombuffer(b"".join(map(known.__getitem__, units)), np.int32) for units in cut]
        for unit in new:
            if len(unit) > LONG_UNIT:
                del known[unit]
        return found

    def decode(self, ids: np.ndarray | None) -> str:
        """The text of piece ids; control pieces write nothing."""
        text = b"".join(map(self.output.__getitem__, [] if ids is None else ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.rules.dummy_prefix and text.startswith(" ") else text


_compiled: dict[int, Transducer] = {}


def _transducer(shared) -> Transducer:
    """The transducer of a broadcast vocabulary, compiled once per worker."""
    if id(shared.value) not in _compiled:
        _compiled.clear()
        _compiled[id(shared.value)] = Transducer(shared.value)
    return _compiled[id(shared.value)]


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             model_path: str | None = None) -> DataFrame:
    """One row per document: ``id_col``, ``tokens``, ``n_tokens`` and ``decoded``, the text that the
    tokens spell.

    The model file is by default the one in the folder that TOKENIZER_DIR names.  Null and empty
    texts have no tokens and decode to an empty text.  Repeated rows stay; other input columns are
    not returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                tokens = transducer.encode(some.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(tokens, pa.list_(pa.int32())), pa.array(map(len, tokens), pa.int32()),
                     pa.array(map(transducer.decode, tokens), pa.string())], names=["id", "tokens", "n_tokens", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("tokens", T.ArrayType(T.IntegerType())),
                           T.StructField("n_tokens", T.IntegerType()), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(encoded, schema).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    return tokenize(spark.read.parquet(f"{sf_dir}/documents.parquet"))
