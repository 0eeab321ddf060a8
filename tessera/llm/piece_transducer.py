"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is the composition of three machines compiled from a model
file: the normaliser, which writes spaces as a visible mark; the pieces, one arc
each; and byte fallback for characters that no piece has. An input is encoded by
the shortest path through its composition with them, weights adding along a path
and the least total winning (the tropical semiring).

In a unigram model a piece weighs its negative log-probability. In a merge (BPE)
model weights alone can't tell the right path, so its states also remember the
last piece, and an arc exists only between pieces that merging leaves apart;
one path is left, which is the model's own segmentation.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.text_arrays import blocks
from tessera.sources.tables import read_table

SPACE = "▁"
_KNOWN_UNITS = 1_200_000
_KNOWN_PAIRS = 1_000_000
#: No piece reaches over a line end, from a word into the next space, or from a small letter into a full stop or comma,
#: so these units are encoded one by one.
_UNITS = re.compile(f"\n|{SPACE}*[^{SPACE}\n.,]*[a-z](?=[.,])|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
_ACROSS = re.compile(f"\n|[^{SPACE}]{SPACE}|[a-z][.,]")


class PieceTransducer:
    _loaded: dict[str, PieceTransducer] = {}

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal = sentencepiece_model_pb2.ModelProto.SentencePiece.NORMAL
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that keep every character are supported")
        if any(p.type == sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED for p in model.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.merging = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == normal}
        self.scores = [p.score for p in model.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == byte}
        if len(self.bytes) != 256 or any(map(_ACROSS.search, self.pieces)):
            raise ValueError("only models with byte fallback whose pieces stay within a word are supported")
        self.written = [b""] * len(self.scores)
        for text, i in self.pieces.items():
            self.written[i] = text.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        self.apart: dict[tuple[str, str], bool] = {}
        self.units: dict[str, bytes] = {}
        # The arcs by text: the number of a piece, or -1 for what only begins one. Merging never makes some pieces.
        self.arcs = {text[:n]: -1 for text in self.pieces for n in range(1, len(text))}
        self.arcs |= {text: i for text, i in self.pieces.items() if not self.merging or self._merged(text) == [text]}

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        """One transducer per worker process, so that its known units serve later tasks too."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _merged(self, text: str) -> list[str]:
        """What merging neighbouring characters and pieces, best score first, makes of a text."""
        parts = list(text)
        while True:
            scored = [(-self.scores[self.pieces[pair]], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self.pieces]
            if not scored:
                return parts
            i = min(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _stays_apart(self, left: str, right: str) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > _KNOWN_PAIRS:
                self.apart.clear()
            known = self.apart[left, right] = self._merged(left + right) == [left, right]
        return known

    def shortest_path(self, unit: str) -> list[int]:
        """Ids along the best path through one unit of normalised text."""
        size, arcs = len(unit), self.arcs
        # Per position: least weight, where the last arc began, and its piece ("" for the start and for fallback bytes).
        best: list[tuple[float, int, str] | None] = [(0.0, -1, ""), *[None] * size]
        for at in range(size):
            if best[at] is None:
                continue
            weight, _, last = best[at]
            end = at + 1
            number = arcs.get(piece := unit[at:end])
            if number is None:
                if best[end] is None:
                    best[end] = (weight, at, "")
                continue
            while number is not None:
                if number >= 0:
                    if self.merging:
                        if best[end] is None and (not last or self._stays_apart(last, piece)):
                            best[end] = (weight, at, piece)
                    elif best[end] is None or weight - self.scores[number] < best[end][0]:
                        best[end] = (weight - self.scores[number], at, piece)
                if end == size:
                    break
                end += 1
                number = arcs.get(piece := unit[at:end])
        ids: list[int] = []
        while size:
            _, begin, piece = best[size]
            ids[:0] = [arcs[piece]] if piece else [self.bytes[b] for b in unit[begin:size].encode()]
            size = begin
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a whole text; the empty text has none."""
        if not text:
            return b""
        units = _UNITS.findall(self.prefix + text.replace(" ", SPACE))
        new = set(units).difference(self.units)
        if len(self.units) + len(new) > _KNOWN_UNITS:
            self.units.clear()
            new = set(units)
        for unit in new:
            self.units[unit] = np.array(self.shortest_path(unit), "<u4").tobytes()
        return b"".join(map(self.units.__getitem__, units))

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, without the space that encoding puts in front."""
        text = b"".join(map(self.written.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.prefix else text


def _encode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    machine = PieceTransducer.load(model)
    for block in blocks(batches):
        ids = [machine.encode(text or "") for text in block.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(ids, pa.binary()), block.column("text")],
                                         ["doc_id", "ids", "text"])


def _decode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    machine = PieceTransducer.load(model)
    for block in blocks(batches, "ids"):
        texts = [machine.decode(ids or b"") for ids in block.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text``: little-endian 32-bit piece ids of every whole text; null and empty texts have none."""
    return (docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text")
            .mapInArrow(partial(_encode, model=model), "doc_id long, ids binary, text string"))


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` of encoded documents. Every text comes back exactly, but for a literal space mark, which becomes a space."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, model=model), "doc_id long, text string")


def _report(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    machine = PieceTransducer.load(model)
    for batch in _encode(batches, model):
        ids, texts = batch.column("ids").to_pylist(), batch.column("text").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(map(zlib.crc32, ids), pa.int64()),
             pa.array([machine.decode(i) == (t or "") for i, t in zip(ids, texts, strict=True)])],
            ["doc_id", "n_pieces", "ids_crc32", "restored"])


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Encode and decode every stored document: number and checksum of its ids, and whether its text came back.

    The model file is the one given, or that of TOKENIZER_DIR.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(partial(_report, model=model), "doc_id long, n_pieces long, ids_crc32 long, restored boolean")
