"""Byte-level BPE encoding and decoding with a sentencepiece model.

A rank file lists byte strings in merge order. Mapping every byte to one
printable character turns the vocabulary into text pieces, and scoring each
piece by its negative rank makes sentencepiece merge in rank order. The model
is serialised directly from the vocabulary: nothing is trained. Each pre-token
is encoded on its own; decoding maps the pieces back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices

#: Pre-token pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_PRE_TOKENS = 400_000

#: One printable character for each byte; none of them is a space to sentencepiece.
BYTE_CHARS = [chr(0x4E00 + b) for b in range(256)]
_TO_CHARS = dict(enumerate(BYTE_CHARS))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks by token from the text of a rank file (base64 token, space, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model of the ranks; piece 0 is the unknown piece, piece i + 1 the i-th rank."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece=byte_text(token), score=-float(rank), type=pb.ModelProto.SentencePiece.NORMAL)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id, model.trainer_spec.bos_id = 0, -1
    model.trainer_spec.eos_id, model.trainer_spec.pad_id = -1, -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def byte_text(data: bytes) -> str:
    """Bytes as text, one character for each."""
    return data.decode("latin-1").translate(_TO_CHARS)


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes, as the rank file defines them."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        ranks = read_ranks(rank_file)
        self._split = regex.compile(pattern).findall
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        by_rank = sorted(ranks.values())
        self._rank_of_piece = [-1, *by_rank]
        to_byte = {c: bytes([b]) for b, c in enumerate(BYTE_CHARS)}
        self._bytes_of = {str(rank): b"".join(map(to_byte.__getitem__, self._model.id_to_piece(i)))
                          for i, rank in enumerate(by_rank, 1)}
        # A pre-token that is itself in the vocabulary is one token, even where no merges lead to it.
        self._whole = {token.decode(): str(rank) for token, rank in ranks.items() if _is_text(token)}
        self._known = dict(self._whole)

    def encode(self, texts: list[str]) -> list[str]:
        """Ids of each text in decimal, joined by commas; empty for an empty text."""
        if len(self._known) > len(self._whole) + CACHED_PRE_TOKENS:
            self._known = dict(self._whole)
        known, ranks = self._known, self._rank_of_piece
        parts = [self._split(t) for t in texts]
        if new := [p for p in set().union(*parts) if p not in known]:
            encoded = self._model.encode([byte_text(p.encode()) for p in new], num_threads=1)
            known.update((part, ",".join([str(ranks[i]) for i in ids])) for part, ids in zip(new, encoded, strict=True))
        return [",".join(map(known.__getitem__, p)) for p in parts]

    def decode(self, ids: str) -> bytes:
        """The bytes that comma-joined ids stand for."""
        return b"".join(map(self._bytes_of.__getitem__, ids.split(","))) if ids else b""


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(id, ids): the token ids of every whole text as array<int>.

    Null and empty texts give an empty array; repeated rows are encoded each;
    other columns are ignored. The vocabulary (about 1 MB) travels with the
    task, so executors need no copy of the file.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, pattern)
        for part in slices(batches):
            ids = [[int(i) for i in x.split(",")] if x else [] for x in codec.encode(part.column(1).to_pylist())]
            yield pa.record_batch([part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["id", "ids"])

    return _mapped(docs, id_col, text_col, encode, "ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, text): texts back from their ids; bytes that are not UTF-8 become replacement characters."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, SPLIT_PATTERN)
        for batch in batches:
            texts = [codec.decode(",".join(map(str, ids or []))).decode("utf-8", "replace")
                     for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return _mapped(encoded, id_col, ids_col, decode, "text string", cast=None)


def round_trip_digests(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                       pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    (id, n_tokens, ids_sha256 of the decimal ids joined by commas,
    decoded_sha256 of the decoded bytes). Null counts as an empty text.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, pattern)
        for part in slices(batches):
            encoded = codec.encode(part.column(1).to_pylist())
            yield pa.record_batch([
                part.column(0),
                pa.array([ids.count(",") + 1 if ids else 0 for ids in encoded], pa.int64()),
                pa.array([hashlib.sha256(ids.encode()).hexdigest() for ids in encoded]),
                pa.array([hashlib.sha256(codec.decode(ids)).hexdigest() for ids in encoded]),
            ], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _mapped(docs, id_col, text_col, digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _mapped(df: DataFrame, id_col: str, value_col: str, function, columns: str, cast: str | None = "string") -> DataFrame:
    value = F.col(value_col).cast(cast) if cast else F.col(value_col)
    narrow = df.select(F.col(id_col).alias("id"), value.alias("value"))
    id_type = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(function, f"id {id_type}, {columns}").withColumnRenamed("id", id_col)
