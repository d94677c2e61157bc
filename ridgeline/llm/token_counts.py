"""Token counts of whole texts, for planning context lengths and budgets.

The tokenizer runs inside Arrow functions and only lengths leave them. A text
is cut at safe boundaries, places where the byte-level pre-tokenizer always
starts a new token, so the counts of the parts add up to the count of the
text. Most parts are ordinary words, so each distinct part is encoded once and
its length is kept in a bounded cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices

#: A single space or line break between two visible Latin characters starts a new pre-token.
_SOLID = "[!-~À-ÖØ-öø-ÿ]"
_CUT = rf"(?=[ \n]{_SOLID})"
_PARTS = re.compile(rf"[ \n]?{_SOLID}+{_CUT}|.+?(?<={_SOLID}){_CUT}|.+", re.DOTALL)

CACHED_PARTS = 500_000
BATCH_BYTES = 1 << 18


@lru_cache(maxsize=2)
def _tokenizer(model: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _lengths_of(model: bytes) -> dict[str, int]:
    return {}


def safe_parts(text: str) -> list[str]:
    """Cut a text where the byte-level pre-tokenizer starts a token anyway."""
    return _PARTS.findall(text)


def batches_by_bytes(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Group texts into batches of about equal size; a longer text is a batch of its own."""
    batch: list[str] = []
    size = 0
    for text in texts:
        if batch and size + len(text) > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def _count(texts: list[str], model: bytes) -> list[int]:
    lengths = _lengths_of(model)
    if len(lengths) > CACHED_PARTS:
        lengths.clear()
    parts = [safe_parts(t) for t in texts]
    for batch in batches_by_bytes(p for p in set().union(*parts) if p not in lengths):
        encoded = _tokenizer(model).encode_batch_fast(batch, add_special_tokens=False)
        lengths.update(zip(batch, (len(e.ids) for e in encoded), strict=True))
    return [sum(map(lengths.__getitem__, p)) for p in parts]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text; ``over_limit`` marks texts of more than ``limit`` tokens.

    ``tokenizer_file`` is a byte-level BPE model of the ``tokenizers`` library.
    No special tokens are added, nothing is truncated. Null counts as empty (0
    tokens); repeated rows are counted each; other columns are ignored.
    """
    with open(tokenizer_file, "rb") as f:
        model = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column(1)
            yield pa.record_batch([part.column(0), pc.binary_length(texts).cast(pa.int64()),
                                   pa.array(_count(texts.to_pylist(), model), pa.int64())],
                                  names=["id", "n_bytes", "n_tokens"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()
    counted = narrow.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
