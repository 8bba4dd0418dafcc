"""Token counts of whole texts under a public tokenizer.

Texts travel to the tokenizer in Arrow batches and only lengths come back.
Within a batch, texts are cut into pieces of bounded size and the pieces are
encoded in groups of about equal bytes, so memory follows the group and not
the longest text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.llm.arrow_text import slices_by_bytes
from civicrank.session import ship_library

PIECE_CHARS = 32_768
GROUP_BYTES = 1 << 20

#: The start of a run of white space after some other character.
BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")


def pieces(text: str, most: int = PIECE_CHARS) -> list[str]:
    """Cut a text where no token can reach across the cut.

    Byte-level splitters start a new word where white space follows other
    characters, so the parts encode to the same tokens as the whole.  A text
    without such a place stays in one piece.
    """
    out, start = [], 0
    while len(text) - start > most:
        cut = BOUNDARY.search(text, start + most)
        if cut is None:
            break
        out.append(text[start:cut.start()])
        start = cut.start()
    out.append(text[start:])
    return out


def _can_be_cut(spec: dict) -> bool:
    """Whether the tokenizer's own splitter starts words at white space and changes no text."""
    splitter = spec.get("pre_tokenizer") or {}
    plain = spec.get("normalizer") is None and splitter.get("type") == "ByteLevel"
    return plain and splitter.get("use_regex", True) and not splitter.get("add_prefix_space") \
        and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", []))


@lru_cache(maxsize=2)
def _counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether texts may be cut for it."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(path, encoding="utf-8") as file:
        cuts = _can_be_cut(json.load(file))
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], cuts


def count_tokens(texts: list[str], path: str) -> np.ndarray:
    """Number of tokens of each text."""
    encode, cuts = _counter(path)
    total = np.zeros(len(texts), np.int64)
    group: list[str] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        np.add.at(total, owners, encode(group))
        group.clear()
        owners.clear()

    for row, text in enumerate(texts):
        for piece in pieces(text) if cuts else [text]:
            group.append(piece)
            owners.append(row)
            size += len(piece)
            if size >= GROUP_BYTES:
                flush()
                size = 0
    if group:
        flush()
    return total


def token_counts(docs: DataFrame, tokenizer: str, limit: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file that every
    machine can read.  No special tokens are added; strings of special tokens
    inside a text are handled as the library does by default.  A null text
    counts as empty: 0 bytes, 0 tokens.  Repeated rows are counted each on
    its own, and other columns of ``docs`` are not read.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    kind = rows.schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "_text", 8 * GROUP_BYTES):
                texts = pc.fill_null(part.column(1), "")
                tokens = count_tokens(texts.to_pylist(), tokenizer)
                n_bytes = pc.cast(pc.binary_length(texts), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), n_bytes, pa.array(tokens), pa.array(tokens > limit)],
                    [key, "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary, flagging those over 1,024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), path, limit=1024)
