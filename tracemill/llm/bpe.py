"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_CHARS = 1 << 16
#: Runs of white space this long are encoded directly: the pattern's look-ahead would exhaust the stack on them.
LONG_GAP = 2048
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_GAP = re.compile(f"[{_SPACE}]{{{LONG_GAP},}}")
# A gap that follows a visible character always starts a new piece of the split pattern.
_SAFE = re.compile(r"(?<=\S)[ \n]")

_ENCODERS: dict[int, object] = {}


def read_ranks(path: str) -> bytes:
    """Content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


def encoder(rank_file: bytes):
    """The tiktoken encoding for a rank file's content, built once per Python process."""
    import tiktoken

    key = hash(rank_file)
    if key not in _ENCODERS:
        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _ENCODERS[key] = tiktoken.Encoding(
            "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    return _ENCODERS[key]


def _safe_pieces(text: str, size: int) -> Iterator[str]:
    """Cut a text where the split pattern cuts it anyway, after about ``size`` characters each."""
    begin = 0
    while len(text) - begin > size:
        cut = _SAFE.search(text, begin + size)
        if cut is None:
            break
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


def encode(enc, text: str) -> Iterator[list[int]]:
    """Token ids of a text in order, in lists of bounded length for ordinary prose."""
    begin = 0
    for gap in _GAP.finditer(text):
        # The last blank of a gap belongs to what follows it, unless the text ends there.
        end = gap.end() - (gap.end() < len(text))
        for piece in _safe_pieces(text[begin : gap.start()], PIECE_CHARS):
            yield enc.encode_ordinary(piece)
        yield enc._encode_single_piece(text[gap.start() : end])
        begin = end
    for piece in _safe_pieces(text[begin:], PIECE_CHARS):
        yield enc.encode_ordinary(piece)


def token_lists(enc, texts: pa.Array) -> pa.ListArray:
    """The token ids of each text as a list of 32-bit integers; a null text has an empty one."""
    parts, ends = [np.zeros(0, dtype=np.int32)], [0]
    for text in texts:
        # Ids are packed at once: as Python objects, those of a whole batch would take ten times the memory.
        own = [np.array(part, dtype=np.int32) for part in encode(enc, text.as_py() or "")]
        parts += own
        ends.append(ends[-1] + sum(map(len, own)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))


def with_token_ids(docs: DataFrame, rank_file: bytes, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with an array column of token ids per text; a null text has no tokens.

    Every other column passes through unchanged; a column already named ``out`` is replaced.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return token_lists(encoder(rank_file), texts)

    return docs.withColumn(out, ids(F.col(text)))


def with_decoded_bytes(tokens: DataFrame, rank_file: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``tokens`` with the raw bytes that each id list stands for; a null list gives no bytes."""
    @F.pandas_udf("binary")
    def decoded(lists: pd.Series) -> pd.Series:
        enc = encoder(rank_file)
        return lists.map(lambda x: b"" if x is None else enc.decode_bytes(list(x)))

    return tokens.withColumn(out, decoded(F.col(ids)))


def round_trip_digests(docs: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode each text in one pass and keep only lengths and SHA-256 digests.

    Returns the key, ``n_tokens``, ``ids_sha256`` over the ids as little-endian unsigned
    32-bit integers and ``decoded_sha256`` over the decoded bytes. Null and empty texts
    have no tokens and the digest of no bytes; repeated rows are kept.
    """
    import hashlib

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(rank_file)
        for batch in batches:
            rows: list[tuple[int, str, str]] = []
            for value in batch.column(1):
                n, ids_sha, raw_sha = 0, hashlib.sha256(), hashlib.sha256()
                for part in encode(enc, value.as_py() or ""):
                    n += len(part)
                    ids_sha.update(np.asarray(part, dtype="<u4").tobytes())
                    raw_sha.update(enc.decode_bytes(part))
                rows.append((n, ids_sha.hexdigest(), raw_sha.hexdigest()))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        digests, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
