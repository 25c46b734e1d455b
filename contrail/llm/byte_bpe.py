"""Byte-level BPE: text to token ids and back, with the tokenizers library.

The vocabulary spells bytes as printable characters, one for each of the 256.
Decoding reverses that table token by token and joins bytes, not characters, so
a character split over several tokens comes back whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: A word start: no match of the split pattern reaches over it.
_CUT = re.compile(r"(?<=\S) (?=\S)")
PIECE_CHARS = 1 << 18
#: Rows worked on at a time; their texts and ids are in memory together.
SLICE_ROWS = 256


def byte_characters() -> dict[str, int]:
    """The character for each byte: itself if printable in Latin-1, else the next one from U+0100 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}


class Encoder:
    """Encodes with the vocabulary of a ``tokenizers`` JSON text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.decoder = Decoder(definition)
        self.n_bytes = np.array([len(b) for b in self.decoder.bytes_of], np.int64)

    def encode(self, text: str, offsets: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
        """Token ids, and on request the position of the character that holds each token's first byte.

        A long text is encoded in pieces cut at word starts, which changes no
        token and bounds the memory.
        """
        ids, at = [], 0
        while at < len(text) or not ids:
            cut = _CUT.search(text, at + PIECE_CHARS)
            end = cut.start() if cut else len(text)
            ids.append(np.array(self.tokenizer.encode_batch_fast([text[at:end]], add_special_tokens=False)[0].ids, np.int32))
            at = end
        found = np.concatenate(ids)
        return found, self.starts(found, text) if offsets else None

    def starts(self, ids: np.ndarray, text: str) -> np.ndarray:
        """Tokens spell the text's bytes without gaps, so their lengths add up to their places."""
        sizes = self.n_bytes[ids]
        at = np.cumsum(sizes) - sizes
        if text.isascii():
            return at
        # Bytes 10xxxxxx continue a character.
        data = np.frombuffer(text.encode(), np.uint8)
        return (np.cumsum((data & 0xC0) != 0x80) - 1)[at]


class Decoder:
    """The bytes of every token of a ``tokenizers`` JSON text; needs no tokenizer."""

    def __init__(self, definition: str):
        table = byte_characters()
        parsed = json.loads(definition)
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        vocabulary = {**parsed["model"]["vocab"], **special}
        self.bytes_of = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = token.encode() if token in special else bytes(table[c] for c in token)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(maxsize=1)
def _decoder(definition: str) -> Decoder:
    return Decoder(definition)


def read_vocabulary(path: str) -> str:
    """The tokenizer's JSON text; it travels with the tasks, so only the driver needs the file."""
    return Path(path).read_text(encoding="utf-8")


def _append(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*rows, np.empty(0, np.int64)]).astype(kind.to_pandas_dtype()), kind))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(i, SLICE_ROWS)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", offsets: bool = True, packed: bool = False, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` and, on request, ``token_starts`` in place of the text.

    ``token_starts`` has the character position of each token; tokens that
    split a character have the same one.  Both are arrays, or if ``packed``
    binaries of little-endian unsigned 32-bit integers, as training loaders map
    into memory.  Null and empty texts have no tokens; special tokens in a text
    are ordinary text; repeated rows are encoded alike; an empty table gives an
    empty result; columns of the result's names are replaced.  With ``decoded``
    the bytes that the ids stand for are added as :func:`decode` gives them, by
    the same Python process, which takes half the memory of two.
    """
    new = ["token_ids", *["token_starts"] * offsets]
    keep = [c for c in docs.columns if c not in [text, *new, *["decoded"] * decoded]]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in _slices(batches):
            found = list(zip(*[encoder.encode(t or "", offsets) for t in batch.column(text).to_pylist()]))
            column = lambda rows: pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary()) if packed else _lists(rows, pa.int32())
            columns = {name: column(rows) for name, rows in zip(new, found)}
            if decoded:
                columns["decoded"] = pa.array([encoder.decoder.decode(ids) for ids in found[0]], pa.binary())
            yield _append(batch.select(keep), columns)

    rows = docs.select(*[f"`{c}`" for c in [*keep, text]])
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), *(f"{c} {'binary' if packed else 'array<int>'}" for c in new), *["decoded binary"] * decoded])
    return rows.mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that its ids (an array or packed) stand for; null ids give no bytes."""
    keep = [c for c in tokens.columns if c != "decoded"]
    packed = tokens.schema[ids].dataType.typeName() == "binary"
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def numbers(row: pa.Scalar) -> np.ndarray:
        return np.frombuffer(row.as_py(), "<u4") if packed else row.values.to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(shared.value)
        for batch in _slices(batches):
            rows = [decoder.decode(numbers(x)) if x.is_valid else b"" for x in batch.column(ids)]
            yield _append(batch.select(keep), {"decoded": pa.array(rows, pa.binary())})

    schema = ", ".join([*(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in keep), "decoded binary"])
    return tokens.select(*[f"`{c}`" for c in keep]).mapInArrow(run, schema)
