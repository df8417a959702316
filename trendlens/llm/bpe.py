"""Byte-pair encoding and decoding through a table of distinct words.

A text is cut in front of every space or line feed that a word character
follows.  The tokenizer's own split always has a boundary there, so the parts
can be encoded alone.  Each task keeps a table of the distinct parts it has met
with their ids: a part is encoded once, and the ids of a text are the table's
entries joined in the order of its parts.  Decoding joins each id with its
piece of bytes.

Nothing is shuffled: the ids of a text depend on the text alone.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import free_memory, pieces, read_columns

#: In front of these places the tokenizer always starts a new word.
CUT = re.compile(r"(?=[ \n]\w)")
#: Entries that the table of distinct parts may hold before it starts anew.
TABLE_ENTRIES = 400_000
#: Parts handed to the tokenizer in one call.
ENCODED_AT_ONCE = 5000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, as character to byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encoder(definition: str) -> Callable[[str], bytes]:
    """A function from text to its ids, packed as little-endian 32-bit integers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    table: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        parts = CUT.split(text)
        new = list(set(parts).difference(table))
        if new:
            if len(table) > TABLE_ENTRIES:
                table.clear()
                new = list(set(parts))
            for at in range(0, len(new), ENCODED_AT_ONCE):
                some = new[at:at + ENCODED_AT_ONCE]
                for part, found in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                    table[part] = np.array(found.ids, "<u4").tobytes()
        return b"".join(map(table.__getitem__, parts))

    return encode


def decoder(definition: str) -> Callable[[bytes], str]:
    """A function from packed ids to text; bytes that are not valid UTF-8 become U+FFFD."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    alphabet = byte_alphabet()
    pieces = {i: bytes(alphabet[c] for c in piece)
              for piece, i in tokenizer.get_vocab(with_added_tokens=False).items() if i not in special} | special

    def decode(ids: bytes) -> str:
        return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    return decode


def _with_columns(df: DataFrame, source: str, *columns: tuple[str, str, Callable[[], Callable]]) -> DataFrame:
    """``df`` with new columns, each computed from the values of the one before it, the first from ``source``.

    A column is its name, its type and a function that makes the step from value
    to value; null counts as empty.  One Python worker takes all steps, a few
    megabytes of rows at a time.
    """
    def steps(batches):
        made = [(name, kind, make()) for name, kind, make in columns]
        for batch in batches:
            for piece in pieces(pa.Table.from_batches([batch])):
                values = piece.column(source).to_pylist()
                for name, kind, apply in made:
                    empty = b"" if kind == "string" else ""
                    values = [apply(empty if v is None else v) for v in values]
                    piece = piece.append_column(name, pa.array(values, pa.string() if kind == "string" else pa.binary()))
                yield from piece.to_batches()

    def run(batches):
        yield from steps(batches)
        free_memory()

    return df.mapInArrow(run, df.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind, _ in columns)).schema)


def _definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the ids of ``text`` as packed little-endian unsigned 32-bit integers in ``ids``.

    Strings of special tokens inside a text become their ids, as the tokenizer
    does by default; none are added.  Null and empty texts have no ids.  An
    existing column named ``ids`` is replaced.
    """
    definition = _definition(tokenizer_file)
    return _with_columns(df.drop(ids), text, (ids, "binary", lambda: encoder(definition)))


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text of the packed ids in ``text``, special tokens included."""
    definition = _definition(tokenizer_file)
    return _with_columns(df.drop(text), ids, (text, "string", lambda: decoder(definition)))


def encode_and_decode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """``df`` with the columns of :func:`encode` and :func:`decode`.

    Both steps share a Python worker, where a call of each would keep two for every task.
    """
    definition = _definition(tokenizer_file)
    return _with_columns(df.drop(ids, decoded), text, (ids, "binary", lambda: encoder(definition)),
                         (decoded, "string", lambda: decoder(definition)))


def n_ids(ids: str = "token_ids") -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them, for every document."""
    path = tokenizer_file or default_tokenizer()
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return encode_and_decode(docs, path).select(
        "doc_id", n_ids().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
