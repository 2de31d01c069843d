"""Token ids of whole texts, with a public tokenizer file.

Tokenizing is the costly step, and most words of a corpus occur again and again. For
tokenizers that ignore case, drop white space and never join across it, a text's ids are
those of its space-separated pieces in order, so each task encodes a piece once and
remembers it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cuvee.llm.storage import bound_batches

WORD_FILE = "word_bpe_49k.json"
MOST_PIECES = 300_000   # distinct pieces of text that a task remembers
ENDINGS = ".,;:!?*$&%#"  # after a letter, these always start a token of their own


def tokenizer_path(folder: str | None = None, name: str = WORD_FILE) -> str:
    """A tokenizer file in the given folder, or in that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Ids of space-free pieces of text, found on first use."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        super().__init__({"": b""})
        self.tokenizer, self.kind = tokenizer, kind
        self.letters = _Bytes()
        probe = "probe"
        self.direct = self._model_ids(probe) == self._full_ids(probe)

    def _full_ids(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids,
                        self.kind).tobytes()

    def _model_ids(self, word: str) -> bytes:
        """Ids of a word of small letters only, which the model takes as one unit."""
        found = self.tokenizer.model.tokenize(word.translate(self.letters))
        return np.array([t.id for t in found], self.kind).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(ENDINGS)
        small = word.isalpha() and word == word.lower()
        if small and word != piece:
            ids = self[word] + self[piece[len(word):]]
        elif small and self.direct and is_normalized("NFC", piece):
            ids = self._model_ids(piece)
        else:
            ids = self._full_ids(piece)
        self[piece] = ids
        return ids


class _Bytes(dict):
    """The byte-level spelling of each letter, as the tokenizer library gives it."""

    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.spell.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class PieceEncoder:
    """Encodes texts as little-endian ids of 2 bytes, or 4 for vocabularies over 65,536."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.pieces = _Pieces(self.tokenizer, self.kind)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if "<|" not in text and "\u03a3" not in text:  # markers, and a letter with two small forms
            small = normalize("NFC", text).lower()
            if is_normalized("NFC", small):     # else some letters compose only in lower case
                text = small
        if len(self.pieces) > MOST_PIECES:
            self.pieces = _Pieces(self.tokenizer, self.kind)
        return b"".join(map(self.pieces.__getitem__, text.replace("\n", " ").split(" ")))


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def stored_type(path: str) -> np.dtype:
    """The width in which a tokenizer's ids are kept between steps."""
    return id_type(Tokenizer.from_file(path).get_vocab_size())


def tokenize(docs: DataFrame, path: str, end_id: int, text: str = "text") -> DataFrame:
    """All other columns of the rows, with ``ids`` (binary, ended by end_id) and ``n_tokens``.

    Null texts are encoded as empty ones.
    """
    kept = docs.drop("ids", "n_tokens")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(path)
        end, width = np.array([end_id], encoder.kind).tobytes(), encoder.kind.itemsize
        for batch in batches:
            ids = [encoder.encode(t.as_py()) + end for t in batch.column(text)]
            rest = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(ids, pa.binary()),
                 pa.array([len(i) // width for i in ids], pa.int64())],
                [*rest.schema.names, "ids", "n_tokens"])

    schema = kept.drop(text).select("*", F.lit(b"").alias("ids"),
                                    F.lit(0).cast("long").alias("n_tokens")).schema
    return bound_batches(kept).mapInArrow(run, schema)
