"""Tokenizer loading, and detection of text boundaries that no token can span."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

MAX_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file broadcast to the executors, so they do not need a local copy."""

    suffix: str
    content: Broadcast

    @classmethod
    def share(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Broadcast a ``.json`` or ``.model`` file. Relative paths start at ``$TOKENIZER_DIR``."""
        file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
        if (
            file.suffix not in (".json", ".model")
            or file.stat().st_size > MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{file} is not a .json or .model file of up to {MAX_FILE_BYTES} B."
            )
        return cls(file.suffix, spark.sparkContext.broadcast(file.read_bytes()))

    def open(self) -> SentencePieceEncoder | JsonEncoder:
        """Load the tokenizer inside a task."""
        return (JsonEncoder if self.suffix == ".json" else SentencePieceEncoder)(
            self.content.value
        )


class SentencePieceEncoder:
    """An encoder backed by a SentencePiece model."""

    def __init__(self, content: bytes):
        self.model = SentencePieceProcessor(model_proto=content)
        self._joined: set[str] | None = None

    def counts(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Return a text's token ids and their character offsets."""
        encoded = self.model.encode(text, out_type="offset_mapping")
        return encoded["ids"], encoded["offsets"]

    def never_joins(self, left: str, right: str) -> bool:
        """Return whether no piece contains this character pair, so no merge can span it."""
        if self._joined is None:
            pieces = self.model.id_to_piece(list(range(len(self.model))))
            self._joined = _adjacent_pairs(pieces)
        pair = (left + right).replace(" ", "▁")
        is_normalization_stable = self.model.normalize(f"a{left}{right}a").endswith(
            f"a{pair}a"
        )
        return is_normalization_stable and pair not in self._joined


class JsonEncoder:
    """An encoder backed by the ``tokenizers`` library, with truncation and padding disabled."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = Tokenizer.from_buffer(content)
        self.model.no_truncation()
        self.model.no_padding()
        self._joined: set[str] | None = None

    def ids(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text."""
        return [
            encoded.ids
            for encoded in self.model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def counts(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return [len(ids) for ids in self.ids(texts)]

    def with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Return a text's token ids and their character offsets."""
        encoded = self.model.encode(text, add_special_tokens=False)
        return encoded.ids, encoded.offsets

    def never_joins(self, left: str, right: str) -> bool:
        """Return whether a word ends between the two characters and no token contains the pair."""
        if self._joined is None:
            single_token_sequences = [
                [token_id] for token_id in self.model.get_vocab().values()
            ]
            decoded = self.model.decode_batch(
                single_token_sequences, skip_special_tokens=False
            )
            self._joined = _adjacent_pairs(decoded)
        # A token that starts inside a multi-byte character decodes to the replacement character.
        candidate_pairs = (
            {left + right} if left.isascii() else {left + right, "\ufffd" + right}
        )
        return (
            right in " \n" and not left.isspace() and not candidate_pairs & self._joined
        )


def _adjacent_pairs(tokens: Iterable[str]) -> set[str]:
    return {token[i : i + 2] for token in tokens for i in range(len(token) - 1)}
