"""Tokenize blocks of texts, encoding each distinct word only once per block."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import models, pre_tokenizers

from heatline.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from heatline.llm.tokenizer_files import JsonEncoder

_WORD_BATCH_SIZE = 512

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class BlockEncoder:
    """Encodes texts as packed token IDs, matching the tokenizer's output for each full text.

    A plain byte-level BPE always starts a new token at a space followed by a non-whitespace
    character. Texts can be split there and the words deduplicated, since most repeat within a
    block. All other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, encoder: JsonEncoder, eos_id: int):
        self.encoder = encoder
        tokenizer = encoder.model
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        n_ids = max(eos_id, *vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")
        self.end = np.array([eos_id], self.dtype).tobytes()
        self.cuts_at_spaces = (
            isinstance(tokenizer.model, models.BPE)
            and not (
                tokenizer.model.continuing_subword_prefix
                or tokenizer.model.end_of_word_suffix
            )
            and tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
            and not tokenizer.pre_tokenizer.add_prefix_space
            and all(
                symbol in vocabulary for symbol in pre_tokenizers.ByteLevel.alphabet()
            )
            and not any(
                " " in t.content or t.lstrip or t.rstrip for t in added_tokens.values()
            )
        )
        self.token_bytes = np.zeros(n_ids, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs of each text, followed by the EOS token ID."""
        if not self.cuts_at_spaces:
            return [ids + self.end for ids in self._encode_singly(texts)]
        data, offsets = unpack_binary(texts)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[space_positions] = ~_IS_WHITESPACE_LEAD_BYTE[
            data[space_positions + 1]
        ]
        is_split_point[offsets[offsets > 0] - 1] = False
        split_points = np.flatnonzero(is_split_point)

        # Each text splits into a possibly empty prefix, then words that include their leading space.
        word_offsets = np.searchsorted(split_points, offsets)
        segments = pack_binary(data, np.insert(split_points, word_offsets, offsets))
        is_word = np.insert(np.ones(len(split_points), bool), word_offsets[:-1], False)
        prefix_ids = self._encode_singly(segments.filter(~is_word).cast(pa.string()))
        words = segments.filter(is_word).dictionary_encode()
        ids, id_offsets = unpack_binary(
            self._encode_words(words.dictionary).take(words.indices)
        )
        spans = pairwise(id_offsets[word_offsets].tolist())
        return [
            b"".join((prefix, ids[start:end], self.end))
            for prefix, (start, end) in zip(prefix_ids, spans)
        ]

    def _encode_singly(self, texts: pa.Array) -> list[bytes]:
        return [self._ids(text.as_py()).tobytes() for text in texts]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated batches of words, then split the IDs per word using token byte lengths."""
        data, offsets = unpack_binary(words)
        batch_spans = pairwise([*offsets[::_WORD_BATCH_SIZE], offsets[-1]])
        ids = np.concatenate(
            [
                self._ids(data[start:end].tobytes().decode())
                for start, end in batch_spans
            ]
        )
        return pack_binary(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.encoder.ids([text])[0], self.dtype)
