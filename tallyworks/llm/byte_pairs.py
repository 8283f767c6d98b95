"""Exact byte-pair token ids for many texts, from the file of a byte-level tokenizer."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level tokenizers of this family split a text before they merge bytes.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
# The same for Latin-1 texts in which no two blanks meet. Without a look ahead, matching takes far less time.
LETTERS, NUMBERS, BLANKS = r"A-Za-zªµºÀ-ÖØ-öø-ÿ", r"0-9²³¹¼½¾", r"\t-\r \x85\xa0"
SPLIT_SINGLE_BLANKS = (
    f"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{BLANKS}{LETTERS}{NUMBERS}]+|[{BLANKS}]"
)
BLANK_RUN = re.compile(f"[{BLANKS}]{{2}}")


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes follow in
    order as the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids of whole texts as the ``tokenizers`` library gives them.

    The library spends most of its time on offsets and string copies, which a
    count does not need. Texts in Latin-1 without a special token's string go to
    a faster encoder that is built from the same vocabulary; all others, where
    the two could split differently, go to the library itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [token["content"] for token in content["added_tokens"]]
        to_bytes = str.maketrans({char: chr(byte) for char, byte in byte_alphabet().items()})
        vocabulary = content["model"]["vocab"]
        self.ranks = {
            token.translate(to_bytes).encode("latin-1"): vocabulary[token]
            for token in vocabulary.keys() - set(self.special)
        }

    # Every task has an encoder of its own, so each part is only built when a text needs it.

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    @cached_property
    def fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def fastest(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("vocabulary", pat_str=SPLIT_SINGLE_BLANKS, mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """Ids of ``text`` as unsigned 32-bit integers, without added special tokens."""
        try:
            text.encode("latin-1")
            plain = not any(s in text for s in self.special)
        except UnicodeEncodeError:
            plain = False
        if plain:
            encoder = self.fast if BLANK_RUN.search(text) else self.fastest
            return encoder.encode_to_numpy(text, disallowed_special=())
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
