"""Tokenize text with a byte-level BPE file from the ``tokenizers`` library.

Encoding uses ``tiktoken``, which produces the same token ids in a quarter of the time.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken

# The byte-level pre-tokenizer regex. The atomic group and the 64-character whitespace chunks only
# serve to keep the regex engine's stack small on very long runs.
_PRETOKENIZE_PATTERN = r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{64})*\s+(?!\S)|\s+"
# Bytes stored as-is in the tokenizer file. The rest are mapped to code points from U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary(NamedTuple):
    """Token-to-id maps for ``ordinary`` tokens and for ``special`` tokens, matched verbatim."""

    ordinary: dict[bytes, int]
    special: dict[str, int]


def default_tokenizer_path() -> str:
    """Return the path of the 50k byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str, allow_special: bool = True) -> Vocabulary:
    """Load a vocabulary. If ``allow_special`` is false, special tokens encode as ordinary text."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config.get("pre_tokenizer") or {}
    token_ids = config["model"]["vocab"]
    merge_ids = [
        token_ids.get("".join(pair).replace(" ", ""))
        for pair in config["model"]["merges"]
    ]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    unsupported_options = ("lstrip", "rstrip", "single_word")
    is_supported &= not any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    )
    if not is_supported or config.get("normalizer") or merge_ids != sorted(merge_ids):
        raise ValueError(
            f"{path} is not a plain byte-level BPE whose ids follow its merges"
        )
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = dict(enumerate(unprintable_bytes, start=0x100))
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ordinary_tokens = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in token_ids.items()
        if token not in special_tokens
    }
    return Vocabulary(ordinary_tokens, special_tokens if allow_special else {})


def make_encoder(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """Return a function that encodes a text as token ids."""
    ranks, special_tokens = vocabulary
    bpe = tiktoken.Encoding(
        "bpe",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return lambda text: bpe.encode_to_numpy(text, allowed_special="all")
