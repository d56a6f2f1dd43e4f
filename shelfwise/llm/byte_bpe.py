"""A byte-level BPE tokenizer definition as a fast encoder that gives the same ids."""

from __future__ import annotations

import functools
import json
import re

# How these tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The splitter can't step back over longer runs of white space.
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary entries: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def byte_encoding(definition: str):
    """An encoder for a tokenizer definition (the JSON text of a byte-level BPE tokenizer).

    ``encode_ordinary`` of the result takes a text that spells an added token, such as an end mark, as ordinary
    text; ``token_ids`` can give it that token's id.
    """
    import tiktoken

    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    if parts["model"]["type"] != "BPE" or parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        raise ValueError("only byte-level BPE tokenizers without normalizer and prefix space are supported")
    if any(t[how] for t in parts["added_tokens"] for how in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on what stands around them are not supported")
    letters, special = _byte_letters(), {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): n for token, n in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding, text: str, added: bool = False) -> list[int]:
    """The text's ids, also where it holds very long runs of white space.

    With ``added``, text that spells an added token gets its id, as the tokenizer itself does by default.
    """
    if added and any(token in text for token in encoding.special_tokens_set):
        longest = sorted(encoding.special_tokens_set, key=len, reverse=True)
        parts = re.split(f"({'|'.join(map(re.escape, longest))})", text)
        return [i for n, part in enumerate(parts) for i in ([encoding.encode_single_token(part)] if n % 2 else token_ids(encoding, part))]
    ids, at = [], 0
    if len(text) >= 100_000:
        for gap in _LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))  # the last one belongs to what follows
            ids += encoding.encode_ordinary(text[at : gap.start()]) + encoding._encode_single_piece(text[gap.start() : end])
            at = end
    return ids + encoding.encode_ordinary(text[at:])
