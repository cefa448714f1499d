"""Tokenizer files as plain functions from a text to its token ids."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

#: How byte-level BPE cuts a text before it merges bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: What ``\s`` means in PRE_TOKENS, and runs of it that are too long for its look-ahead.
BLANK = r"[\t-\r \x85\xa0  -     　]"
LONG_BLANKS = re.compile(rf"(?<!{BLANK}){BLANK}{{20000,}}")


def byte_tokens(path: str) -> list[bytes]:
    """The bytes of every id of a ``.tiktoken`` rank file."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def load_encoder(path: str, special: bool = True) -> Callable[[str], list[int]]:
    """Text to ids: a ``.tiktoken`` rank file, or a ``tokenizers`` JSON file.

    Both give the same ids for the same vocabulary; rank files are several
    times faster.  With ``special`` the string of the end token stands for
    its id, else it is ordinary text.
    """
    if not path.endswith(".tiktoken"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = not special
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    import tiktoken

    ranks = {token: i for i, token in enumerate(byte_tokens(path))}
    ends = {END_OF_TEXT: len(ranks)} if special else {}
    encoding = tiktoken.Encoding("file", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=ends)
    blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
    plain = (lambda text: encoding.encode(text, allowed_special="all")) if special else encoding.encode_ordinary

    def encode(text: str) -> list[int]:
        ids, done = [], 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= 20_000 else ():
            # The last blank before a word belongs to the word.
            stop = run.end()
            if stop < len(text) and not (special and text.startswith(END_OF_TEXT, stop)):
                stop -= 1
            ids += plain(text[done : run.start()]) + blanks.encode_ordinary(text[run.start() : stop])
            done = stop
        return ids + plain(text[done:]) if done else plain(text)

    return encode


def load_pieces(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """Texts to ids by a sentencepiece model that puts a space before each text, and the bytes of every id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    data = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return lambda texts: model.encode(texts, num_threads=1), data
