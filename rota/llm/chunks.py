"""Encode texts with a tokenizers file, keeping the encodings of recent chunks.

Neither kind of tokenizer used here forms a token that holds a letter, digit
or sign followed by white space. A text may therefore be cut wherever a blank
or line feed follows such a character, and the pieces encoded on their own.
Most pieces recur, so a bounded memo spares most of the work. Texts with any
other white space, such as tabs, are encoded whole: a run of mixed white
space must not be cut.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")

# Letters, digits and signs that all versions of Unicode class alike.
PLAIN = re.compile("[\n -~\u00a1-\u024f]*")

MEMO_ENTRIES = 600_000
MEMO_CHUNK_CHARS = 64


@lru_cache(maxsize=1)
def _made(make: Callable[[str], object], path: str, changed: int):
    return make(path)


def kept_by_worker(make: Callable[[str], object], path: str):
    """`make(path)`, which a Python worker keeps for its next tasks until the file changes.

    `make` must be a class or function of a module. What tasks have encoded
    before then stays known too, within the bounds that the encoder sets.
    """
    return _made(make, path, os.stat(path).st_mtime_ns)


def load_tokenizer(path: str):
    """The tokenizers file at `path`, encoding on the calling thread only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_level_encoder(tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Encodes like `tokenizer`, a byte-level BPE whose ids rise in the order of its merges, but faster.

    Plain chunks go through tiktoken with the same vocabulary; chunks with
    other characters or what may be a special token go through `tokenizer`.
    """
    import tiktoken

    # The vocabulary writes printable Latin-1 bytes as themselves and the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    fast = tiktoken.Encoding("chunks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(chunks: list[str]) -> list[list[int]]:
        return [fast.encode_ordinary(c) if PLAIN.fullmatch(c) and not any(s in c for s in special)
                else tokenizer.encode(c, add_special_tokens=False).ids for c in chunks]

    return encode


class ChunkMemo:
    """Maps chunks of text to what `encode` makes of each, a list at a time.

    At most `entries` short chunks are kept; a full memo starts afresh, so
    memory stays bounded whatever the corpus.
    """

    def __init__(self, encode: Callable[[list[str]], list], entries: int = MEMO_ENTRIES):
        self.encode = encode
        self.entries = entries
        self.memo: dict[str, object] = {}

    def of(self, text: str) -> list:
        """The encodings of the chunks of `text`, in order."""
        if OTHER_SPACE.search(text):
            return self.encode([text])
        chunks = CHUNK.findall(text)
        found = list(map(self.memo.get, chunks))
        if None in found:
            missing = list({c for c, f in zip(chunks, found) if f is None})
            fresh = dict(zip(missing, self.encode(missing)))
            if len(self.memo) + len(fresh) > self.entries:
                self.memo.clear()
            self.memo.update((c, e) for c, e in fresh.items() if len(c) <= MEMO_CHUNK_CHARS)
            found = [fresh[c] if f is None else f for c, f in zip(chunks, found)]
        return found
