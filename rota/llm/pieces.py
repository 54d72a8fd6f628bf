"""SentencePiece BPE encoding through a table of every prefix's last token.

Merging works locally: if a text's encoding has a token boundary somewhere,
both sides are encoded as they would be alone. So each prefix of a text has
one last token, and a token may follow another exactly if the two, written
together, are encoded as those two. An automaton lists the pieces that end at
each position; the first that may follow the last token before it is the
entry. Reading the table backwards gives the ids.
"""

from __future__ import annotations

import re
from itertools import chain

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

CHUNK_ENTRIES = 600_000
PAIR_ENTRIES = 500_000
MEMO_CHUNK_CHARS = 64


class PieceEncoder:
    """Encodes and decodes like the sentencepiece library, without begin or end ids.

    Takes BPE models that leave texts as they are but for a blank before them
    and blanks written as U+2581. Characters without a piece become byte
    pieces, or the unknown id if the model has none.
    """

    def __init__(self, model_file: str):
        import ahocorasick
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize(" ﬁ  x ") != f"{SPACE * 2}ﬁ{SPACE * 2}x{SPACE}":
            raise ValueError(f"{model_file} changes texts before it encodes them, which this encoder does not")
        self.bytes: dict[int, int] = {}
        self.pieces: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[piece] = i
                self.scores[piece] = model.get_score(i)
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Texts may be cut before a run of blanks if no piece has one after another character.
        self.cut = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, tuple[tuple[int, ...], str]] = {}

    def merged(self, text: str) -> list[str]:
        """`text`, a few characters long, after all merges: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best = max((x for x in joined if x[0] is not None), default=None)
            if best is None:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, first: str, second: str) -> bool:
        pair = (first, second)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= PAIR_ENTRIES:
                self.pairs.clear()
            known = self.pairs[pair] = self.merged(first + second) == [*filter(None, pair)]
        return known

    def last_tokens(self, text: str) -> list[str]:
        """For each prefix of `text`, from the empty one on, the last piece of its encoding."""
        last = [""] * (len(text) + 1)
        for end, piece in self.automaton.iter(text):
            if not last[end + 1] and self.may_follow(last[end + 1 - len(piece)] or text[:end + 1 - len(piece)][-1:], piece):
                last[end + 1] = piece
        return last

    def encode_chunk(self, text: str) -> tuple[int, ...]:
        last, end, ids = self.last_tokens(text), len(text), []
        while end:
            piece = last[end]
            if piece:
                ids.append(self.pieces[piece])
                end -= len(piece)
            else:
                end -= 1
                ids += [self.bytes[b] for b in reversed(text[end].encode())] if self.bytes else [self.model.unk_id()]
        return tuple(reversed(ids))

    def encode_with_text(self, text: str) -> tuple[list[int], str]:
        """The ids of `text`, and the same ids in decimal, joined by commas."""
        if not text:
            return [], ""
        text = SPACE + text.replace(" ", SPACE)
        found = []
        for chunk in CHUNK.findall(text) if self.cut else [text]:
            entry = self.chunks.get(chunk)
            if entry is None:
                ids = self.encode_chunk(chunk)
                entry = ids, ",".join(map(str, ids))
                if len(chunk) <= MEMO_CHUNK_CHARS:
                    if len(self.chunks) >= CHUNK_ENTRIES:
                        self.chunks.clear()
                    self.chunks[chunk] = entry
            found.append(entry)
        return list(chain.from_iterable(e[0] for e in found)), ",".join([e[1] for e in found])

    def encode(self, text: str) -> list[int]:
        return self.encode_with_text(text)[0]

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)
