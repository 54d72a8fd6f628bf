"""Align two tokenizers' tokens of the same texts and count which ids go together.

Tokens end at byte offsets. Where tokens of both kinds end, they close a
group: the fewest tokens on either side that cover the same bytes.

Any stretch of a text gives a fragment: tokens up to its first common end,
whose group may have begun before, the groups closed after that, and tokens
left open at its end. Composing neighbours closes what was open between them.
It is associative, so parts of a very long text are encoded by different tasks
and composed as a tree.
"""

from __future__ import annotations

import pickle
import re
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.llm.chunks import byte_level_encoder, load_tokenizer
from rota.llm.pieces import SPACE
from rota.llm.stored import stored
from rota.session import reliable_checkpoint

PART_CHARS = 1 << 16  # longer texts are cut into parts of about this length
FAN_IN = 16  # neighbouring fragments that one task composes
BLOCK_SHIFT = 10  # 1,024 documents look up the counts of their links together
# Where texts may be cut without changing their tokens: at white space for a byte-level BPE, for pieces at blanks that more text follows.
EDGE_A = re.compile(r"(?<=\S)(?=[ \t-\r])")
EDGE_B = re.compile(r"(?<=\S)(?= .)", re.S)

ALIGNED_DDL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"
COUNTED = {"n_best": "long", "count_sum": "long"}


class Tokens(NamedTuple):
    ids: np.ndarray
    ends: np.ndarray  # byte offsets, rising

    def between(self, start: int, end: int) -> Tokens:
        """The tokens that end after `start` and up to `end`."""
        i, j = np.searchsorted(self.ends, (start, end), "right")
        return Tokens(self.ids[i:j], self.ends[i:j])

    def then(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))


class Both(NamedTuple):
    """Tokens of both kinds over a stretch of text."""

    a: Tokens
    b: Tokens

    def between(self, start: int, end: int) -> Both:
        return Both(self.a.between(start, end), self.b.between(start, end))

    def then(self, other: Both) -> Both:
        return Both(self.a.then(other.a), self.b.then(other.b))


class Groups(NamedTuple):
    """Closed groups: numbers of tokens and groups, the groups as `a1,a2|b1;a3|b2`, and their links."""

    n_a: int = 0
    n_b: int = 0
    n: int = 0
    text: str = ""
    links: np.ndarray = np.empty(0, np.int64)


class Fragment(NamedTuple):
    """What a stretch of text gives; without a common end all its tokens are in `first` and `closed` is None."""

    first: Both
    closed: Groups | None
    last: Both


@lru_cache(maxsize=1)
def _marked_ids(n: int) -> np.ndarray:
    """The numbers below `n`, each followed by a comma, then all again with a bar and with a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], object)


def close(tokens: Both) -> Groups:
    """The groups of tokens over a stretch that begins and ends at common ends."""
    (a, ends_a), (b, ends_b) = tokens
    if not len(a):
        return Groups()
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    size = 1 << max(16, int(max(a.max(), b.max())).bit_length())
    marks = np.concatenate([a + size * (common[group_a] == ends_a), b + 2 * size * (common[group_b] == ends_b)])
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    text = "".join(_marked_ids(size)[marks[order]].tolist())[:-1]
    # Two tokens share bytes up to the next end of either, so each end stands for one link.
    ends = np.union1d(ends_a, ends_b)
    links = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
    return Groups(len(a), len(b), len(common), text, links)


def joined(parts: list[Groups]) -> Groups:
    n_a, n_b, n, text, links = zip(*parts)
    return Groups(sum(n_a), sum(n_b), sum(n), ";".join(filter(None, text)), np.concatenate(links))


def fragment(tokens: Both) -> Fragment:
    """Cut `tokens` at the first and at the last end that both kinds share."""
    common = np.intersect1d(tokens.a.ends, tokens.b.ends, assume_unique=True)
    if not len(common):
        return Fragment(tokens, None, tokens.between(0, 0))
    first, last, end = common[0], common[-1], np.iinfo(np.int64).max
    return Fragment(tokens.between(-1, first), close(tokens.between(first, last)), tokens.between(last, end))


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches."""
    between = fragment((left.first if left.closed is None else left.last).then(right.first))
    if between.closed is None:  # then `right` has no common end either
        return between if left.closed is None else Fragment(left.first, left.closed, between.first)
    first, closed = between.first, [between.closed]
    if left.closed is not None:
        first, closed = left.first, [left.closed, close(between.first), between.closed]
    if right.closed is not None:
        closed.append(right.closed)
    return Fragment(first, joined(closed), between.last if right.closed is None else right.last)


def whole(text: Fragment) -> Groups:
    """The groups of a whole text, at whose start both kinds begin; none if they do not end together."""
    return Groups() if text.closed is None or len(text.last.a.ids) + len(text.last.b.ids) else joined([close(text.first), text.closed])


class Aligner:
    """Encodes texts, a blank before them, with a byte-level BPE (a) and a SentencePiece BPE (b) and groups their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        tokenizer = load_tokenizer(byte_file)
        tokenizer.encode_special_tokens = True
        self.encode_a = byte_level_encoder(tokenizer)
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{piece_file} has pieces with a blank after another character, where long texts are cut")
        vocabulary = tokenizer.get_vocab()
        self.bytes_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes_a[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.bytes_b = np.array([1 if model.is_byte(i) else len(p.replace(SPACE, " ").encode()) for i, p in enumerate(pieces)])

    def tokens_a(self, text: str, at: int = 0) -> Tokens:
        """Tokens of `text`, which begins `at` so many bytes."""
        ids = np.array(self.encode_a([text])[0], np.int64)
        return Tokens(ids, at + np.cumsum(self.bytes_a[ids]))

    def tokens_b(self, text: str, at: int = 0) -> Tokens:
        """Tokens of `text`, whose first blank the model adds by itself."""
        ids = np.array(self.model.encode(text[1:]) if text else [], np.int64)
        return Tokens(ids, at + np.cumsum(self.bytes_b[ids]))

    def align(self, text: str) -> Groups:
        if not text or SPACE in text:  # that sign would be read as a blank
            return Groups()
        text = " " + text
        tokens = Both(self.tokens_a(text), self.tokens_b(text))
        return close(tokens) if tokens.a.ends[-1:] == tokens.b.ends[-1:] else Groups()

    def fragment(self, at_a: int, text_a: str, at_b: int, text_b: str) -> Fragment:
        """What the tokens of kind a in one stretch and those of kind b in another, nearly the same, give."""
        return fragment(Both(self.tokens_a(text_a, at_a), self.tokens_b(text_b, at_b)))

    def parts(self, text: str, chars: int) -> list[tuple[int, str, int, str]]:
        """Arguments of `fragment` for parts of `text`, each cut where its kind of token first may be cut."""
        return [a + b for a, b in zip(*(_cut(" " + text, edge, chars) for edge in (EDGE_A, EDGE_B)))]


@lru_cache(maxsize=1)
def kept_aligner(byte_file: str, piece_file: str) -> Aligner:
    """An aligner that a Python worker keeps for its next tasks."""
    return Aligner(byte_file, piece_file)


def _cut(text: str, edge: re.Pattern, chars: int) -> list[tuple[int, str]]:
    cuts = [0]
    for at in range(chars, len(text), chars):
        found = edge.search(text, max(at, cuts[-1]))
        cuts.append(found.start() if found else len(text))
    parts = [text[i:j] for i, j in zip(cuts, [*cuts[1:], len(text)])]
    return list(zip(np.cumsum([0, *(len(p.encode()) for p in parts[:-1])]).tolist(), parts))


def _written(ids: list[int | None], found: list[Groups]) -> pa.RecordBatch:
    links = [np.unique(g.links, return_counts=True) for g in found]
    columns = [ids, [g.n_a for g in found], [g.n_b for g in found], [g.n for g in found], [len(g.links) for g in found],
               [g.text for g in found], [x for x, _ in links], [n for _, n in links]]
    types = [*[pa.int64()] * 5, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in ALIGNED_DDL.split(", ")])


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, part_chars: int = PART_CHARS) -> DataFrame:
    """The groups of each row of `docs`, and how many times each pair of ids is linked there.

    `byte_file` is a tokenizers file with a byte-level BPE (a), `piece_file` a
    SentencePiece BPE (b). Two tokens are linked if they share bytes; `links`
    has a's id times 2^32 plus b's. Null and empty texts and those with
    U+2581, which SentencePiece takes for a blank, have no tokens. Repeated
    rows each have a row of their own. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    long = F.length("text") > part_chars

    def align(batches):
        aligner = kept_aligner(byte_file, piece_file)
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                ids, texts = batch.slice(i, 200).columns
                yield _written(ids.to_pylist(), [aligner.align(t.as_py()) for t in texts])

    def cut(frames):
        aligner = kept_aligner(byte_file, piece_file)
        for frame in frames:
            for doc_id, text, row in zip(frame["doc_id"].array, frame["text"], frame["row"]):
                parts = aligner.parts(text, part_chars) if SPACE not in text else [(0, "", 0, "")]
                yield pd.DataFrame([(doc_id, row, i, len(parts), *p) for i, p in enumerate(parts)], columns=part_names)

    def begin(frames):
        aligner = kept_aligner(byte_file, piece_file)
        for frame in frames:
            found = [pickle.dumps(aligner.fragment(*p)) for p in zip(*(frame[c] for c in part_names[4:]))]
            yield frame[part_names[:4]].assign(fragment=found)

    def merge(frame):
        found = reduce(compose, map(pickle.loads, frame.sort_values("part")["fragment"]))
        return frame[:1].assign(part=frame["part"] // FAN_IN, fragment=pickle.dumps(found))[part_names[:4] + ["fragment"]]

    def finish(batches):
        for batch in batches:
            for doc_id, found in zip(*batch.columns):
                yield _written([doc_id.as_py()], [whole(pickle.loads(found.as_py()))])

    part_ddl = "doc_id long, row long, part long, parts long, at_a long, text_a string, at_b long, text_b string"
    part_names = [c.split()[0] for c in part_ddl.split(", ")]
    tree_ddl = part_ddl[:part_ddl.index(", at_a")] + ", fragment binary"
    tree = (rows.filter(long).mapInPandas(cut, part_ddl).repartition("row", "part").mapInPandas(begin, tree_ddl)).transform(reliable_checkpoint)
    parts = tree.agg(F.max("parts")).first()[0] or 1
    while parts > 1:
        tree = tree.groupBy("row", F.expr(f"part div {FAN_IN}")).applyInPandas(merge, tree_ddl)
        parts = -(-parts // FAN_IN)
    short = rows.filter(~long).select("doc_id", "text").mapInArrow(align, ALIGNED_DDL)
    return short.union(tree.select("doc_id", "fragment").mapInArrow(finish, ALIGNED_DDL))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """`aligned` documents with what their links say about the ids, in place of the links.

    A pair's count is the number of its links in all documents. count_sum adds
    up the counts of a document's links; n_best numbers the links whose count
    is the highest that any pair with their b reaches.
    """
    # Blocks of documents fetch the counts of their pairs, so nothing holds the counts of all pairs.
    rows = stored(aligned).withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_SHIFT)).transform(stored)

    def pairs_of_blocks(batches):
        for batch in batches:
            blocks, links, times = batch.columns
            edges = np.flatnonzero(np.diff(blocks.to_numpy(), prepend=-1, append=-1))
            for i, j in zip(edges, edges[1:]):
                pairs, at = np.unique(links.slice(i, j - i).flatten().to_numpy(), return_inverse=True)
                n = np.bincount(at, times.slice(i, j - i).flatten().to_numpy(), len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), blocks[i].as_py())), pa.array(pairs), pa.array(n)], ["of_block", "pair", "n"])

    held = rows.select("block", "links", "times").mapInArrow(pairs_of_blocks, "of_block long, pair long, n long").transform(stored)
    counts = held.groupBy("pair").agg(F.sum("n").alias("count"), F.first(F.col("pair").bitwiseAND((1 << 32) - 1)).alias("b"))
    best = counts.groupBy("b").agg(F.max("count").alias("best"))
    counts = counts.join(best, "b").select("pair", "count", (F.col("count") == F.col("best")).alias("is_best"))
    known = held.select("of_block", "pair").join(counts, "pair")

    kept = [f for f in rows.schema if f.name not in ("links", "times", "block")]

    def look_up(docs, counts):
        pairs = counts.column("pair").to_numpy()
        order = np.argsort(pairs)
        links = docs.column("links").combine_chunks()
        times = docs.column("times").combine_chunks().flatten().to_numpy()
        at = order[np.searchsorted(pairs, links.flatten().to_numpy(), sorter=order)]
        doc = np.repeat(np.arange(len(links)), links.value_lengths())
        sums = [_sums(doc, times * counts.column(c).to_numpy()[at], len(links)) for c in ("is_best", "count")]
        return pa.table([*(docs.column(f.name) for f in kept), *map(pa.array, sums)], [f.name for f in kept] + list(COUNTED))

    ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{c} {t}" for c, t in COUNTED.items()])
    return rows.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(look_up, ddl)


def _sums(keys: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Integer sums of `values` by key, exact beyond 2^53."""
    out = np.zeros(n, np.int64)
    np.add.at(out, keys, values)
    return out
