"""Token alignment against the tokenizers' own output, compared byte by byte."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rota.llm import jobs
from rota.llm.alignment import Aligner, align_documents, compose, whole, with_link_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Made up for the tests: odd white space, token strings inside texts, and signs that one tokenizer splits into bytes.
ODD_TEXTS = [None, "", " ", "\n\n a\n \nb", "a\tb \t c", "x<|endoftext|> y", "İΣΑΣ ẞ é", "q" * 3000, "　a\xa0b", "日本語 😀 ﬁ", "▁▁a ▁",
             "\x00\x1c z.\x1c a", "1,234 5.6", "same words here", "same words here", "<s> </s> <unk> <0x0A>", "a\r\nb c \r\n d"]


def mixed_texts(n, length=60, seed=7):
    rng = random.Random(seed)
    return ["".join(rng.choice(" \n\t\rabcdeéΣ'sT1.,日😀́<|>") for _ in range(rng.randrange(length))) for _ in range(n)]


class Plain:
    """Groups and links from both libraries' tokens of the whole text and the bytes that each covers."""

    def __init__(self):
        self.a = Tokenizer.from_file(FILES[0])
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.byte = dict(zip(map(chr, printable), printable))
        self.byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def spans(self, tokens):
        at, out = 0, []
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    def groups(self, text):
        if not text:
            return "", []
        a = [(i, bytes(self.byte[c] for c in self.a.id_to_token(i))) for i in self.a.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode())
             for i in self.b.encode(text)]
        if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            return "", []
        a, b = self.spans(a), self.spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        return ";".join(groups), links


@pytest.fixture(scope="module")
def plain():
    return Plain()


def test_groups_match_the_libraries(plain):
    aligner = Aligner(*FILES)
    for text in ODD_TEXTS + mixed_texts(600):
        found = aligner.align(text or "")
        groups, links = plain.groups(text)
        assert (found.text, len(found.links)) == (groups, len(links)), repr(text)


def test_fragments_compose_in_any_order(plain):
    aligner = Aligner(*FILES)
    rng = random.Random(3)
    open_ends = 0
    for text in mixed_texts(300, 200, seed=9):
        if not text:
            continue
        parts = [aligner.fragment(*p) for p in aligner.parts(text, 7)]
        open_ends += sum(bool(len(f.last.a.ids) + len(f.last.b.ids)) for f in parts)
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [compose(*parts[i:i + 2])]
        assert whole(parts[0]).text == plain.groups(text)[0], repr(text)
    assert open_ends > 20


@pytest.mark.parametrize("part_chars", [1 << 16, 50])
def test_documents_and_link_counts(spark, plain, part_chars):
    texts = ODD_TEXTS + mixed_texts(60, 300)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1)],
                                 "doc_id long, text string, links string, block int").repartition(3)
    expected = [(i, *plain.groups(t)) for i, t in [*enumerate(texts), (None, "no id")]]
    counts = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    aligned = align_documents(docs, *FILES, part_chars=part_chars)
    got = {r.doc_id: r for r in with_link_counts(aligned).collect()}
    assert len(got) == len(expected)
    for i, groups, links in expected:
        sides = [g.split("|") for g in groups.split(";")] if groups else []
        size = lambda k: sum(s[k].count(",") + 1 for s in sides)
        r = got[i]
        assert (r.groups, r.n_a, r.n_b, r.n_groups, r.n_links) == (groups, size(0), size(1), len(sides), len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(align_documents(docs, *FILES)).collect() == []


def test_job_digests_the_groups(spark, sf001, plain):
    got = jobs.aligned_tokens(spark, sf001)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    texts = {r.doc_id: r.text for r in jobs.table(spark, sf001, "documents").filter(F.length("text") < 3000).collect()}
    rows = {r.doc_id: r for r in got.collect()}
    for i, text in list(texts.items())[:60]:
        groups = plain.groups(text)[0]
        assert rows[i].groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
