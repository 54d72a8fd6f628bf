"""Extract the main text of web pages through the template that pages of a host share.

Elements and texts are the tokens of a page. Tokens that occur equally often on
every page of a host form an equivalence class: the page's frame, or a part
that repeats within it. Classes whose elements lie within those of another
class nest into the host's template. Texts in a class belong to the template;
what remains fills its slots. The article is in the slots below the template
element that holds most of the text.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.llm.page_blocks import Block, read_blocks
from rota.llm.stored import stored

MIN_PAGES = 10  # different pages of a host from which a template is deduced
MOST = 0.6  # share of the text that makes an element the one to look in
FRAME = 0.9  # share of a host's pages on which a class must occur for its texts to be the template's
HOLDERS = {"article", "body", "center", "div", "html", "main", "section", "table", "tbody", "td", "tr"}

TOKENS_DDL = "host string, page long, path string, text long, n int, chars long"


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def own_chars(blocks: list[Block]) -> dict[str, int]:
    """Characters outside links by path."""
    chars: dict[str, int] = defaultdict(int)
    for b in blocks:
        chars[b.path] += len(b.text) - b.links
    return chars


def main_element(chars: dict[str, int]) -> str:
    """The path of the element that holds the article, given the characters directly in each path.

    From the outermost element on, follows the one that holds most of the
    text, down to an article or to the element that holds the main heading.
    """
    below: dict[str, int] = defaultdict(int)
    inner: dict[str, set[str]] = defaultdict(set)
    for path, n in chars.items():
        above = ""
        for part in path.split("/")[:-1]:
            inner[above].add(f"{above}{part}/")
            above += f"{part}/"
            below[above] += n
    tag = lambda path: path.split("/")[-2].split(".")[0]
    at, total = "", sum(chars.values())
    while inner[at] and not (at and tag(at) == "article") and not any(tag(p) == "h1" for p in inner[at]):
        best = max(inner[at], key=lambda p: (below[p], p))
        if tag(best) not in HOLDERS or below[best] < MOST * total:
            break
        at, total = best, below[best]
    return at


def deduce_template(tokens: list[dict]) -> tuple[str, list[int]]:
    """The main element's path and the digests of the template's texts, from tokens that many pages share.

    Each token has a path, text (a digest, None for an element), vector (equal
    for tokens that occur equally often on every page), share (of the host's
    pages that have it), and chars, the characters directly in an element.
    """
    classes: dict[int, list[dict]] = defaultdict(list)
    for token in tokens:
        classes[token["vector"]].append(token)
    # Paths nest the classes' elements. A text is part of the template only together with elements.
    fixed = [t["text"] for members in classes.values() if members[0]["share"] >= FRAME and any(t["text"] is None for t in members)
             for t in members if t["text"] is not None]
    return main_element({t["path"]: t["chars"] for t in tokens if t["text"] is None}), fixed


def extract(blocks: list[Block], main: str | None, fixed: set[int]) -> str:
    """The text in the slots below `main`; pages without text there are judged by themselves."""
    if main is None or not any(b.path.startswith(main) for b in blocks):
        main = main_element(own_chars(blocks))
    return " ".join(b.text for b in blocks if b.path.startswith(main) and not (fixed and digest(b.path + b.text) in fixed))


def host_of(url):
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def learn_templates(pages: DataFrame) -> DataFrame:
    """(host, main, fixed) for hosts with enough different pages; `pages` has the columns host and html."""

    def tokens(batches):
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                html = html.as_py()
                page, (blocks, paths) = digest(html), read_blocks(html)
                chars = own_chars(blocks)
                rows += [(host, page, path, None, n, chars.get(path, 0)) for path, n in paths.items()]
                texts: dict[tuple[str, int], int] = defaultdict(int)
                for b in blocks:
                    texts[b.path, digest(b.path + b.text)] += 1
                rows += [(host, page, path, text, n, 0) for (path, text), n in texts.items()]
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in TOKENS_DDL.split(", ")])

    def deduce(tokens):
        main, fixed = deduce_template(tokens.to_pylist())
        return pa.table([tokens.column("host")[:1], [main], pa.array([fixed], pa.list_(pa.int64()))], ["host", "main", "fixed"])

    # Copies of a page would make its article look like a template, so each page counts once.
    found = (pages.filter("host <> '' and html is not null").select("host", "html").mapInArrow(tokens, TOKENS_DDL).distinct()
             .groupBy("host", "path", "text").agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"),
                                                  F.bit_xor(F.xxhash64("page", "n")).alias("vector"))
             .filter(F.col("pages") >= MIN_PAGES).transform(stored))
    # Few tokens are on half the pages of a host, however many pages it has.
    hosts = found.filter("path = '' and text is null").select("host", F.col("pages").alias("all_pages"))
    shared = found.join(hosts, "host").withColumn("share", F.col("pages") / F.col("all_pages")).filter("share >= 0.5")
    return shared.select("host", "path", "text", "vector", "share", "chars").groupBy("host").applyInArrow(deduce, "host string, main string, fixed array<long>")


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and the article's text for each row of `pages` (page_id, url, html).

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    comments and what all pages of the host repeat. Blocks are joined by a
    blank. Null and empty pages give the empty text. Pages of hosts with few
    pages, or without a readable host, are judged by themselves. Repeated rows
    each have a row of their own; other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"))
    templates = learn_templates(rows).transform(stored)

    def run(batches):
        for batch in batches:
            texts = []
            for html, main, fixed in zip(*(batch.column(c) for c in ("html", "main", "fixed"))):
                texts.append(extract(read_blocks(html.as_py())[0], main.as_py(), set(fixed.as_py() or ())))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:2])
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "main", "fixed").mapInArrow(run, f"{kinds}, text string")
