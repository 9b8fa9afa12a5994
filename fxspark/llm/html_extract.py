"""Extract the main text of web pages.

Where a page marks its main content, the markup decides. Of other pages the text blocks are read as one stream of words; the
passages that a suffix array over the pages of a host shows on several of them are boilerplate, and what is left is the text.
The text of a host too large for one array is cut into overlapping stretches, dealt so that equal word sequences meet in one of several.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.functions.joins import lookup
from fxspark.llm.suffix_array import repeated_sequences
from fxspark.llm.text import mix
from fxspark.session import new_work_dir

#: Elements whose text is never content, and elements without an end tag.
SKIPPED = set("script style noscript template head title nav header footer aside form button select textarea iframe object svg canvas dialog menu".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = set("address article blockquote body caption dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li main ol p pre section summary table td th tr ul".split())
#: Words in an element's class, id or role that mark it as no part of the article.
MARKS = set(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner sidebar menu nav navbar navigation breadcrumb breadcrumbs header masthead "
    "footer cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription share sharing social related recommended comment comments disqus respond replies "
    "contentinfo complementary search login alert".split()
)
#: Of these, words that mark comments or a list of other articles wherever they stand in a name, and the starts of names that only
#: describe what an element holds, such as "with-sidebar".
LISTS, DESCRIBED = set("comment comments disqus respond replies related recommended".split()), ("has", "with", "without", "no")
#: Other words in the names of such parts. Inside an article a name marks a part only if it has no further words: ``related-posts`` does, ``related-work`` doesn't.
LAYOUT = set(
    "area article articles bar block body bottom box button buttons card cards column container content form grid group holder inner item items link links list module "
    "panel post posts row section slot stories story thread title top unit widget wrap wrapper".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: How firmly text is skipped: not at all, until an ``article`` or ``main`` element starts, until ``main`` starts, or to the element's end.
SHOWN, TO_ARTICLE, TO_MAIN, TO_END = range(4)

#: Elements that start tags end without an end tag, as far out as the nearest element of the second set.
_BOUNDS = (BLOCKS | SKIPPED) - {"address", "div", "p"}
_ITEM, _TERM, _CELL = {"li"}, {"dt", "dd"}, {"td", "th"}
_ROW = _CELL | {"tr", "caption"}
_ROWS = _ROW | {"thead", "tbody", "tfoot"}
IMPLIED = {
    **dict.fromkeys(_ITEM, (_ITEM, _BOUNDS - _ITEM)),
    **dict.fromkeys(_TERM, (_TERM, _BOUNDS - _TERM)),
    **dict.fromkeys(_CELL, (_CELL, {"table"})),
    "tr": (_ROW, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROWS, {"table"})),
}
#: Start tags that end a paragraph, and elements that keep one outside them open.
ENDS_PARAGRAPH = (BLOCKS | set("aside center dialog fieldset footer form header hgroup menu nav search".split())) - set("body caption td th tr".split())
KEEPS_PARAGRAPH = set("button caption object table td template th".split())
#: What stands in ``head``; any other start tag ends it.
IN_HEAD = set("base link meta noscript script style template title".split())

#: Words that repeat on several pages of a host before they count as boilerplate, and words of a host that one task compares.
REPEATED, TASK_WORDS = 6, 200_000
#: Parts of a large host for each suffix array that compares their stretches.
SLOT_PARTS = 4


class _Page(HTMLParser):
    """Text blocks of a page, each with whether it lies in an ``article`` or in the ``main`` element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.skips: list[int] = [SHOWN]  # that of the page, then one for each open element
        self.parts: list[str] = []
        self.blocks: list[tuple[str, bool, bool]] = []

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((text, "article" in self.open, "main" in self.open))
            self.parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
        elif tag == "br":
            self.parts.append(" ")
        self._end_implied(tag)
        if tag in VOID:
            return
        skip = self.skips[-1]
        if tag == "main" and skip <= TO_MAIN or tag == "article" and skip == TO_ARTICLE and tag not in self.open:
            skip = SHOWN
        self.skips.append(max(skip, self._skip(tag, attrs)))
        self.open.append(tag)

    def _skip(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in SKIPPED:
            return TO_ARTICLE if tag == "form" else TO_END  # a form can hold the whole page
        if not attrs or tag in ("html", "body", "main"):
            return SHOWN
        if any(name == "hidden" for name, _ in attrs):
            return TO_END
        telling = ("class", "role") if tag in HEADINGS else ("class", "id", "role")  # a heading's id is often made of its text
        names = {n for name, value in attrs if name in telling for n in (value or "").lower().split()}
        if "article" in self.open:
            names = {n for n in names if MARKS | LAYOUT >= set(re.findall("[a-z]+", n))}
        parts = [re.split(r"[^a-z]+", n) for n in names]
        if tag == "article":
            return TO_END if any({"comment", "comments"} & set(p) for p in parts) else SHOWN
        if any(LISTS & set(p) and p[0] not in DESCRIBED for p in parts):
            return TO_END
        if names & MARKS:
            return TO_MAIN
        return TO_ARTICLE if any(MARKS & set(p) for p in parts) else SHOWN

    def _end_implied(self, tag: str) -> None:
        """End the elements that have no end tag but can't hold ``tag``."""
        if self.open and self.open[-1] == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in ENDS_PARAGRAPH and "p" in self.open:
            self._end_within({"p"}, KEEPS_PARAGRAPH)
        if tag in IMPLIED:
            self._end_within(*IMPLIED[tag])

    def _end_within(self, ended: set[str], bounds: set[str]) -> None:
        last = None
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k] in bounds:
                break
            if self.open[k] in ended:
                last = k
        if last is not None:
            self._close(last)

    def _close(self, at: int) -> None:
        """Close the open element at this depth and all that it holds."""
        del self.open[at:], self.skips[at + 1 :]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if tag in self.open:
            self._close(len(self.open) - 1 - self.open[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if self.skips[-1] == SHOWN:
            self.parts.append(data)


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """The text blocks of a page's content, and whether its markup names that content."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    for column in (1, 2):
        if chosen := [b[0] for b in page.blocks if b[column]]:
            return chosen, True
    return [b[0] for b in page.blocks], not page.blocks


def _without(page: list[list[str]], starts: np.ndarray) -> list[str]:
    """The blocks of a page, given as words, without the sequences of ``REPEATED`` words that begin at ``starts``."""
    edge = np.zeros(sum(map(len, page)) + 1, np.int64)
    edge[starts] += 1
    edge[starts + REPEATED] -= 1
    gone, at, kept = np.cumsum(edge) > 0, 0, []
    for block in page:
        if left := [w for w, cut in zip(block, gone[at : at + len(block)].tolist(), strict=True) if not cut]:
            kept.append(" ".join(left))
        at += len(block)
    return kept


def _several(starts: np.ndarray, groups: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Of repeated sequences, given by group, the starts of those with several owners."""
    if not len(starts):
        return starts
    new = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    several = np.maximum.reduceat(owner, new) > np.minimum.reduceat(owner, new)
    return np.sort(starts[np.repeat(several, np.diff(np.r_[new, len(groups)]))])


def unique_runs(pages: list[list[str]]) -> list[list[str]]:
    """The blocks of each page without the word sequences that other pages hold too. Equal pages count as one."""
    words = [[block.split(" ") for block in page] for page in pages]
    ids: dict[str, int] = {}
    streams = [np.array([ids.setdefault(w, len(ids)) for block in page for w in block], np.int64) for page in words]
    first: dict[bytes, int] = {}
    same = [first.setdefault(s.tobytes(), len(first)) for s in streams]
    own = [np.frombuffer(s, np.int64) for s in first]
    starts, groups = repeated_sequences(own, REPEATED)
    edges = np.cumsum([0, *(len(s) + 1 for s in own)])
    starts = _several(starts, groups, np.searchsorted(edges, starts, side="right") - 1)
    cuts = np.searchsorted(starts, edges)
    return [_without(page, starts[cuts[k] : cuts[k + 1]] - edges[k]) for page, k in zip(words, same, strict=True)]


def _hashed(page: list[list[str]]) -> np.ndarray:
    """A number for each word of a page, the same in every task."""
    found = [w for block in page for w in block]
    own = {w: int.from_bytes(blake2b(w.encode(), digest_size=8).digest()) for w in set(found)}
    return np.array([own[w] for w in found], np.uint64)


def _sequences(words: np.ndarray) -> np.ndarray:
    """A name for the ``REPEATED`` words from each place on."""
    n = max(0, len(words) - REPEATED + 1)
    total = np.zeros(n, np.uint64)
    for k in range(REPEATED):
        total = mix(total * np.uint64(2 * REPEATED + 1) + words[k : k + n])
    return total


def stretches(words: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut pages into overlapping stretches that hold each sequence of ``REPEATED`` words once: their keys, starts and ends.

    ``page`` is the place in the table of each word's page. The key is the least hash of three words in a row in each of a
    stretch's sequences, so equal sequences have equal keys.
    """
    n = max(0, len(words) - REPEATED + 1)
    triples = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])
    keys = np.minimum.reduce([triples[k : k + n] for k in range(REPEATED - 2)])
    whole = page[:n] == page[len(page) - n :]
    change = (keys[1:] != keys[:-1]) | (page[1:n] != page[: max(0, n - 1)])
    first = np.flatnonzero(whole & np.r_[True, change | ~whole[:-1]][:n])
    last = np.flatnonzero(whole & np.r_[change | ~whole[1:], True][-n:] if n else whole)
    return keys[first], first, last + REPEATED


def _joined(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of these starts and sizes, one after the other."""
    return words[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _distinct(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """Which stretches to keep so that each text stays with its least and its greatest page, which tell whether there are several."""
    if not len(starts):
        return starts
    edges = np.cumsum(sizes) - sizes
    place = np.arange(1, sizes.sum() + 1) - np.repeat(edges, sizes)
    texts = np.add.reduceat(mix(_joined(words, starts, sizes) + mix(place.astype(np.uint64))), edges)
    order = np.lexsort((pages, texts))
    new = texts[order][1:] != texts[order][:-1]
    return order[np.r_[True, new] | np.r_[new, True]]


def shared_sequences(words: np.ndarray, sizes: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences that a suffix array over stretches shows on different pages: for each place, the number of its stretch and the sequence's name."""
    edges = np.cumsum(np.r_[0, sizes + 1])
    inside = np.ones(edges[-1], bool)
    inside[edges[1:] - 1] = False
    ids, joined = np.zeros(len(inside), np.int64), np.zeros(len(inside), np.uint64)
    ids[inside], joined[inside] = np.unique(words, return_inverse=True)[1] + 1, words
    starts, groups = repeated_sequences([ids], REPEATED)
    owner = np.searchsorted(edges, starts, side="right") - 1
    whole = starts + REPEATED < edges[owner + 1]
    starts = _several(starts[whole], groups[whole], pages[owner[whole]])
    return np.searchsorted(edges, starts, side="right") - 1, _sequences(joined)[starts]


def extract_text(pages: DataFrame, *, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text: its blocks in order with an empty line between them.

    Character references are decoded and white space inside a block becomes one space. A page without content has an
    empty text. Pages whose markup names no main content are compared with all others of their host, in several suffix
    arrays where it has more than ``TASK_WORDS`` words; a page without a comparable one keeps all its blocks.
    """
    pages = pages.drop("text") if html != "text" else pages
    rest = [c for c in pages.columns if c != html]
    kept = pages.select(*rest, F.col(html).alias("__html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(h) for h in batch["__html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([b for b, _ in found], pa.list_(pa.string())), pa.array([named for _, named in found])], names=[*rest, "__blocks", "__named"])

    schema = kept.select(*rest, F.array(F.lit("")).alias("__blocks"), F.lit(True).alias("__named")).schema
    work = new_work_dir(pages.sparkSession, "pages")
    kept.mapInArrow(read, schema).write.parquet(work)
    found = pages.sparkSession.read.schema(schema).parquet(work)
    joined = F.array_join("__blocks", "\n\n").alias("text")
    return found.where("__named").select(*rest, joined).unionAll(_without_boilerplate(found.where("not __named"), url, id).select(*rest, joined))


def _without_boilerplate(found: DataFrame, url: str, id: str) -> DataFrame:
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url)), r"^[a-z]+://([^/?#]+)", 1), F.lit(""))
    n_words = F.size(F.split(F.array_join("__blocks", " "), " "))
    parts = F.ceil(F.sum(n_words) / TASK_WORDS).alias("__parts")
    large = found.groupBy(host.alias("__host")).agg(parts).where("__parts > 1")
    dealt = lookup(found.withColumn("__host", host), large, "__host", "left")

    def cleaned(table: pa.Table) -> pa.Table:
        return _with_blocks(table, unique_runs(table["__blocks"].to_pylist()))

    small = dealt.where("__parts is null")
    return small.groupBy("__host").applyInArrow(cleaned, small.schema).drop("__parts").unionByName(_of_large_hosts(dealt.where("__parts > 1"), url, id))


def _with_blocks(table: pa.Table, blocks: list[list[str]]) -> pa.Table:
    return table.set_column(table.schema.get_field_index("__blocks"), "__blocks", pa.array(blocks, pa.list_(pa.string())))


def _of_large_hosts(dealt: DataFrame, url: str, id: str) -> DataFrame:
    """As ``unique_runs`` over all pages of each host, which lie in ``__parts`` parts.

    Each part sends its stretches, once each, to the suffix arrays of the host, and gets back the names of the sequences that
    different pages hold. So no task holds a large host, and of a passage on all of its pages only the edges come once a page.
    """
    dealt = dealt.withColumn("__part", F.pmod(F.xxhash64(id, url, "__blocks"), F.col("__parts")))

    def sent(table: pa.Table) -> pa.Table:
        found = [_hashed([block.split(" ") for block in page]) for page in table["__blocks"].to_pylist()]
        pages = np.array([int.from_bytes(blake2b(words.tobytes(), digest_size=8).digest()) for words in found], np.uint64)
        words, page = np.concatenate(found), np.repeat(np.arange(len(found)), [len(words) for words in found])
        keys, starts, ends = stretches(words, page)
        kept = _distinct(words, starts, ends - starts, pages[page[starts]])
        slot = (keys[kept] % np.uint64(1 + table["__parts"][0].as_py() // SLOT_PARTS)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        here, at = np.unique(slot[order], return_index=True)
        own = np.split(kept[order], at[1:])[: len(here)]
        same = [pa.array([table[c][0].as_py()] * len(here), table[c].type) for c in ("__host", "__part")]
        blobs = [(_joined(words, starts[k], ends[k] - starts[k]), ends[k] - starts[k], pages[page[starts[k]]]) for k in own]
        return pa.table([*same, pa.array(here), *(pa.array([b[c].tobytes() for b in blobs], pa.binary()) for c in range(3))], ["__host", "__part", "slot", "words", "sizes", "pages"])

    def compared(table: pa.Table) -> pa.Table:
        words, sizes, pages = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("words", np.uint64), ("sizes", np.int64), ("pages", np.uint64)))
        at, names = shared_sequences(words, sizes, pages)
        row = np.repeat(np.arange(len(table)), [len(b) // 8 for b in table["sizes"].to_pylist()])[at]
        own = np.split(names, np.searchsorted(row, np.arange(1, len(table))))
        return pa.table([table["__host"], table["__part"], pa.array([np.unique(x).tobytes() for x in own], pa.binary())], ["__host", "__part", "names"])

    def cleaned(pages: pa.Table, answers: pa.Table) -> pa.Table:
        repeated = np.frombuffer(b"".join(answers["names"].to_pylist()), np.uint64)
        words = [[block.split(" ") for block in page] for page in pages["__blocks"].to_pylist()]
        return _with_blocks(pages, [_without(page, np.flatnonzero(np.isin(_sequences(_hashed(page)), repeated))) for page in words])

    asked = dealt.select("__host", "__part", "__parts", "__blocks").groupBy("__host", "__part").applyInArrow(sent, "__host string, __part long, slot long, words binary, sizes binary, pages binary")
    answers = asked.groupBy("__host", "slot").applyInArrow(compared, "__host string, __part long, names binary")
    return dealt.groupBy("__host", "__part").cogroup(answers.groupBy("__host", "__part")).applyInArrow(cleaned, dealt.schema).drop("__part", "__parts")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
