"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page is parsed to a tree of blocks,
in which neighbours with the same tag and class are folded into one repeated
slot, so that pages with more or fewer paragraphs have the same outline.  A
host's most common outline is its wrapper.  Every other outline is aligned
with it by simple tree matching, and for every slot of the wrapper the texts of
all pages are counted: a text that fills its slot on most pages is template, and
so is a slot that holds navigation, notices, forms or comments by its tag, class
or role.  What varies is content.

Only outlines, checksums and one wrapper per host are gathered; pages themselves
are never grouped.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import md5
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StringType

from tidemark.llm.shared import free_name, saved
from tidemark.session import ship_package

#: Elements without end tags, and elements whose content is no text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg object".split())
#: Elements that belong to a line of text and make no block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr
math semantics annotation annotation-xml mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom menclose mfenced maction
msub msup msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd""".split())
#: Start tags that end an open element of the first kind up to one of the second.
CLOSED_BY = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr"), "th": ("td th", "tr"), "option": ("option", "select")}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Tags, and names in classes, ids and roles, of what is not the article.
SIDE_TAGS = frozenset("nav footer aside form button select menu dialog head header".split())
MAIN_TAGS = frozenset("article main".split())
#: Blocks that no name marks as beside the article, nor any block around them.
KEPT_TAGS = MAIN_TAGS | {"html", "body"}
#: Blocks nested deeper than this share the slot of the one around them.
DEEPEST = 200
SIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie cookies
disclaimer disqus footer gdpr header masthead menu nav navbar navigation newsletter notice notices pagination paywall popup promo promoted related replies reply respond
search share sharing sidebar skip social sponsor sponsored subscribe subscription toolbar widget""".split())
#: Words that may stand beside those in a name, as in "site-footer"; others, as in "has-sidebar", change what it says.
PLACE_WORDS = frozenset("area bar bottom box container left list main right section site top wrapper".split())
#: Names that make any block a reader's comment, an article too, with the words that may follow them.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
COMMENT_PARTS = PLACE_WORDS | frozenset("body content item text thread".split())
#: Words in the names of a header that is the site's, even inside the article.
SITE_WORDS = frozenset("banner masthead nav navbar site".split())
#: The article is where its tag says, unless this many times as much text lies beside it.
MOST_BESIDE = 3

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true)""", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in RAW}


def _names_side(name: str) -> bool:
    words = set(re.split(r"[-_\d]+", name)) - {""}
    return not SIDE_WORDS.isdisjoint(words) and words <= SIDE_WORDS | PLACE_WORDS


def _names_comment(name: str) -> bool:
    first, *others = re.split(r"[-_\d]+", name)
    return first in COMMENT_WORDS and set(others) - {""} <= COMMENT_PARTS


@lru_cache(maxsize=100_000)
def _label(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The label of a block, its tag and class words, whether it is beside the article, and whether only its names say so."""
    names = " ".join("".join(n) for n in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    words = re.findall(r"[a-z]+", names)
    is_comment = tag not in ("html", "body", "main") and any(map(_names_comment, names.split()))
    sure = tag in SIDE_TAGS or is_comment or bool(_HIDDEN.search(attributes))
    named = not sure and tag not in KEPT_TAGS and any(map(_names_side, names.split()))
    return ".".join([tag, *sorted(set(words))]), sure or named, named


class Block:
    """A block element: its label, its child blocks, and its own text in the order of the page."""

    __slots__ = ("tag", "label", "side", "named", "children", "slot")

    def __init__(self, tag: str, label: str, side: bool, named: bool = False):
        self.tag, self.label, self.side, self.named, self.children, self.slot = tag, label, side, named, [], -1


def parse(page: str) -> Block:
    """The tree of a page.  Children are blocks and strings; unclosed and stray tags are borne as browsers do."""
    root = Block("", "", False)
    stack, text, at = [root], [], 0
    opened: Counter = Counter()  # tags on the stack, so that a deep one is searched only for what it has

    def close(i: int) -> None:
        opened.subtract(b.tag for b in stack[i:])
        del stack[i:]

    def end_text() -> None:
        if text:
            joined = " ".join(entities.unescape("".join(text)).split())
            if joined:
                stack[-1].children.append(joined)
            text.clear()

    while match := _MARKUP.search(page, at):
        text.append(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW and not closing:
            if not attributes.endswith("/"):
                end = _RAW_END[tag].search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in INLINE:  # only one that is beside the article matters
            if not (opened[tag] if closing else _label(tag, attributes)[1]):
                continue
        elif tag in VOID:
            text.append(" " if tag in ("br", "hr") else "")
            continue
        end_text()
        if closing:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in CLOSED_BY:
            ended, within = (names.split() for names in CLOSED_BY[tag])
            for i in range(len(stack) - 1, 0, -1) if any(opened[t] for t in ended) else ():
                if stack[i].tag in within:
                    break
                if stack[i].tag in ended:
                    close(i)
                    break
        elif tag in ENDS_PARAGRAPH and stack[-1].tag == "p":
            close(len(stack) - 1)
        block = Block(tag, *_label(tag, attributes))
        stack[-1].children.append(block)
        if tag in KEPT_TAGS:
            for b in stack:
                if b.named:
                    b.side = b.named = False
        if not attributes.endswith("/"):
            stack.append(block)
            opened[tag] += 1
    text.append(page[at:])
    end_text()
    return root


def fold(root: Block) -> str:
    """The outline of a tree in JSON: its label and the outlines of its slots.

    Slots are numbered from the top, each before those in it; every block gets
    the number of its slot.
    """
    number = iter(range(1 << 60))

    def folded(blocks: list[Block], depth: int) -> list:
        slot = next(number)
        if depth == DEEPEST:
            todo = list(blocks)
            while todo:
                b = todo.pop()
                b.slot = slot
                todo.extend(c for c in b.children if isinstance(c, Block))
            return [blocks[0].label, []]
        groups: dict[str, list[Block]] = {}
        for b in blocks:
            b.slot = slot
            for c in b.children:
                if isinstance(c, Block):
                    groups.setdefault(c.label, []).append(c)
        return [blocks[0].label, [folded(g, depth + 1) for g in groups.values()]]

    return json.dumps(folded([root], 1), separators=(",", ":"))


def _sizes(outline: list) -> int:
    """Appends to each node the number of slots it spans, itself included."""
    outline.append(1 + sum(_sizes(c) for c in outline[1]))
    return outline[2]


@lru_cache(maxsize=20_000)
def align(outline: str, wrapper: str) -> tuple[int, ...]:
    """For each slot of an outline, the slot of the wrapper it matches, or -1.

    Simple tree matching: slots match if their tags are the same and their
    parents match; among the children of a matching pair, in order, those pairs
    are taken that match the most slots.  Equal classes count a little more.
    """
    ours, theirs = json.loads(outline), json.loads(wrapper)
    matched = [-1] * _sizes(ours)
    if outline == wrapper:
        return tuple(range(len(matched)))
    _sizes(theirs)

    def match(a: list, b: list, at_a: int, at_b: int) -> tuple[float, list[tuple[int, int]]]:
        if a[0].partition(".")[0] != b[0].partition(".")[0]:
            return 0.0, []
        starts_b = [at_b + 1]
        for child in b[1]:
            starts_b.append(starts_b[-1] + child[2])
        best = [(0.0, [])] * (len(b[1]) + 1)
        at = at_a + 1
        for child in a[1]:
            row = [(0.0, [])]
            for j, other in enumerate(b[1]):
                score, pairs = match(child, other, at, starts_b[j])
                taken = (best[j][0] + score, best[j][1] + pairs) if score else (-1.0, [])
                row.append(max(taken, best[j + 1], row[j], key=lambda r: r[0]))
            best, at = row, at + child[2]
        score, pairs = best[-1]
        return score + (1.1 if a[0] == b[0] else 1.0), [(at_a, at_b), *pairs]

    for ours_at, theirs_at in match(ours, theirs, 0, 0)[1]:
        matched[ours_at] = theirs_at
    return tuple(matched)


def slot_texts(root: Block) -> dict[int, int]:
    """A checksum of the text that lies directly in each slot of a folded tree."""
    sums: dict[int, int] = {}
    todo = [root]
    while todo:
        block = todo.pop()
        for c in block.children:
            if isinstance(c, Block):
                todo.append(c)
            else:
                sums[block.slot] = crc32(c.encode("utf-8", "replace"), sums.get(block.slot, 0))
    return sums


def main_text(page: str | None, wrapper: str | None, fixed: list[int] | None) -> str:
    """The text of a page's article, its blocks joined by one space.

    That is what its article or main elements hold, unless most of the page's text
    lies beside them: then they are teasers, and all text counts.

    ``fixed`` holds the template texts of the host, each as ``text_key`` of its
    slot in ``wrapper``; only text equal to them is dropped.  If less than a
    tenth is left then, the page is a copy and its constant text the article.
    """
    root = parse(page or "")
    mapping = align(fold(root), wrapper) if wrapper and fixed else ()
    template = set(fixed or ())
    constant = {slot for slot, text in slot_texts(root).items() if text_key(mapping[slot], text) in template} if mapping else set()
    found: list[tuple[str, bool, bool]] = []
    todo: list[tuple[Block | str, bool, bool]] = [(root, False, False)]
    while todo:
        part, within, same = todo.pop()
        if isinstance(part, str):
            found.append((part, within, same))
            continue
        within, same = within or part.tag in MAIN_TAGS, part.slot in constant
        todo.extend((c, within, same) for c in reversed(part.children)
                    if isinstance(c, str) or not c.side or within and c.tag == "header" and SITE_WORDS.isdisjoint(c.label.split(".")))
    inside = sum(len(t) for t, is_within, _ in found if is_within)
    beside = sum(len(t) for t, is_within, same in found if not is_within and not same)
    has_main = any(is_within for _, is_within, _ in found) and beside <= MOST_BESIDE * inside
    texts = [(t, same) for t, is_within, same in found if is_within or not has_main]
    own = [t for t, same in texts if not same]
    return " ".join(own if 10 * sum(map(len, own)) >= sum(len(t) for t, _ in texts) else [t for t, _ in texts])


def text_key(slot: int, text: int) -> int:
    """A slot of a wrapper and the checksum of a text in it, as one number."""
    return slot << 32 | text


def host_of(url: str) -> Column:
    """The host in a URL column, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Host, digest and outline of every page, and the slots that hold text with its checksums."""
    for batch in batches:
        rows = {}
        for host, page in zip(batch["host"].to_pylist(), batch["page"].to_pylist()):
            key = host, md5((page or "").encode("utf-8", "replace")).digest()
            if key not in rows:
                root = parse(page or "")
                outline, texts = fold(root), slot_texts(root)
                rows[key] = outline, list(texts), list(texts.values())
        columns = zip(*[(*key, *row) for key, row in rows.items()]) if rows else [[]] * 5
        types = pa.string(), pa.binary(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "digest", "outline", "slots", "texts"])


@arrow_udf(ArrayType(LongType()))
def _aligned(outlines: pa.Array, wrappers: pa.Array, slots: pa.Array, texts: pa.Array) -> pa.Array:
    """The ``text_key`` of each text whose slot the wrapper has."""
    keys = []
    for outline, wrapper, at, sums in zip(*(c.to_pylist() for c in (outlines, wrappers, slots, texts))):
        mapping = align(outline, wrapper)
        keys.append([text_key(mapping[s], t) for s, t in zip(at, sums) if mapping[s] >= 0])
    return pa.array(keys, pa.list_(pa.int64()))


def induce_wrappers(pages: DataFrame, url_column: str = "url", html_column: str = "html", *, least_pages: int = 5, constant: float = 0.9) -> DataFrame:
    """One wrapper per host: ``host``, ``wrapper`` (an outline) and ``fixed`` (its template texts, see ``text_key``).

    A text is template if at least ``least_pages`` pages have its slot and it
    fills it on a share of at least ``constant`` of them.  Copies of a page count
    once.
    """
    ship_package(pages.sparkSession)
    outlines = pages.select(host_of(url_column).alias("host"), F.col(html_column).alias("page")).mapInArrow(
        _outlines, "host string, digest binary, outline string, slots array<int>, texts array<bigint>")
    outlines = saved(outlines.dropDuplicates(["host", "digest"]), "outlines")
    wrappers = outlines.groupBy("host", "outline").count().groupBy("host").agg(F.max_by("outline", F.struct("count", "outline")).alias("wrapper"))
    keys = outlines.join(wrappers, "host").select("host", F.explode(_aligned("outline", "wrapper", "slots", "texts")).alias("key"))
    texts = keys.groupBy("host", "key").agg(F.count(F.lit(1)).alias("pages"))
    fixed = texts.groupBy("host", F.shiftright("key", 32).alias("slot")).agg(
        F.sum("pages").alias("all"), F.max("pages").alias("most"), F.max_by("key", "pages").alias("key")).where(
        (F.col("all") >= least_pages) & (F.col("most") >= constant * F.col("all")))
    fixed = fixed.groupBy("host").agg(F.sort_array(F.collect_list("key")).alias("fixed"))
    return wrappers.join(fixed, "host", "left")


@arrow_udf(StringType())
def _main_texts(pages: pa.Array, wrappers: pa.Array, fixed: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist(), wrappers.to_pylist(), fixed.to_pylist()), pa.string())


def with_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", *, output: str = "text", **options) -> DataFrame:
    """``pages`` with the main text of each in a column ``output``; empty for null and for pages without any.

    Character references are decoded, white space within a block becomes one
    space, and nothing is cut short.  An existing column ``output`` is an error.
    """
    if free_name(pages, output) != output:
        raise ValueError(f"the table already has a column {output}")
    wrappers = saved(induce_wrappers(pages, url_column, html_column, **options), "wrappers")
    names = {c: free_name(pages, f"page_{c}") for c in wrappers.columns}
    wrappers = wrappers.select(*[F.col(c).alias(n) for c, n in names.items()])
    joined = pages.join(wrappers, host_of(url_column) == F.col(names["host"]), "left")
    return joined.withColumn(output, _main_texts(html_column, names["wrapper"], names["fixed"])).select(*pages.columns, output)
