"""Main text of web pages, by a vote of each host's pages on where it lies.

Pages of one site share a layout. Each page scores its containers by the text
that they hold outside menus, adverts and the like, and votes for the best one's
path: the tags and first classes from the body down, without digits. The path
with the most votes on a host is then read from all its pages, so that a page
with an unusually long sidebar or hardly any text doesn't go its own way. A page
without the winning path is read by its own best one.

Names such as "comments" mark additions, but also wrappers like "page-with-comments", and
a form may hold a search field or the whole page. Text in marked elements counts less, and
is left out unless they hold the best container. Names never hide a heading. A header
outside <article> and <main> belongs to the article if it has a heading that is no link, has no menu, and
doesn't stand right below the body.

A null or empty html gives an empty text. A null url, or one without a host,
counts as one host of its own. Ties go to the path that sorts last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.llm.scratch import stored

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre
search section summary table tbody td tfoot th thead tr ul""".split())
#: Blocks that a site's layout is made of.
CONTAINERS = frozenset("article body center div form main section table td".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
OTHER = frozenset("""aside audio button canvas datalist dialog footer head iframe label legend map menu nav noscript object
script search select style svg template textarea title video""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words of classes, ids and roles that mark menus, notices, adverts, comments and other additions.
OTHER_WORDS = frozenset("""ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
comment comments complementary consent contentinfo cookie cookies disqus footer form gdpr login menu menubar modal nav navbar
navigation newsletter notice notices notification overlay pager pagination popup promo promoted promotion recommended
related replies reply respond search share sharing sidebar signup skip social sponsor sponsored sponsors subscribe
subscription teaser toolbar tracking widget widgets""".split())
#: Words among these that say what a paragraph's own text is.
TEXT_WORDS = frozenset("related response search teaser".split())
#: What text counts in the score for each marked element around it.
MARKED = 0.2
FEW_HOSTS = 100_000
HOST_SHARES = 64
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


Block = tuple[str, str, int, tuple[str, ...]]


def _below(path: str, root: str) -> bool:
    return (path + "/").startswith(root + "/")


class _Blocks(HTMLParser):
    """A page as blocks: each (path of its container, text, characters inside links, marked elements around it).

    A marked element is given as the path of the outermost container in it that holds the block, itself
    included; if there is none, as a path that holds nothing. Elements that never hold an article are left out.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Tag, container path, whether it is left out, and the depth of the outermost container in each marked element.
        self.open: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = 0
        self.header: list | None = None  # its place among the open elements, its first block, whether it has a title and a menu

    def end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                _, path, _, marks = self.open[-1]
                steps = path.split("/")
                if self.header and any(tag in HEADINGS for tag, *_ in self.open[self.header[0]:]) and 2 * self.linked < len(text):
                    self.header[2] = True
                self.blocks.append((path, text, self.linked, tuple("/".join(steps[:n + 1]) if n < len(steps) else path + "/" for n in marks)))
            self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag in EMPTY:
            self.handle_data(" " if tag == "br" else "")
            return
        if tag == "p" and self.open[-1][0] == "p":
            self.open.pop()
        _, path, other, marks = self.open[-1]
        about = dict(attrs)
        named = " ".join(about.get(k) or "" for k in ("class", "id", "role"))
        apart = tag == "header" and "article" not in path and "main" not in path
        other = (other or tag in OTHER or "hidden" in about or about.get("aria-hidden") == "true"
                 or "display:none" in (about.get("style") or "").replace(" ", "") or apart and path.count("/") < 2)
        words = {w.lower() for w in _WORD.findall(named)} & OTHER_WORDS
        if (tag == "form" or tag not in HEADINGS | {"body", "html", "article", "main"} and words - (TEXT_WORDS if tag == "p" else frozenset())
                or tag == "article" and "comment" in named.lower()):
            marks = *marks, path.count("/") + 1
        elif apart:
            marks = *marks, path.count("/")  # its article lies in the container around it
        if apart and not other and not self.header:
            self.header = [len(self.open), len(self.blocks), False, False]
        elif tag in ("nav", "menu") and self.header:
            self.header[3] = True
        if tag in CONTAINERS:
            first = re.sub(r"[\d/]+", "", (about.get("class") or "").split(" ")[0])
            path = f"{path}/{tag}.{first}" if first else f"{path}/{tag}"
        self.open.append((tag, path, other, marks))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if self.header and i <= self.header[0]:
                    _, first, titled, menu = self.header
                    if menu or not titled:  # the site's own header
                        del self.blocks[first:]
                    self.header = None
                del self.open[i:]
                break
            if (tag == "p" or tag not in BLOCKS | OTHER) and self.open[i][0] in CONTAINERS:
                break  # a paragraph or inline element holds no containers, so that its end tag closes none

    def handle_data(self, data: str) -> None:
        if data and not self.open[-1][2]:
            self.text.append(data)
            if any(tag == "a" for tag, *_ in self.open[-3:]):
                self.linked += len(data)


def text_blocks(html: str | None) -> list[Block]:
    """Container path, text, linked characters and marked elements of each block of a page that may belong to its article."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _with_neighbours(blocks: list[Block], best: str) -> str:
    """The path of the container around best and the parts of its article beside it.

    Any text beside it that isn't mostly links is such a part, but right below the body, where
    sites have their own notes, only if there is at least a quarter as much as in the article so far.
    """
    texts = [(path, len(text) - 2 * linked) for path, text, linked, marks in blocks
             if 2 * linked < len(text) and all(_below(best, m) for m in marks)]
    while above := best.rpartition("/")[0]:
        inside = sum(n for path, n in texts if _below(path, best))
        beside = sum(n for path, n in texts if _below(path, above)) - inside
        if not beside or above.count("/") == 1 and above.startswith("/body") and 4 * beside < inside:
            break
        best = above
    return best


def best_path(blocks: list[Block]) -> str:
    """The path of the container with the most text that isn't links, with its neighbours, or of the article around it.

    If marked elements inside that article hold the container, the way on to the innermost of them follows after "//".
    """
    scores: dict[str, float] = {}
    for path, text, linked, marks in blocks:
        score = (len(text) - 2 * linked) * MARKED ** len(marks)
        scores[path] = scores.get(path, 0) + score
        above = path.rpartition("/")[0]
        if above:
            scores[above] = scores.get(above, 0) + score / 2
    if not scores:
        return ""
    best = max(scores, key=lambda path: (scores[path], path))
    steps = best.split("/")
    for i, step in enumerate(steps):
        if step.partition(".")[0] in ("article", "main"):
            root = "/".join(steps[:i + 1])
            break
    else:
        root = _with_neighbours(blocks, best)
    held = max((m for path, _, _, marks in blocks if _below(path, best) for m in marks if _below(best, m)), key=len, default="")
    return f"{root}/{held[len(root):]}" if len(held) > len(root) else root


def article_text(html: str | None, path: str | None) -> str:
    """The blocks below a path, one a line; below the page's own best path if it has none there."""
    blocks = text_blocks(html)
    for found in (path or "", best_path(blocks)):
        root, inner = found.partition("//")[0], found.replace("//", "/")
        if lines := [text for at, text, _, marks in blocks if root and _below(at, root) and all(_below(inner, m) for m in marks)]:
            return "\n".join(lines)
    return "\n".join(text for _, text, _, marks in blocks if not marks)


def article_texts(pages: DataFrame) -> DataFrame:
    """pages (url, html and others) with text, the article of each page, instead of html."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(text_blocks(html.as_py())) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(h.as_py(), p.as_py()) for h, p in zip(batch.column("html"), batch.column("path"))]
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])

    others = [c for c in pages.columns if c not in ("html", "text")]
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))
    whole = pages.select(F.struct(*[f"`{c}`" for c in others]).alias("page"), "html", host.alias("host"))
    winners = stored(whole.select("host", "html").mapInArrow(votes, "host string, path string").where("path != ''")
                     .groupBy("host", "path").count()
                     .groupBy("host").agg(F.max(F.struct("count", "path")).path.alias("path")), "paths")
    # Pages stay where they are while the hosts' paths are few. Otherwise each host's pages go to several tasks.
    if winners.count() <= FEW_HOSTS:
        joined = whole.join(F.broadcast(winners), "host", "left")
    else:
        shares = F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))).alias("share")
        joined = (whole.withColumn("share", F.pmod(F.xxhash64("html"), F.lit(HOST_SHARES)).cast("int"))
                  .join(winners.select("*", shares), ["host", "share"], "left"))
    page = joined.schema["page"].dataType.simpleString()
    return joined.select("page", "html", "path").mapInArrow(read, f"page {page}, text string").select("page.*", "text")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page of the folder's table."""
    return (article_texts(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
