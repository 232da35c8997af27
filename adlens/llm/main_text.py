"""Extract the main text of web pages, with the pages of a host agreeing on where it stands.

A page votes for its smallest container that holds most of its prose. A container goes by the tags and classes on the
way to it, with long numbers left out, so that the pages of one template name it alike. Spark counts the votes per host,
and every page is then read again from the containers its host has chosen. A short article beside a long advert or
a long thread of comments is found that way, because the other pages of its host know the place.

Parts that are no article by their tag, role or name (menus, adverts, forms, comments and so on) never count.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.tokens import slices
from adlens.operators.joins import bounded_broadcast
from adlens.session import work_path
from adlens.sources.tables import read_table

PROSE_SHARE = 0.75
LEAST_VOTES = 0.1
MARKUP = re.compile(r"""<(?:!--(?:>|->|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)((?>[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
                        |[!?/][^>]*+(?:>|\Z))""", re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
# Elements whose content is no markup.
RAW = {t: re.compile(rf"</{t}(?=[\s/>]|\Z)", re.I) for t in ("script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article center div main section td".split())
NO_ARTICLE = frozenset("aside audio button canvas datalist dialog footer head header iframe menu nav noembed noframes noscript "
                       "object script select style svg template textarea title video".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in a class or id that mark a part as no article.
NAMES = frozenset("ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies copyright discussion disqus footer gdpr header masthead menu menus modal nav navbar navigation "
                  "newsletter notice notices overlay pager pagination popup promo promoted promotion recommended related replies reply "
                  "respond share sharing sidebar sidebars signup social sponsor sponsored subscribe toolbar widget widgets".split())
# A class with one of these words tells what the page has, not what the element is.
LAYOUT = frozenset("has layout no with without".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
SCOPE = frozenset("table td th caption button object template".split())
CLOSES_P = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 "
                     "h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul".split())
# What a new element of each kind closes, and where the search for it ends.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            **{t: ({"thead", "tbody", "tfoot"}, {"table"}) for t in ("thead", "tbody", "tfoot")}}
MEMO_TAGS = 50_000


def looks_like_no_article(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element is page furniture by its role, its name, or because it is hidden."""
    style = attributes.get("style", "").replace(" ", "").lower()
    if (attributes.get("role", "").lower() in ROLES or "hidden" in attributes or attributes.get("aria-hidden") == "true"
            or "display:none" in style or "visibility:hidden" in style):
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {w.lower() for w in WORDS.findall(name)}
        if words & NAMES and not words & LAYOUT:
            return True
    return False


class Page:
    """The text blocks of a page in order, and the containers they stand in.

    ``blocks`` holds (text, container, heading, link characters, list, form) with white space made single spaces.
    Container 0 is the page itself; ``parent`` and ``path`` give each container's parent and the hash of its path.
    """

    described: dict[tuple[str, str], tuple[str, bool]] = {}

    def __init__(self, html: str):
        self.blocks: list[tuple[str, int, bool, int, int, int]] = []
        self.parent, self.path = [0], [0]
        self.page_forms: set[int] = set()
        self.stack: list[tuple] = []
        self.open: dict[str, int] = {}
        self.held: list[str] = []
        self.linked = self.numbered = 0
        # What holds at the current place: container, in a dropped part, in a heading, in a link, outer list, form, in an article.
        self.now = (0, False, False, False, 0, 0, False)
        at, end = 0, len(html)
        while at < end:
            m = MARKUP.search(html, at)
            self._text(html[at: m.start() if m else end])
            if not m:
                break
            at = m.end()
            if m[2]:
                tag = m[2].lower()
                if m[1]:
                    self._close(tag)
                else:
                    self._start(tag, m[3])
                    if tag in RAW:
                        close = RAW[tag].search(html, at)
                        at = close.start() if close else end
        self._end_block()
        self._drop_menus()

    def _text(self, text: str) -> None:
        if text and not self.now[1]:
            text = unescape(text) if "&" in text else text
            self.held.append(text)
            if self.now[3]:
                self.linked += len("".join(text.split()))

    def _end_block(self) -> None:
        if self.held:
            text = " ".join("".join(self.held).split())
            if text:
                container, _, heading, _, outer_list, form, _ = self.now
                self.blocks.append((text, container, heading, self.linked, outer_list, form))
            self.held, self.linked = [], 0

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool]:
        """An element's generalised name, and whether it is no part of an article."""
        known = self.described.get((tag, attributes))
        if known is None:
            found: dict[str, str] = {}
            for name, value in ATTRIBUTE.findall(attributes):
                found.setdefault(name.lower(), unescape(value.strip("\"'")))
            # An element without a class goes by its id. Short numbers tell columns apart, long ones only pages.
            names = sorted(set(re.sub(r"\d{3,}", "#", found.get("class") or found.get("id", "")).split()))
            known = ".".join([tag, *names]), looks_like_no_article(tag, found)
            if len(self.described) >= MEMO_TAGS:
                self.described.clear()
            if len(attributes) < 200:
                self.described[tag, attributes] = known
        return known

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self.held:
                self.held.append(" ")
            return
        if tag in CLOSES_P and self.open.get("p"):
            self._close_sibling({"p"}, SCOPE)
        if tag in SIBLINGS and any(map(self.open.get, SIBLINGS[tag][0])):
            self._close_sibling(*SIBLINGS[tag])
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        name, dropped = self._describe(tag, attributes)
        container, drop, heading, link, outer_list, form, article = before = self.now
        if tag in CONTAINERS and not drop:
            self.parent.append(container)
            self.path.append(xxhash.xxh3_64_intdigest(name, self.path[container]))
            container = len(self.parent) - 1
        if form and (tag in ("article", "main", "h1")):
            self.page_forms.add(form)  # a form around the whole page
        self.numbered += 1
        own_header = tag == "header" and article
        self.now = (container, drop or dropped or (tag in NO_ARTICLE and not own_header), heading or tag in HEADINGS, link or tag == "a",
                    outer_list or self.numbered * (tag in ("ul", "ol")), self.numbered if tag == "form" else form, article or tag == "article")
        self.stack.append((tag, before))
        self.open[tag] = self.open.get(tag, 0) + 1

    def _close_sibling(self, tags: set[str], stop: set[str]) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag in tags:
                return self._pop(i)
            if tag in stop:
                return None

    def _pop(self, i: int) -> None:
        """Close element i of the stack and all within it."""
        if any(tag not in INLINE for tag, _ in self.stack[i:]):
            self._end_block()
        self.now = self.stack[i][1]
        for tag, _ in self.stack[i:]:
            self.open[tag] -= 1
        del self.stack[i:]

    def _close(self, tag: str) -> None:
        if not self.open.get(tag):
            return
        for i in range(len(self.stack) - 1, -1, -1):
            found = self.stack[i][0]
            if found == tag:
                return self._pop(i)
            # An end tag does not reach out of a table cell, nor that of an inline element out of a block.
            if found in SCOPE and tag not in ("table", "tr", "tbody", "thead", "tfoot") or tag in INLINE and found not in INLINE:
                return None

    def _drop_menus(self) -> None:
        """Leave out forms, and lists of nothing but links."""
        plain: dict[int, int] = {}
        for text, _, _, linked, outer_list, _ in self.blocks:
            is_link = linked >= len(text.replace(" ", ""))
            plain[outer_list] = plain.get(outer_list, 0) + 1 if is_link and plain.get(outer_list, 0) >= 0 else -1
        self.blocks = [b for b in self.blocks if (not b[4] or plain[b[4]] < 2) and (not b[5] or b[5] in self.page_forms)]

    def ballot(self) -> int | None:
        """Path of the smallest container with most of the page's prose; None for a page without text.

        One without a heading gives way to the next around it that has one and adds next to nothing else.
        """
        if not self.blocks:
            return None
        n = len(self.parent)
        prose, headings = np.zeros(n), np.zeros(n)
        for text, container, heading, linked, _, _ in self.blocks:
            (headings if heading else prose)[container] += max(len(text) - 2 * linked, 0.01)
        prose, headings = prose.tolist(), headings.tolist()
        for i in range(n - 1, 0, -1):  # children come after their parents
            prose[self.parent[i]] += prose[i]
            headings[self.parent[i]] += headings[i]
        weight = prose if prose[0] else headings
        best = max(i for i in range(n) if weight[i] >= PROSE_SHARE * weight[0])
        if not headings[best]:
            around = best
            while around and not headings[around]:
                around = self.parent[around]
            if prose[around] <= 1.05 * prose[best]:
                best = around
        return self.path[best]

    def text(self, chosen: list[int]) -> str:
        """The blocks in the containers of the first path that the page has, or else of the one it votes for."""
        present = set(self.path)
        wanted = next((p for p in chosen if p in present), None)
        if wanted is None:
            wanted = self.ballot()
        inside = [p == wanted for p in self.path]
        for i in range(1, len(inside)):
            inside[i] = inside[i] or inside[self.parent[i]]
        return "\n\n".join(b[0] for b in self.blocks if inside[b[1]])


def signed(path: int) -> int:
    return path - (1 << 64) if path >> 63 else path


def host_paths(pages: DataFrame) -> DataFrame:
    """The containers that at least a tenth of a host's pages vote for, most votes first: host, paths.

    ``pages`` holds host and html. Pages without a host or without text have no vote.
    """
    def run(batches):
        for part in slices(batches, "html"):
            votes = [Page(h).ballot() for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("host"), pa.array([None if v is None else signed(v) for v in votes], pa.int64())], ["host", "path"])

    votes = pages.where("host IS NOT NULL AND html IS NOT NULL").select("host", "html").mapInArrow(run, "host string, path long") \
        .where("path IS NOT NULL").groupBy("host", "path").agg(F.count("*").alias("n"))
    path = work_path(pages.sparkSession, "page-votes")
    votes.write.parquet(path)
    votes = pages.sparkSession.read.parquet(path)
    cast = votes.groupBy("host").agg(F.sum("n").alias("cast"))
    # At most ten paths of a host get that many votes.
    return votes.join(cast, "host").where(F.col("n") >= LEAST_VOTES * F.col("cast")).groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "path")))["path"].alias("paths"))


def with_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and ``n_chars``, its length in characters; other columns stay.

    Blocks of text are joined by an empty line. A null or empty page, or one without an article, has an empty text. Without
    a readable host in ``url``, a page decides for itself. Repeated pages vote as often as they occur.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    others = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    rows = pages.select(F.struct(*others).alias("row"), F.when(host != "", host).alias("host"), F.col("html").cast("string"))
    path = work_path(spark, "host-paths")
    host_paths(rows).write.parquet(path)
    # Where hosts are too many to send to every task, pages are joined with them by a shuffle.
    joined = rows.join(bounded_broadcast(spark.read.parquet(path)), "host", "left").select("row", "html", "paths")

    def run(batches):
        for part in slices(batches, "html"):
            texts = [Page(h).text([p % (1 << 64) for p in chosen or []]) if h else ""
                     for h, chosen in zip(part.column("html").to_pylist(), part.column("paths").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    schema = f"{joined.select('row')._jdf.schema().toDDL()}, text string"
    return joined.mapInArrow(run, schema).select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return with_main_text(read_table(spark, base, "pages")).select("page_id", "url", "text", "n_chars")
