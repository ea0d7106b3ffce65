"""Main text of web pages by composite text density.

Every element gets its characters per tag, lowered where much of the text lies
in links. The element whose children have the largest sum of densities holds the
article; the lowest density on the way from it up to the body is the threshold
that other parts must reach to count as content.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"""
    r"""|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no markup: they end at their own end tag only.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold article text.
OTHER = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "template", "svg", "annotation",
         "annotation-xml", "object", "audio", "video", "canvas", "map", "fieldset", "datalist"} | RAW
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot",
          "thead", "tr", "ul", "caption"}
#: An element of these is ended by the start of another one of its group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
#: Words in class, id or role that mark menus, adverts, notices, forms and reader comments.
MARKS = set("""ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice notification pagination pager popup promo promotion related replies reply respond
    search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())

#: Words that make no other thing of a mark beside them: an "ad-slot" is an advert, "ad-hoc" is not.
PARTS = set("""area articles bar block body box button buttons container content count form group icon icons inner item items
    label link links list outer panel posts row section slot thread title top bottom unit wrap wrapper""".split())


def is_marked(names: str) -> bool:
    """Whether one of the names, as a whole, says that an element of an article does not belong to it."""
    for name in names.split():
        parts = {p.lower() for p in _PART.findall(name)}
        if parts & MARKS and parts <= MARKS | PARTS and parts != {"discussion"}:
            return True
    return False


def is_other(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a menu, header, footer, sidebar, notice, advert, form or comment.

    Inside an article only whole class names and roles count: sections of articles
    have ids and classes such as "discussion" or "related-work".
    """
    if tag in OTHER or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main", "article") and "comment" not in attributes:
        return False
    if in_article:
        return (is_marked(" ".join("".join(m[1:]) for m in _NAMES.findall(attributes) if m[0].lower() != "id"))
                or bool(_HIDDEN.search(attributes)))
    named = " ".join("".join(m[1:]) for m in _NAMES.findall(attributes))
    parts = {p.lower() for p in _PART.findall(named)}
    return bool(parts & MARKS) or "header" in parts or bool(_HIDDEN.search(attributes))


class Page:
    """Elements of a page in document order, and the text runs that may belong to the article."""

    def __init__(self, html: str):
        self.tags, self.parents = ["#page"], [0]
        self.runs: list[tuple[int, int, str]] = []  # (element, block number, text)
        self._read(html)

    def _read(self, html: str) -> None:
        stack, at, block, skipped, articles = [0], 0, 0, 0, 0
        tags = self.tags
        while match := _TAG.search(html, at):
            if not skipped and match.start() > at:
                self.runs.append((stack[-1], block, html[at:match.start()]))
            at = match.end()
            closing, tag, attributes = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if tag in BLOCKS:
                block += 1
            elif tag in ("br", "td", "th") and not skipped:
                self.runs.append((stack[-1], block, " "))
            ended = -1
            if closing:
                for i in range(len(stack) - 1, 0, -1):
                    if tags[stack[i]] == tag:
                        ended = i
                        break
                    if tag not in BLOCKS and tags[stack[i]] in BLOCKS:
                        break  # an inline end tag closes no block
            elif tag in BLOCKS or tag in SIBLINGS:
                group = SIBLINGS.get(tag, {"p"})
                for i in range(len(stack) - 1, 0, -1):
                    if tags[stack[i]] in group:
                        ended = i
                        break
                    if tags[stack[i]] in BLOCKS and tags[stack[i]] != "p":
                        break
            if ended > 0:
                articles -= sum(tags[n] in ("article", "main") for n in stack[ended:])
                del stack[ended:]
                skipped = 0 if skipped >= len(stack) else skipped
            if closing:
                continue
            if tag == "body" and tags[stack[-1]] == "head":
                stack.pop()
                skipped = 0
            self.parents.append(stack[-1])
            tags.append(tag)
            if tag in VOID:
                continue
            if not skipped and is_other(tag, attributes, articles > 0):
                skipped = len(stack)
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                skipped = 0 if skipped == len(stack) else skipped
                continue
            stack.append(len(tags) - 1)
            articles += tag in ("article", "main")
        if not skipped and at < len(html):
            self.runs.append((stack[-1], block, html[at:]))

    def _sums(self, own: list[int]) -> list[int]:
        """Totals over each element and all that it holds."""
        total = own[:]
        for i in range(len(total) - 1, 0, -1):
            total[self.parents[i]] += total[i]
        return total

    def chosen(self) -> list[bool]:
        """For each element, whether its text belongs to the article."""
        n, parents = len(self.tags), self.parents
        chars, linked, own_runs = [0] * n, [0] * n, [0.0] * n
        in_link = [False] * n
        for i in range(1, n):
            in_link[i] = in_link[parents[i]] or self.tags[i] == "a"
        for node, _, text in self.runs:
            size = len(text.strip())
            chars[node] += size
            linked[node] += size * in_link[node]
            own_runs[node] += size
        chars, linked = self._sums(chars), self._sums(linked)
        tags = self._sums([1] * n)
        links = self._sums([int(t == "a") for t in self.tags])
        share = linked[0] / max(1, chars[0])
        density, sums = [0.0] * n, own_runs
        for i in range(n - 1, -1, -1):
            if chars[i]:
                plain = max(1, chars[i] - linked[i])
                base = math.log(chars[i] / plain * linked[i] + share * chars[i] + math.e)
                ratio = chars[i] / max(1, linked[i]) * tags[i] / max(1, links[i])
                density[i] = chars[i] / tags[i] * math.log(max(ratio, 1.0) + 1) / math.log(base + 1)
            if i:
                sums[parents[i]] += density[i]
        best = max(range(n), key=lambda i: (sums[i] if chars[i] else -1, -i))
        path, node = [best], best
        while node:
            node = parents[node]
            path.append(node)
        if article := [i for i in path if self.tags[i] in ("article", "main")]:
            marked = {article[-1]}
        else:
            threshold = min(density[i] for i in path)
            marked = {i for i in range(n) if density[i] >= threshold and (i in path or parents[i] in path)} - {*path[1:]}
        found = [False] * n
        for i in range(n):
            found[i] = i in marked or i > 0 and found[parents[i]]
        if not article:  # text that lies beside the chosen parts in the elements above them
            for i in path[1:]:
                found[i] = found[i] or density[i] >= threshold
        return found

    def text(self) -> str:
        found, blocks = self.chosen(), {}
        for node, block, text in self.runs:
            if found[node]:
                blocks.setdefault(block, []).append(text)
        joined = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n\n".join(b for b in joined if b)


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each row; a null html or a page without article text gives ''.

    Bytes that are not UTF-8 become U+FFFD. Repeated rows stay; other columns are left out.
    """

    def extract(batches):
        for batch in batches:
            texts = [Page(html.decode("utf-8", "replace")).text() if html else "" for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("binary"))
    return source.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def main_text_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every web page."""
    return main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
