"""Main text of web pages, found where most pages of the same host have theirs.

Every page's containers are scored by their text outside links. The best one is widened to the whole article,
since titles, leads and further sections often stand outside the container of the longest text. Each page votes
for the path of what it found, generalised to tags and classes without numbers, and Spark adds up the votes of
each host. The text is then taken from the winning path; a page without it falls back on its own article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.session import cut_lineage

PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|select|textarea|title|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# tags and words in class and role that mark what isn't the article
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|side|aside|header|footer|masthead|comments?|"
    r"replies|disqus|cookies?|consent|notices?|alert|gdpr|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|"
    r"related|recommended|widget|toolbar|pagination|pager|copyright|legal|skip|contentinfo|navigation|complementary)(?:$|[^a-z])"
)
# An id often is an anchor made from a heading of the article, so only ids that name a part of the page count.
ASIDE_IDS = re.compile(
    r"""\bid\s*=\s*["']?(?:(?:site|page|main|top|global)[-_]?)?(?:ads?|advert\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|header|footer|masthead|comments?|"""
    r"""disqus\w*|cookies?[-_]?\w*|consent|gdpr|popup|modal|newsletter|toolbar|pagination)(?=["'\s>/]|$)""",
    re.I,
)
CONTAINERS = {"article", "main", "section", "div", "body", "td", "center"}
BLOCKS = CONTAINERS | ASIDE_TAGS | set(
    "html head address blockquote dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre summary table tbody tfoot th thead tr ul".split()
)
ALONE = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TITLES = {"h1", "h2"}  # often links to their own page
CLOSED_BY_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SPACE = re.compile(r"\s+")


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row for each page: page_id, url, text and n_chars.

    Each block of the article is a line, with its white space turned into single spaces. A null or
    empty page has an empty text. Pages without url form a host of their own. Other columns are ignored.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    pages = pages.withColumn("host", host)
    votes = pages.select("host", "html").mapInArrow(_vote, "host string, path string, score long")
    votes = votes.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("score").alias("score"))
    paths = cut_lineage(votes.groupBy("host").agg(F.max_by("path", F.struct("pages", "score", "path")).alias("path")), "paths")
    found = pages.join(paths, "host", "left").select("page_id", "url", "html", "path")
    return found.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


class Page:
    """The text blocks of a page, with their container and whether they belong to an article."""

    def __init__(self, html: str) -> None:
        self.paths = ["html"]  # of containers, by number
        self.tags = ["html"]
        self.parents = [-1]
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.own = [0]  # each container's own characters of article text, less those of links and of text beside the article
        stack = [("html", 0, False)]  # open tags with their container, and whether they are beside the article
        text: list[str] = []
        linked = at = 0

        def close_block() -> None:
            nonlocal linked
            if text:
                line = SPACE.sub(" ", unescape("".join(text))).strip()
                tag, container, aside = stack[-1]
                if line and not aside:
                    self.blocks.append((container, line, linked))
                beside = aside or (2 * linked > len(line) and tag not in TITLES)
                self.own[container] += -len(line) if beside else len(line)
                text.clear()
            linked = 0

        links = 0
        for part in PARTS.finditer(html):
            if part.start() > at:
                text.append(html[at : part.start()])
                linked += (part.start() - at) * (links > 0)
            at = part.end()
            tag = (part[3] or "").lower()
            if not tag:
                continue
            if tag == "a":
                links = 0 if part[2] else 1
            if tag == "br":
                text.append(" ")
            if tag not in BLOCKS or tag in ALONE:
                if tag == "hr":
                    close_block()
                continue
            close_block()
            links = 0
            if part[2]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
                continue
            ends = SAME_ENDS.get(tag, ())
            while len(stack) > 1 and (stack[-1][0] in CLOSED_BY_BLOCK or stack[-1][0] in ends):
                stack.pop()
            _, container, aside = stack[-1]
            names = " ".join(x.strip("\"'") for x in NAMES.findall(part[4])).lower() if "=" in part[4] else ""
            inside_article = tag == "header" and any(x[0] == "article" for x in stack)
            aside = aside or (tag in ASIDE_TAGS and not inside_article) or bool(names and tag not in ("html", "body") and ASIDE_WORDS.search(names))
            aside = aside or (tag in BLOCKS and tag not in HEADINGS and "id" in part[4].lower() and bool(ASIDE_IDS.search(part[4])))
            if tag in CONTAINERS:
                classes = CLASS.search(part[4]) if "=" in part[4] else None
                label = re.sub(r"\d+", "", ".".join(sorted(classes[1].strip("\"'").lower().split()))) if classes else ""
                self.paths.append(f"{self.paths[container]}/{tag}.{label}" if label else f"{self.paths[container]}/{tag}")
                self.tags.append(tag)
                self.parents.append(container)
                self.own.append(0)
                container = len(self.paths) - 1
            stack.append((tag, container, aside))
        text.append(html[at:])
        close_block()

    def best(self) -> tuple[int, int]:
        """The best container and its score: text counts in full where it stands, and less further out."""
        scores = [0.0] * len(self.paths)
        for container, line, linked in self.blocks:
            worth = float(max(0, len(line) - 2 * linked))
            while container >= 0 and worth >= 1:
                scores[container] += worth
                container, worth = self.parents[container], worth * 0.8
        best = max(range(len(scores)), key=lambda k: (scores[k], k))
        return best, int(scores[best])

    def article(self) -> tuple[int, int]:
        """The container of the whole article, and the score of the best one in it.

        That is at least the article or main element around the best container, and otherwise the outermost
        ancestor that adds more article text than links and text beside the article.
        """
        found, score = self.best()
        above = [found]
        while self.parents[above[-1]] >= 0:
            above.append(self.parents[above[-1]])
        found = next((k for k in above if self.tags[k] in ("article", "main")), found)
        inside = self.own.copy()
        for k in range(len(inside) - 1, 0, -1):  # parents come before their children
            inside[self.parents[k]] += inside[k]
        for k in above[above.index(found) + 1 :]:
            if inside[k] > inside[found]:
                found = k
        return found, score

    def text(self, path: str | None) -> str:
        """The blocks inside containers of this path, or inside the best one if there are none."""
        inside = [False] * len(self.paths)
        for k, own in enumerate(self.paths):
            inside[k] = own == path or (self.parents[k] >= 0 and inside[self.parents[k]])
        lines = [line for container, line, _ in self.blocks if inside[container]]
        if not lines and self.blocks:
            path = self.paths[self.article()[0]]
            lines = [line for container, line, _ in self.blocks if f"{self.paths[container]}/".startswith(f"{path}/")]
        return "\n".join(lines)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, paths, scores = [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            page = Page(html.as_py() or "")
            if page.blocks:
                found, score = page.article()
                hosts.append(host)
                paths.append(page.paths[found])
                scores.append(score)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(scores, pa.int64())], ["host", "path", "score"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html.as_py() or "").text(path) for html, path in zip(batch.column("html"), batch.column("path").to_pylist(), strict=True)]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])
