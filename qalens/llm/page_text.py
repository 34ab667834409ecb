"""Main text of web pages, found with a style tree of each site.

Pages of one host are merged into one tree: a branch is a path of block elements with their
classes. A branch whose layout and text hardly vary between the pages of its site says little
(menus, notices, slogans); its entropy is low against that of the site's best branch, and it is
removed from every page. Elements and class names whose role is plain (``nav``, ``class="ad"``)
are removed on any site, however few pages it has (Yi, Liu and Li, KDD 2003).
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.llm.url_filter import url_host
from qalens.llm.words import map_slices
from qalens.session import materialize
from qalens.sources.tables import read_table

#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next block element ends if their end tag is missing.
SELF_CLOSING = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that never hold main text.
SIDE_ELEMENTS = frozenset("head title nav footer aside form menu dialog button select option textarea iframe object svg canvas noscript template".split())
#: A class, id or role made of these words, and of words for places and parts, marks a branch as not being main text.
SIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
PART_WORDS = frozenset("area articles bar block bottom box button buttons container form inner item left link links list main outer page panel posts right section site slot small stories top unit wrap wrapper".split())
MAIN_ELEMENTS = frozenset(("article", "main"))
#: Branches are judged from so many pages of a site on.
MIN_PAGES = 5
#: A branch below this share of the site's highest importance is removed.
LOW_IMPORTANCE = 0.5
#: Pages of a host are dealt out over so many tasks.
SALTS = 32

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<[!?][^>]*>
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I | re.X,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def is_side_name(name: str) -> bool:
    """Whether a name such as ``sidebar-left`` or ``ad``, but not ``social-policy``, names what surrounds the main text."""
    words = set(re.findall(r"[a-z]{2,}", name))
    return not words.isdisjoint(SIDE_WORDS) and words <= SIDE_WORDS | PART_WORDS


class Branch:
    """An open block element."""

    def __init__(self, name: str, attributes: str, parent: Branch | None):
        names = " ".join(mark.strip("\"'") for mark in MARKS.findall(attributes)).lower().split() if attributes else []
        words = [word for name in names for word in re.findall(r"[a-z]+", name)]
        inside = parent is not None and parent.main
        self.name = name
        self.path = f"{parent.path if parent else ''}/{'.'.join([name, *words])}"
        self.main = inside or name in MAIN_ELEMENTS
        self.side = (
            (parent is not None and parent.side) or name in SIDE_ELEMENTS or (name == "header" and not inside) or any(map(is_side_name, names))
        )


def page_blocks(page: str) -> Iterator[tuple[Branch, str]]:
    """Blocks of text in page order, each with its branch; faulty markup is read as browsers do."""
    open_ = [Branch("", "", None)]
    text: list[str] = []
    at = 0

    def block() -> Iterator[tuple[Branch, str]]:
        if line := " ".join(html.unescape("".join(text)).split()):
            yield open_[-1], line
        text.clear()

    for token in TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name in INLINE:
            if name == "br":
                text.append(" ")
        elif name:
            yield from block()
            if token["end"]:
                if any(b.name == name for b in open_):
                    while open_.pop().name != name:
                        pass
            elif name not in VOID:
                if open_[-1].name in SELF_CLOSING or open_[-1].name == name in ("li", "dt", "dd", "tr", "td", "th"):
                    open_.pop()
                open_.append(Branch(name, token["attributes"], open_[-1]))
    text.append(page[at:])
    yield from block()


def branch_importance(pages: DataFrame) -> DataFrame:
    """``host``, ``path`` and ``importance`` (0 to 1) of every branch with text, over all pages of the site.

    Content importance is the entropy of the branch's texts over its pages, presentation importance
    that of its numbers of blocks, each as a share of the highest possible entropy. The larger counts.
    Copies of a page count once: they say nothing about what the site repeats on different pages.
    """

    def features(batch: pa.RecordBatch) -> dict:
        rows = []
        for host, page in dict.fromkeys(zip(batch["host"].to_pylist(), batch["html"].to_pylist())):
            texts: dict[str, list[str]] = {}
            for branch, line in page_blocks((page or b"").decode()):
                if not branch.side:
                    texts.setdefault(branch.path, []).append(line)
            key = xxhash.xxh3_64_intdigest(page or b"") >> 1
            rows += [(host, path, key, xxhash.xxh3_64_intdigest("\n".join(lines)) >> 1, len(lines)) for path, lines in texts.items()]
        return dict(zip(("host", "path", "page", "content", "layout"), zip(*rows) if rows else ((),) * 5))

    found = map_slices(pages.select("host", "html"), features, "host string, path string, page long, content long, layout long")
    found = found.groupBy("host", "path", "page").agg(F.max("content").alias("content"), F.max("layout").alias("layout"))
    counts = found.unpivot(["host", "path"], ["content", "layout"], "kind", "feature").groupBy("host", "path", "kind", "feature").agg(F.count("*").alias("n"))
    n = F.sum("n")
    entropy = F.log(n) - F.sum(F.col("n") * F.log("n")) / n
    spread = counts.groupBy("host", "path", "kind").agg(n.alias("n"), (entropy / F.log(n)).alias("importance"))
    return spread.where(F.col("n") >= MIN_PAGES).groupBy("host", "path").agg(F.max("importance").alias("importance"))


def low_branches(importance: DataFrame) -> DataFrame:
    """``host`` and the ``paths`` of its branches that fall far behind the site's best branch."""
    best = F.max("importance").over(Window.partitionBy("host"))
    low = importance.withColumn("best", best).where(F.col("importance") < LOW_IMPORTANCE * F.col("best"))
    return low.groupBy("host").agg(F.collect_set("path").alias("paths"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Blocks keep the order of the page and are joined by an empty line. If a page has an
    ``article`` or ``main`` element, only that is searched. Pages without main text, with empty or
    NULL html, have an empty text. Urls without a host form one site.
    """
    own = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    low = materialize(low_branches(branch_importance(own)))
    # a few sites hold most pages: their pages go to many tasks, each with a copy of the site's branches
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS))
    low = low.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    own = own.withColumn("salt", salt).join(low, ["host", "salt"], "left").select("page_id", "url", "html", "paths")

    def extract(batch: pa.RecordBatch) -> dict:
        texts = []
        for page, paths in zip(batch["html"].to_pylist(), batch["paths"].to_pylist()):
            blocks = [(branch, line) for branch, line in page_blocks((page or b"").decode()) if not branch.side]
            if any(branch.main for branch, _ in blocks):
                blocks = [(branch, line) for branch, line in blocks if branch.main]
            removed = set(paths or ())
            texts.append("\n\n".join(line for branch, line in blocks if branch.path not in removed))
        return {"page_id": batch["page_id"], "url": batch["url"].cast(pa.string()), "text": texts, "n_chars": [len(t) for t in texts]}

    return map_slices(own, extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, tables, "pages"))
