"""Main text of web pages by deducing each site's template.

Blocks of text that most of a site's pages repeat in the same kind of element, such as menus and
legal lines, are the site's template; the text that varies between pages is returned. If the
site's pages share an article or main element, that is what varies, and all text in it is returned.
Parts whose element says that they are menus, notices, comments and the like are left out anyway.
"""

from __future__ import annotations

import hashlib
import html as references
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import fresh_dir, read_table

# Comments, elements whose content is no markup, and tags; an unended one runs to the page's end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|iframe|noscript|template|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*>""",
    re.S | re.I,
)
NAMING = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that hold text within an article; all others make up a page's structure.
PROSE = set(
    "a abbr b bdi bdo big blockquote br caption center cite code col colgroup dd del dfn dl dt em figcaption figure font "
    "h1 h2 h3 h4 h5 h6 hr i img ins kbd li mark ol p picture pre q s samp small source span strike strong sub sup table "
    "tbody td tfoot th thead time tr tt u ul var wbr".split()
)
INLINE = set(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark picture q s samp small source span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements, and words in an element's class, id or role, that mark parts beside the article.
BESIDE_ELEMENTS = set("aside button dialog footer form head header label menu nav select".split())
BESIDE_WORDS = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Of these, elements that may also wrap the article, and words that mark a part surely if it has no others.
WRAPPING_ELEMENTS = {"form", "header"}
SURE_WORDS = set("comment comments disqus footer menu nav navbar navigation replies reply sidebar".split())
# Within the article, a class, role or id marks a part if it has no words but those above and these.
PLAIN_WORDS = set(
    "area bar block body bottom box button buttons container content end group icon icons inline inner item items left link links "
    "list main mobile module page panel post posts primary reader readers right row secondary section site slot stories text top "
    "unit user users widgets wrap wrapper".split()
)
# Ids of one word are often made from a heading; these mark a part all the same.
ID_WORDS = {"comment", "comments", "disqus", "sidebar"}
CELLS = set("caption col colgroup tbody td tfoot th thead tr".split())
SURE, PERHAPS, HEADER = "sure", "perhaps", "header"
ARTICLES = {"article", "main"}
LEAST_PAGES = 4  # that differ, to tell a site's template from its text


class Element(NamedTuple):
    """An open element; ``at`` is where it starts in the page."""

    tag: str
    name: str
    mark: str | None
    at: int


def split_words(name: str) -> set[str]:
    return {w.lower() for w in WORD.findall(name)}


def speaking_words(names: Iterable[tuple[str, str]]) -> set[str]:
    """Words of the names that mark a part within the article; ``names`` are pairs of attribute and value.

    ``comment-list`` does, but ``related-work``, ``search-engines`` and the id ``cookies`` speak of the text."""
    found: set[str] = set()
    for attribute, value in names:
        for words in map(split_words, value.split()):
            if words & BESIDE_WORDS and words <= BESIDE_WORDS | PLAIN_WORDS:
                if attribute.lower() != "id" or len(words) > 1 or words <= ID_WORDS:
                    found |= words
    return found


def name_element(tag: str, attributes: str, inside: bool = False) -> tuple[str, str | None]:
    """An element's name with its class, id and role (digits left out), and how that marks it:
    as surely beside the article, as perhaps beside it, as a header, or not at all. Names have to
    be plainer for that ``inside`` an article element, where most of them speak of the text."""
    names = [(a, v.strip("\"'")) for a, v in NAMING.findall(attributes)] if attributes and "=" in attributes else []
    values = [v for _, v in names]
    words = {w for v in values for w in split_words(v)}
    if inside and words & BESIDE_WORDS:
        words = set() if tag in CELLS else speaking_words(names) - ({"header"} if tag in PROSE else set())
    name = ".".join([tag, *(re.sub(r"\d+", "", v) for v in values)])
    telling = words & BESIDE_WORDS if tag not in HEADINGS and tag != "body" else set()
    if tag in BESIDE_ELEMENTS - WRAPPING_ELEMENTS or telling and words <= SURE_WORDS:
        return name, SURE
    if telling <= {"header"} and (telling or tag == "header"):
        return name, HEADER
    return name, PERHAPS if telling or tag in WRAPPING_ELEMENTS else None


def walk(page: str) -> Iterator[tuple[str, tuple[Element, ...]]]:
    """Pieces of a page in order: ``(text, open elements)``, where an empty text stands for the
    border of a block. Only structural elements, headings, and prose marked as beside the article
    count as open; an end tag closes what was left open inside its element."""
    stack: list[Element] = []
    opened: tuple[Element, ...] = ()
    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            yield page[at : m.start()], opened
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield "", opened
        elif tag == "br":
            yield " ", opened
        if tag in VOID:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is None or tag in PROSE and any(e.tag not in PROSE for e in stack[depth + 1 :]):
                continue
            del stack[depth:]
        else:
            name, mark = name_element(tag, m[4], any(e.tag in ARTICLES for e in stack))
            if tag in PROSE and tag not in HEADINGS and not mark and not any(e.tag == tag for e in stack):
                continue
            stack.append(Element(tag, name, mark, m.start()))
        opened = tuple(stack)
    if at < len(page):
        yield page[at:], opened


def main_pieces(page: str, article: str | None = None) -> list[tuple[str, tuple[Element, ...]]]:
    """The pieces of ``walk`` without parts beside the article.

    A part that holds the element ``article`` is never beside it, nor is one that is only perhaps
    so and holds most of the page's text: these are wrappers whose names speak of something else,
    such as ``has-sidebar``. Of a header inside the article the headings stay.
    """
    pieces = list(walk(page))
    held, total, wrappers = Counter(), 0, set()
    for text, opened in pieces:
        inner = next((i for i, e in enumerate(opened) if e.name == article), -1)
        wrappers.update(e.at for e in opened[: inner + 1])
        size = len(text.strip())
        if size and not any(e.mark == SURE and e.at not in wrappers for e in opened):
            total += size
            held.update({e.at: size for e in opened if e.mark})
    wrappers.update(at for at, size in held.items() if 2 * size > total)

    def stays(opened: tuple[Element, ...]) -> bool:
        marks = {e.mark for e in opened if e.mark and e.at not in wrappers}
        if marks == {HEADER}:
            within = next((i for i, e in enumerate(opened) if e.tag in ARTICLES or e.name == article), len(opened))
            outside = any(e.mark and e.at not in wrappers for e in opened[:within])
            return not outside and any(e.tag in HEADINGS for e in opened[within:])
        return not marks

    kept: dict[tuple[Element, ...], bool] = {}
    for _, opened in pieces:
        if opened not in kept:
            kept[opened] = stays(opened)
    return [(text, opened) for text, opened in pieces if kept[opened]]


def element_counts(page: str) -> dict[str, tuple[int, int]]:
    """For every element of the main pieces: how often it opens, and the characters of text in it."""
    names: dict[int, str] = {}
    chars = Counter()
    for text, opened in main_pieces(page):
        names.update((e.at, e.name) for e in opened)
        if text:
            for name in {e.name for e in opened}:
                chars[name] += len(text)
    return {name: (n, chars[name]) for name, n in Counter(names.values()).items()}


def text_blocks(pieces: Iterable[tuple[str, str | None]]) -> list[tuple[int, str]]:
    """Blocks of ``(text, element)`` pieces as ``(key, text)``; the key stands for the text and its
    innermost element."""
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    within = None
    for text, element in [*pieces, ("", None)]:
        if text:
            within = element if not parts else within
            parts.append(text)
        elif parts:
            block = " ".join(references.unescape("".join(parts)).split())
            if block:
                blocks.append((hash_text(f"{within}\n{block}"), block))
            parts = []
    return blocks


def hash_text(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def innermost(opened: tuple[Element, ...]) -> str | None:
    return opened[-1].name if opened else None


def article_text(page: str | None, article: str | None, template: Collection[int] = ()) -> str:
    """Text of the element ``article`` without parts beside it; if the page has none, text of the
    whole page, also without the blocks whose keys are in ``template``."""
    if not page:
        return ""
    pieces = main_pieces(page, article)
    inside = [any(e.name == article for e in opened) for _, opened in pieces]
    whole = not any(i and text.strip() for i, (text, _) in zip(inside, pieces))
    blocks = text_blocks((text if whole or i else "", innermost(opened)) for i, (text, opened) in zip(inside, pieces))
    return "\n".join(text for key, text in blocks if not whole or key not in template)


def deduce_articles(pages: DataFrame) -> DataFrame:
    """The article element of the sites that have one: ``site, article``; site null holds for all others.

    ``pages`` has ``page_id, site, html``. An article or main element counts if it opens once on each
    of at least two pages and shares its occurrence vector with another element. Vectors are
    compared by a hash that is combined across pages, so no task sees a whole site.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [
                (page_id, site, name, n, chars)
                for page_id, site, page in zip(part["page_id"], part["site"], part["html"]) if page
                for name, (n, chars) in element_counts(page).items()
            ]
            yield pd.DataFrame(rows, columns=["page_id", "site", "element", "n", "chars"])

    counts = pages.select("page_id", "site", "html").mapInPandas(count, "page_id long, site string, element string, n long, chars long")
    by_site = counts.withColumn("site", F.explode(F.array("site", F.lit(None).cast("string"))))
    elements = by_site.groupBy("site", "element").agg(
        F.bit_xor(F.xxhash64("page_id", "n")).alias("vector"), F.count(F.lit(1)).alias("pages"), F.max("n").alias("most"), F.sum("chars").alias("chars")
    )
    in_class = F.count(F.lit(1)).over(Window.partitionBy("site", "vector", "pages"))
    shared = elements.withColumn("alike", in_class).filter("alike >= 2 and pages >= 2 and most = 1 and chars > 0")
    named = shared.filter(F.regexp_extract("element", r"^(article|main)\b", 1) != "")
    # The one with the most text; of equal ones the last by name is as good.
    best = Window.partitionBy("site").orderBy(F.desc("chars"), F.desc("element"))
    return named.withColumn("_r", F.row_number().over(best)).filter("_r = 1").select("site", F.col("element").alias("article"))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Keys of the blocks that most pages of a site repeat: ``site, template``.

    Pages with the same text count once, so that copies of an article do not look like a template.
    A site needs ``LEAST_PAGES`` that differ. As a block has to be on most pages, a template has
    at most twice as many blocks as an average page.
    """
    def list_blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for site, page in zip(part["site"], part["html"]):
                keys = [key for key, _ in text_blocks((text, innermost(opened)) for text, opened in main_pieces(page))]
                copy = hash_text(str(keys))
                rows += [(site, key, copy) for key in {*keys, None}]
            yield pd.DataFrame({"site": [r[0] for r in rows], "block": pd.array([r[1] for r in rows], "Int64"), "copy": [r[2] for r in rows]})

    found = pages.filter("site is not null and html <> ''").select("site", "html").mapInPandas(list_blocks, "site string, block long, copy long")
    # Without a block, the row counts the site's pages.
    repeated = found.distinct().groupBy("site", "block").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_PAGES).checkpoint()
    sites = repeated.filter("block is null").select("site", F.col("n").alias("pages"))
    most = repeated.filter("block is not null").join(sites, "site").filter("2 * n > pages")
    return most.groupBy("site").agg(F.collect_list("block").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space inside a block becomes one space and blocks are
    joined by line feeds. Null or empty pages give an empty text. A site is the host of the url;
    sites without an article element of their own (few pages, or no url) use the one deduced from
    all pages.
    """
    spark = pages.sparkSession
    site = F.lower(F.regexp_extract(F.col("url"), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", site.alias("site"))
    # As a written table, Spark knows its size and can choose the join by it.
    folder = fresh_dir(spark, "sites")
    deduce_articles(known).join(deduce_templates(known), "site", "full").write.parquet(folder)
    sites = spark.read.schema("site string, article string, template array<long>").parquet(folder)
    common = sites.filter("site is null").first()
    usual = F.lit(common["article"] if common else None).cast("string")

    def extract(page: pd.Series, article: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([article_text(p, a, () if t is None else set(t.tolist())) for p, a, t in zip(page, article, template)], dtype=object)

    text = F.pandas_udf(extract, "string")("html", F.coalesce("article", usual), "template")
    return known.join(sites.filter("site is not null"), "site", "left").select("page_id", "url", text.alias("text"))


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
