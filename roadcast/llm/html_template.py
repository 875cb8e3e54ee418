"""Main text of web pages by deducing each host's page template.

A page's tokens are its tags, told apart by the tags around them, and its
blocks of text. Tokens with the same vector of occurrences over a host's pages
form an equivalence class. A class on enough pages with a tag that stands once on each of them is
valid; one that all pages share is the frame of the host, and the classes of single layouts nest in it. What a
class's tags enclose are slots, and the innermost one that holds nearly all its varying text is where its pages
have their articles. A page's text is everything in there, and what lies in slots elsewhere; text of
the template outside and page furniture (menus, adverts, comments and the like) are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast.llm.storage import stored

#: Comments, elements whose content is no text, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|iframe|svg|title|textarea|select|button)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no part of an article, and names in class, id or role that mark such parts: "nav-menu", but not "no-sidebar".
OUTSIDE = set("nav header footer aside menu dialog head".split())
MARKS = re.compile(
    r"(?<!\S)(?:(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav|navigation|navbar|menu|breadcrumbs?|header|masthead|footer|sidebar|"
    r"comments?|respond|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|related|share|sharing|social|widget|complementary|contentinfo)(?:[_-]+(?=\w)|(?!\S)))+(?!\S)",
    re.I,
)
#: Classes that mark such parts by one of their words: "main-nav", "commentlist". They are often on elements around the whole page as well.
PARTS = re.compile(
    r"(?<![a-z])(?<!no[_-])(?<!has[_-])(?<!with[_-])(?<!without[_-])(?:(?:site|top|global)[_-]?header|ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav|navigation|menu|"
    r"breadcrumbs?|masthead|footer|sidebar|comments?|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|related|share|sharing|social)"
    r"(?:list|bar|box|area|wrap|wrapper|container|text)?(?![a-z])",
    re.I,
)
CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that no label makes page furniture.
ARTICLE = set("html body main article".split())
#: Elements that can hold a whole article.
CONTAINERS = set("html body main article section div table tbody tr td center".split())
GROUPS = CONTAINERS - ARTICLE | {"ul", "ol", "dl"}
#: A block element of these kinds ends an open one of the same kind or a paragraph.
ENDS_PARAGRAPH = set("p div ul ol dl table section article blockquote pre h1 h2 h3 h4 h5 h6 hr header footer nav aside form figure main address".split())


def blocks(page: str, tags: Counter | None = None) -> list[tuple[str, str]]:
    """Each block of text in page order that is no page furniture, as (path, text); counts containers' paths in ``tags``.

    Forms and elements of which only a part of the class marks furniture are left out unless they are around the
    article: they hold over half of the page's text, and its title or main element if it has one.
    """
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []  # tag, path, furniture, doubtful elements around
    found: list[tuple[str, str, tuple[int, ...]]] = []
    containers: list[tuple[str, tuple[int, ...]]] = []
    titled: list[bool] = []  # for each doubtful element
    has_title = False
    text: list[str] = []
    at = 0

    def flush():
        words = "" if stack and stack[-1][2] else " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            found.append((stack[-1][1], words, stack[-1][3]) if stack else ("", words, ()))

    for markup in MARKUP.finditer(page):
        text.append(page[at : markup.start()])
        at = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        if tag == "br":
            text.append(" ")
            continue
        flush()
        if closing:
            level = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if level is not None:
                del stack[level:]
            continue
        if tag in ENDS_PARAGRAPH and stack and stack[-1][0] == "p" or stack and stack[-1][0] == tag and tag in ("li", "td", "th", "tr", "option", "dt", "dd"):
            stack.pop()
        if tag not in VOID and not attributes.endswith("/"):
            label = " ".join(filter(None, (x for groups in LABEL.findall(attributes) for x in groups))) if attributes else ""
            above, furniture, around = stack[-1][1:] if stack else ("", False, ())
            path = f"{above}/{tag}" + (f".{label.replace('/', '_')}" if label else "")
            furniture = furniture or tag in OUTSIDE or bool(label and tag not in ARTICLE and MARKS.search(label))
            if not furniture:
                named = CLASS.search(attributes) if label and tag in GROUPS else None
                if tag == "form" or named and PARTS.search(named[1] or named[2] or named[3] or ""):
                    around = (*around, len(titled))
                    titled.append(False)
                if tag in ("h1", "main"):
                    has_title = True
                    for i in around:
                        titled[i] = True
                if tag in CONTAINERS:
                    containers.append((path, around))
            stack.append((tag, path, furniture, around))
    text.append(page[at:])
    flush()

    held = [0] * len(titled)
    for _, words, around in found:
        for i in around:
            held[i] += len(words)
    half = sum(len(words) for _, words, _ in found) / 2
    article = [held[i] > half and titled[i] == has_title for i in range(len(titled))]
    if tags is not None:
        tags.update(path for path, around in containers if all(article[i] for i in around))
    return [(path, words) for path, words, around in found if all(article[i] for i in around)]


def text_key(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") >> 1


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each page (host, page number, html): a tag's path, or a text's path and key, with the sum of the numbers of its pages."""
    for batch in batches:
        rows: dict[tuple, list[int]] = {}
        for host, number, page in zip(*(column.to_pylist() for column in batch.columns)):
            tags: Counter = Counter()
            texts = Counter(blocks(page, tags))
            if not texts:
                continue  # an empty page says nothing about the template
            counts = [((host, path, None), n, 0) for path, n in tags.items()]
            counts += [((host, path, text_key(path, text)), n, len(text) * n) for (path, text), n in texts.items()]
            for key, n, chars in counts:
                row = rows.setdefault(key, [0, 0, 0, 0])
                for i, value in enumerate((number, 1, n, chars)):
                    row[i] += value
        columns = [[key[i] for key in rows] for i in range(3)] + [[row[i] for row in rows.values()] for i in range(4)]
        kinds = [pa.string(), pa.string(), *[pa.int64()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "path", "text", "vector", "pages", "times", "chars"])


def deduce_templates(pages: DataFrame, least_pages: int = 4) -> DataFrame:
    """For each host with a template: the places where its layouts have their articles, and the template's texts elsewhere.

    ``pages`` has host, number (a hash of the page, 31 bits) and html. Classes are on ``least_pages`` or more pages.
    """
    tokens = pages.mapInArrow(_tokens, "host string, path string, text bigint, vector bigint, pages bigint, times bigint, chars bigint")
    tokens = tokens.groupBy("host", "path", "text").agg(*(F.sum(c).alias(c) for c in ("vector", "pages", "times", "chars")))
    tokens = stored(tokens, "page-tokens")
    layout = ["host", "vector", "pages"]
    tags = tokens.where("text is null and times = pages").where(F.col("pages") >= least_pages).select(*layout, "path")
    texts, layouts = tokens.where("text is not null"), tags.select(*layout).distinct()

    # Varying text by every tag around it: a path's beginnings are the paths of the tags around it.
    def around(first: int, last: int):
        steps = F.split("path", "/")
        return F.explode(F.transform(F.filter(F.sequence(F.lit(first), F.greatest(F.size(steps) - last, F.lit(first))), lambda n: n <= F.size(steps) - last), lambda n: F.array_join(F.slice(steps, 1, n), "/")))

    varying = texts.join(layouts, layout, "left_anti").where("path != ''").select("host", around(2, 0).alias("path"), "chars")
    held = stored(tags.join(varying.groupBy("host", "path").agg(F.sum("chars").alias("chars")), ["host", "path"]), "page-slots")
    most = held.groupBy(*layout).agg(F.max("chars").alias("most"))
    inner = held.join(most, layout).where("chars >= 0.99 * most")
    places = inner.groupBy(*layout).agg(F.max_by(F.struct("path", "chars"), F.length("path")).alias("place")).select("host", "place.*").distinct()
    # The frame that layouts share gives way to their own places, if these hold nearly all its text.
    within = places.select("host", around(2, 1).alias("path"), "chars").groupBy("host", "path").agg(F.sum("chars").alias("within"))
    places = places.join(within, ["host", "path"], "left").where("within is null or within < 0.9 * chars")
    places = places.groupBy("host").agg(F.collect_list("path").alias("places"))
    fixed = texts.join(layouts, layout, "left_semi").join(places, "host")
    fixed = fixed.where(~F.exists("places", lambda place: F.startswith(F.concat("path", F.lit("/")), F.concat(place, F.lit("/")))))
    return places.join(fixed.groupBy("host").agg(F.collect_list("text").alias("texts")), "host", "left")


def main_text(page: str, places: list[str] | None, template: set[int]) -> str:
    """The page's blocks joined by line breaks, without the template's texts outside ``places``."""
    inside = tuple(f"{place}/" for place in places or ())
    return "\n".join(
        text for path, text in blocks(page) if not template or f"{path}/".startswith(inside) or text_key(path, text) not in template
    )


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text`` behind its own: the main text of each page, one line per block.

    Character references are decoded and white space inside a block is one space. Null and empty pages give an
    empty text. Pages whose address has no host share one template.
    """
    pages = pages.drop("text")
    names = pages.columns
    host = F.coalesce(F.lower(F.regexp_extract(url_col, "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    number = F.pmod(F.xxhash64(id_col), F.lit(2**31 - 1)) + 1
    templates = deduce_templates(pages.select(host.alias("host"), number.alias("number"), F.coalesce(html_col, F.lit("")).alias("html")))
    templates = stored(templates, "page-templates").toDF("_host", "_places", "_texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in (html_at, len(names), len(names) + 1)]
            texts = [main_text(page or "", places, set(template or ())) for page, places, template in zip(*columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(texts, pa.string())], [*names, "text"])

    html_at = names.index(html_col)
    return pages.withColumn("_host", host).join(templates, "_host", "left").select(*names, "_places", "_texts").mapInArrow(run, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))
