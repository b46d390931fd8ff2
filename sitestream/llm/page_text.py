"""Extract the main text of web pages by the template that pages of a host share.

Pages of one host come from one template. Its elements appear in the same
number on the same pages, so they have equal occurrence vectors, and elements
with equal vectors form an equivalence class. A vector over millions of pages
is never written down: each page adds the hash of its id and its count to an
exclusive-or sum, which is equal for equal vectors and merges in any order, so
a host with a third of all pages is counted like any other. The class of the
page's own root holds the parts that every page has exactly once. Those of its
sections that nest in each other are the template's frame, and the slot of the
frame that holds the article is where the text is taken from.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection, Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitestream.llm.frames import extended, free_name, small_side, with_columns, written
from sitestream.plans.workspace import table_path

#: Elements inside a block of text: they neither end it nor count as structure.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can be the slot of an article.
SECTIONS = set("article main section div body td".split())
#: Elements whose content is left out up to their end tag, if they have one.
HIDDEN = set("template noscript iframe svg select textarea button object canvas math".split())
#: Elements whose content is not text of the article, and words of classes, ids and roles that say the same.
ASIDE = set("head nav footer aside menu dialog".split())
ASIDE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies footer menu nav navbar "
    "navigation newsletter notice notices popup promo promotion related share sharing sidebar social sponsor sponsored sponsors".split()
)
#: Words that say nothing of what an element holds: a name of these and the ones above marks an aside, one with any other word does not.
LAYOUT_WORDS = set(
    "area articles bar block bottom box button buttons center column container content desktop form group icons inner item items layer left link links list main mobile "
    "outer page panel post posts right section site slot stories thread top unit widget wrap wrapper".split()
)
#: Elements that hold the article or its titles whatever their names say.
NEVER_ASIDE = set("html body main article h1 h2 h3 h4 h5 h6".split())
#: Pages of a host from which on a part that all of them share word by word belongs to the template.
FIXED_PAGES = 3
#: An element of these ends an open one of the same kind: its end tag may be left out.
ONE_AT_A_TIME = set("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^<>\"']++|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>])|\"[^\"<]*\"|'[^'<]*')*+)[^>]*>|<[!?][^>]*>", re.I | re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _names_an_aside(attributes: str) -> bool:
    for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
        words = {w for w in re.split(r"[-_\d]+", name) if w}
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | LAYOUT_WORDS:
            return True
    return False


def blocks(html: str) -> list[tuple[str, str]]:
    """The page's elements and texts in order, each with its path.

    An element that is not inline gives its path and an empty text as it
    opens. A run of text up to the next such tag is a block. ``!`` in a path
    stands for a part that belongs to no article.
    """
    names, parents, asides = [""], [0], [""]
    way, found = [0], []
    at, held = 0, []
    unclosed = set()
    while tag := _MARKUP.search(html, at):
        held.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in HIDDEN:
            if not tag[2] and not tag[0].endswith("/>") and name not in unclosed:
                if end := re.compile(rf"</{name}\s*>", re.I).search(html, at):
                    at = end.end()
                else:
                    unclosed.add(name)
            continue
        if not name or name in INLINE:
            if name in ("br", "img"):
                held.append(" ")
            continue
        if text := " ".join(unescape("".join(held)).split()):
            found.append((way[-1], text))
        held = []
        if tag[2]:
            if any(names[n] == name for n in way):
                while names[way.pop()] != name:
                    pass
        else:
            if name in ONE_AT_A_TIME and names[way[-1]] == name:
                way.pop()
            named = name == "form" or name not in NEVER_ASIDE and _names_an_aside(tag[4])
            of_site = name == "header" and not any(names[n] in ("article", "main") for n in way)
            found.append((len(names), ""))
            parents.append(way[-1])
            asides.append("kind" if name in ASIDE or of_site else "name" if named else "")
            if name not in EMPTY:
                way.append(len(names))
            names.append(name)
    held.append(html[at:])
    if text := " ".join(unescape("".join(held)).split()):
        found.append((way[-1], text))
    if "name" in asides:
        _clear_wrappers(names, parents, asides, found)
    paths = [""]
    for name, parent, aside in zip(names[1:], parents[1:], asides[1:]):
        paths.append(f"{paths[parent]}/{'!' if aside else ''}{name}")
    return [(paths[n], text) for n, text in found]


def _clear_wrappers(names: list[str], parents: list[int], asides: list[str], found: list[tuple[int, str]]) -> None:
    """Elements that are asides by name only are none if they contain the article.

    That is ``main``, or an ``article`` outside all asides. On a page with
    neither it is in the aside that has an ``article`` or ``h1`` and more text
    than stands outside of asides; any aside will do if no text stands there.
    """

    def clear(n: int) -> None:
        while n:
            if asides[n] == "name":
                asides[n] = ""
            n = parents[n]

    for n, name in enumerate(names):
        if name == "main":
            clear(n)
    inside = [0]
    for n in range(1, len(names)):
        inside.append(n if asides[n] else inside[parents[n]])
    if any(name in ("article", "main") and not inside[n] for n, name in enumerate(names)):
        return
    chars = [0] * len(names)
    for n, text in found:
        chars[inside[n]] += len(text)
    titled = {inside[n] for n, name in enumerate(names) if name in ("article", "h1")}
    wrappers = [n for n, aside in enumerate(asides) if aside == "name" and chars[n] > chars[0] and (n in titled or not chars[0])]
    if wrappers:
        clear(max(wrappers, key=lambda n: (n in titled, chars[n])))


def host_elements(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per host and path: pages that have it, its occurrence vector's sum, and the least and largest checksum of its own text on a page."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], list[int]] = {}
            for host, page, html in zip(*(c.to_pylist() for c in batch.columns)):
                seen: dict[str, list[int]] = {}
                for path, text in blocks(html or ""):
                    held = seen.setdefault(path, [0, None])
                    if text:
                        held[1] = zlib.crc32(text.encode("utf-8", "replace"), held[1] or 0)
                    else:
                        held[0] += 1
                for path, (times, text) in seen.items():
                    held = found.setdefault((host, path), [0, 0, None, None])
                    held[0] += 1
                    held[1] ^= hash((page, times))
                    if text is not None:
                        held[2:] = (text, text) if held[2] is None else (min(held[2], text), max(held[3], text))
            keys = list(found)
            yield pa.RecordBatch.from_pydict({
                "host": pa.array([k[0] for k in keys], pa.string()), "path": pa.array([k[1] for k in keys], pa.string()),
                **{name: pa.array([found[k][i] for k in keys], pa.int64()) for i, name in enumerate(("pages", "vector", "least", "most"))},
            })

    row = pages.select(host_of(url_col).alias("host"), F.xxhash64(url_col, html_col).alias("page"), F.col(html_col).alias("html"))
    parts = row.mapInArrow(count, "host string, path string, pages long, vector long, least long, most long")
    return parts.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"), F.min("least").alias("least"), F.max("most").alias("most"))


def host_of(url_col: str):
    return F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def article_slots(elements: DataFrame) -> DataFrame:
    """The path of the article's slot for each host, and the template's own parts inside it (``fixed``).

    Frame parts have the occurrence vector of the host's most common root
    element. Of the sections among them that are no asides, an ``article`` or
    ``main`` comes first, then the deepest that holds all text of the host but
    what is the same on every page. Sections of any other slot that read
    the same on every page of the host are the template's own, unless there are
    fewer than ``FIXED_PAGES`` pages or nothing on them varies.
    """
    name, depth = F.element_at(F.split("path", "/"), -1), F.size(F.split("path", "/"))
    roots = elements.where(depth == 2).groupBy("host").agg(F.max_by("vector", F.struct("pages", "path")).alias("vector"), F.max("pages").alias("whole"))
    own = elements.where(F.col("least").isNotNull() & ~F.col("path").contains("!"))
    varies = (F.col("whole") == 1) | (F.col("pages") < F.col("whole")) | (F.col("least") < F.col("most"))
    # All paths between the first and the last in order begin with what these two have in common.
    place = F.concat("path", F.lit("/"))
    ends = own.join(roots.select("host", "whole"), "host").groupBy("host").agg(
        F.coalesce(F.min(F.when(varies, place)), F.min(place)).alias("first"), F.coalesce(F.max(F.when(varies, place)), F.max(place)).alias("last")
    )
    frame = elements.join(roots, ["host", "vector"]).where(name.isin(*SECTIONS) & ~F.col("path").contains("!")).join(ends, "host", "left")
    holds = F.coalesce(F.col("first").startswith(place) & F.col("last").startswith(place), F.lit(False))
    order = F.struct(name.isin("article", "main"), holds, F.when(holds, depth).otherwise(-depth), F.col("path"))
    slots = frame.groupBy("host").agg(F.max_by("path", order).alias("slot"))
    known = own.join(roots.select("host", "whole"), "host").withColumn("varies", varies)
    same = ~F.col("varies") & (F.col("whole") >= FIXED_PAGES) & name.isin(*SECTIONS)
    fixed = known.groupBy("host").agg(F.collect_set(F.when(same, F.col("path"))).alias("fixed"), F.bool_or("varies").alias("varies"))
    in_article = F.element_at(F.split("slot", "/"), -1).isin("article", "main")
    return slots.join(fixed, "host", "left").select("host", "slot", F.when(F.col("varies") & ~in_article & (F.size("fixed") > 0), F.col("fixed")).alias("fixed"))


def main_text(html: str, slot: str | None, fixed: Collection[str] = ()) -> str:
    """The article's blocks joined by empty lines, without those of ``fixed`` paths.

    They are taken from the host's slot; on a page without it, or with a
    ``main`` or else ``article`` elements of its own further inside, from
    these; else from everything that is no aside.
    """
    found = blocks(html)
    paths = {path for path, text in found if not text}
    within = lambda path, top: path == top or path.startswith(f"{top}/")
    own = next((o for kind in ("/main", "/article") if (o := [p for p in paths if p.endswith(kind) and "!" not in p])), [])
    wider = own and not slot.endswith(("/article", "/main")) and all(within(p, slot) for p in own) if slot else True
    slots = [slot] if slot in paths and not wider else own or [""]
    return "\n\n".join(text for path, text in found if text and "!" not in path and path not in fixed and any(within(path, s) for s in slots))


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page as ``text_col``; a column of that name is replaced.

    A null or empty page has an empty text. Pages without a host in their
    address count as one host. Repeated pages each get their text.
    """
    slots = written(article_slots(written(host_elements(pages, url_col, html_col))))
    usual = slots.groupBy("slot").count().orderBy(F.desc("count"), "slot").first()
    usual = usual["slot"] if usual else None
    host, slot, fixed = (free_name(pages, f"page_{name}") for name in ("host", "slot", "fixed"))
    others = slots.where((F.col("slot") != F.lit(usual)) | F.col("fixed").isNotNull())
    others = small_side(others.select(F.col("host").alias(host), F.col("slot").alias(slot), F.col("fixed").alias(fixed)))
    joined = pages.join(others, host_of(url_col) == F.col(host), "left").drop(host)
    schema = StructType([StructField(f.name, f.dataType, True) for f in extended(pages, f"`{text_col}` string")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in (html_col, slot, fixed)))
            texts = [main_text(h, s or usual, set(f or ())) if h else "" for h, s, f in rows]
            yield with_columns(batch, schema, **{text_col: pa.array(texts, pa.string())})

    return joined.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its address, its main text and the text's length."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
