"""The main text of web pages, by wrappers inferred for each host.

Pages of a host come from a few templates. A page is read as a stream of slots:
runs of text blocks, each with the path of elements around it. The streams of a
host are aligned one after another into a wrapper, a regular expression without
alternatives: slots that some pages lack become optional, and slots that come
several times in a row become repeated ones.

A text that most of the host's pages with its path have there, outside of articles,
is a slot of its own, with the text fixed. In all other slots the text varies from
page to page. Of each page, the slots that the wrapper has within articles are taken,
in order. If there are none, the text is what varies outside of menus and the like,
with the fixed slots in between that no page lacks.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwindow.llm.storage import materialize

HOST = "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PARTS = 64
LONGEST = 8
#: Different pages that must share a text before it can be the template's.
LEAST_PAGES = 5

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!/?a-zA-Z][^>]*>""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements inside a line of text; they don't end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of the same kind begins.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
#: Elements, and names in classes, ids and roles, around text that isn't the article's.
ASIDE = frozenset("head nav footer aside form menu dialog".split())
#: Of these, the ones that some sites put around whole pages.
AROUND = frozenset("form dialog".split())
ARTICLE = frozenset("article main".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs cookie cookies consent notice "
    "comment comments disqus respond footer subscribe newsletter share sharing social related popup modal".split()
)
#: Words that such names may have besides; ``no-sidebar`` or ``social-issues`` say something else.
PLACES = frozenset(
    "area articles bar block bottom box buttons container desktop entry form global group header icons inner item items left links list main mobile module outer page "
    "post posts primary right secondary section site slot text top unit widget wrap wrapper zone".split()
)
#: Share of a page's text from which an element is the page's frame, whatever its name.
FRAME = 0.9


def aside(attributes: str) -> bool:
    """Whether a class, id or role names something beside the article."""
    for found in NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if not ASIDE_WORDS.isdisjoint(words) and words <= ASIDE_WORDS | PLACES:
                return True
    return False


def slots(page: str) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with its path of elements.

    A path has the elements' names, with ``!`` before those that hold no main text.
    Those are never the page's body, an article or a form around one. On pages
    without an article outside of them, they aren't frames around nearly all text
    either.
    """
    blocks, text, stack = [], [], []  # on the stack: [name, whether it holds no main text, characters]

    def close() -> None:
        words = " ".join(entities.unescape("".join(text)).split())
        if words:
            blocks.append((stack[:], words))
        text.clear()

    at = 0
    for tag in TOKEN.finditer(page):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in INLINE:
            continue
        if name == "br":
            text.append(" ")
            continue
        close()
        if name in VOID:
            continue
        if tag[2]:
            while any(x[0] == name for x in stack) and stack.pop()[0] != name:
                pass
            continue
        if stack and (stack[-1][0] == "p" or name in SIBLINGS and stack[-1][0] == name):
            stack.pop()
        if name in ARTICLE:
            for around in stack:
                around[1] = around[1] and around[0] not in AROUND and (name != "main" or around[0] in ASIDE)
        header = name == "header" and not any(x[0] in ARTICLE for x in stack)
        never = name in ARTICLE or name in ("html", "body")
        stack.append([name, not never and (name in ASIDE or header or bool(tag[4]) and aside(tag[4])), 0])
    text.append(page[at:])
    close()
    if not any(any(x[0] in ARTICLE for x in path) and not any(x[1] for x in path) for path, _ in blocks):
        for path, words in blocks:
            for x in path:
                x[2] += len(words)
        total = sum(len(words) for _, words in blocks)
        for path, _ in blocks:
            for x in path:
                x[1] = x[1] and (x[0] in ASIDE - AROUND or x[2] < FRAME * total)
    return [("/".join("!" * x[1] + x[0] for x in path), words) for path, words in blocks]


def digest(*parts: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest("\0".join(parts)), "big", signed=True)


def contents(page: str) -> list[dict]:
    """Digests of a page's paths (without a text) and of its texts on them, each once."""
    blocks = slots(page)
    found = {(digest(path), None) for path, _ in blocks} | {(digest(path), digest(path, text)) for path, text in blocks}
    return [{"path": path, "text": text} for path, text in sorted(found, key=str)]


def with_fixed(blocks: list[tuple[str, str]], fixed: set[int]) -> list[tuple[str, str]]:
    """The blocks with ``=`` and its digest after the path of each fixed text; texts of articles are never fixed."""
    if not fixed:
        return blocks
    return [(f"{path}={d}" if ARTICLE.isdisjoint(path.split("/")) and (d := digest(path, text)) in fixed else path, text) for path, text in blocks]


def stream(blocks: list[tuple[str, str]]) -> list[list]:
    """The slots of a page as a wrapper of its own: [paths, optional, repeated].

    A group of up to LONGEST paths that comes several times in a row is one
    repeated slot.
    """
    paths, found, i = [path for path, _ in blocks], [], 0
    while i < len(paths):
        for size in range(1, LONGEST + 1):
            times = 1
            while paths[i + times * size : i + (times + 1) * size] == paths[i : i + size] and i + (times + 1) * size <= len(paths):
                times += 1
            if times > 1:
                break
        size = size if times > 1 else 1
        found.append([paths[i : i + size], False, times > 1])
        i += times * size
    return found


def grouped(wrapper: list[list], groups: list[list[str]]) -> list[list]:
    """The wrapper with slots that spell one of the groups as one slot."""
    found, i = [], 0
    while i < len(wrapper):
        size = next((len(g) for g in groups if [path for paths, _, _ in wrapper[i : i + len(g)] for path in paths] == g), 1)
        part = wrapper[i : i + size]
        found.append([[path for paths, _, _ in part for path in paths], all(slot[1] for slot in part), part[0][2] and size == 1])
        i += size
    return found


def align(one: list[list], other: list[list]) -> list[list]:
    """The wrapper that matches whatever either of two wrappers matches.

    Slots on their longest common sequence are kept. Others are mismatches: one
    that repeats the slot before it makes that a repeated one, the rest become
    optional.
    """
    groups = [paths for paths, _, _ in one + other if len(paths) > 1]
    one, other = grouped(one, groups), grouped(other, groups)
    length = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    for i in reversed(range(len(one))):
        for j in reversed(range(len(other))):
            same = one[i][0] == other[j][0]
            length[i][j] = length[i + 1][j + 1] + 1 if same else max(length[i + 1][j], length[i][j + 1])
    merged, i, j = [], 0, 0
    while i < len(one) or j < len(other):
        if i < len(one) and j < len(other) and one[i][0] == other[j][0]:
            slot = [one[i][0], one[i][1] or other[j][1], one[i][2] or other[j][2]]
            i, j = i + 1, j + 1
        elif j == len(other) or i < len(one) and length[i + 1][j] >= length[i][j + 1]:
            slot, i = [one[i][0], True, one[i][2]], i + 1
        else:
            slot, j = [other[j][0], True, other[j][2]], j + 1
        if merged and merged[-1][0] == slot[0]:
            merged[-1] = [slot[0], merged[-1][1] and slot[1], True]
        else:
            merged.append(slot)
    return merged


def infer(streams: Iterator[str]) -> str:
    """One wrapper for many, all as JSON."""
    wrapper = None
    for found in map(json.loads, sorted(streams, key=lambda s: (-len(s), s))):
        wrapper = found if wrapper is None else align(wrapper, found)
    return json.dumps(wrapper or [])


def main_paths(wrapper: list[list]) -> tuple[set[str], set[str]]:
    """Paths of a wrapper's article slots, and of all slots that may hold main text.

    These are the varying ones, and fixed ones between them that no page lacks: a
    heading that every text has stands there, while menus come before the text, notes
    on rights after it, and buttons and the like on some pages only.
    """
    slots = [(path, optional) for paths, optional, _ in wrapper for path in paths if "!" not in path]
    varying = [i for i, (path, _) in enumerate(slots) if "=" not in path]
    open_ = {path for i, (path, optional) in enumerate(slots) if "=" not in path or not optional and varying and varying[0] < i < varying[-1]}
    return {path for path in open_ if not ARTICLE.isdisjoint(path.split("/"))}, open_


def fixed_texts(wrapper: list[list]) -> set[int]:
    """Digests of a wrapper's fixed texts."""
    return {int(path.partition("=")[2]) for paths, _, _ in wrapper for path in paths if "=" in path}


def template_texts(pages: DataFrame) -> DataFrame:
    """(host, fixed): digests of the texts that over half of a host's pages with their path have there.

    Equal pages count once. So ``fixed`` has at most twice as many texts as a page
    has on average, however many pages the host has.
    """

    @F.arrow_udf("array<struct<path:long,text:long>>")
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([contents(x.as_py()) for x in texts], pa.list_(pa.struct([("path", pa.int64()), ("text", pa.int64())])))

    found = pages.select("host", read("html").alias("found")).distinct().select("host", F.inline("found"))
    counts = materialize(found.groupBy("host", "path", "text").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES), "page-texts")
    having = counts.where("text is null").select("host", "path", F.col("n").alias("pages"))
    fixed = counts.where("text is not null").join(having, ["host", "path"]).where("2 * n > pages")
    return materialize(fixed.groupBy("host").agg(F.collect_list("text").alias("fixed")), "template-texts")


def extract(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(id, url, text) of every page: the blocks of its main text, joined by empty lines.

    Character references are decoded and white space within a block becomes one
    space. Texts of the host's template are left out. A page without any slot of the
    host's articles gives all its other text that isn't in menus and the like. Null
    and empty pages give an empty text; pages without a host share a wrapper; repeated
    rows all stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), HOST, 1))
    pages = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"), host.alias("host"))

    @F.arrow_udf("string")
    def read(texts: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array([json.dumps(stream(with_fixed(slots(x.as_py()), set(f or ())))) for x, f in zip(texts, fixed.to_pylist())], pa.string())

    def join(key: tuple, found: pa.Table) -> pa.Table:
        return pa.table({"host": [key[0].as_py()], "wrapper": [infer(found.column("wrapper").to_pylist())]})

    streams = pages.join(template_texts(pages), "host", "left").select("host", read("html", "fixed").alias("wrapper")).distinct()
    parts = streams.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(PARTS)).alias("part")).applyInArrow(join, "host string, wrapper string")
    # As a table of known size, wrappers that are small together are sent to the pages, not the pages to them.
    wrappers = materialize(parts.groupBy("host").applyInArrow(join, "host string, wrapper string"), "wrappers")

    @F.arrow_udf("string")
    def main_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known: dict[str, tuple[set[int], tuple[set[str], set[str]]]] = {}
        for texts, of_host in batches:
            found = []
            for page, wrapper in zip(texts, of_host.to_pylist()):
                if wrapper not in known:
                    of_pages = json.loads(wrapper)
                    known[wrapper] = fixed_texts(of_pages), main_paths(of_pages)
                fixed, choices = known[wrapper]
                blocks = with_fixed(slots(page.as_py()), fixed)
                for paths in choices:
                    if chosen := [text for path, text in blocks if path in paths]:
                        break
                found.append("\n\n".join(chosen))
            yield pa.array(found, pa.string())

    return pages.join(wrappers, "host").select(F.col("id").alias(id), F.col("url").alias(url), main_text("html", "wrapper").alias("text"))
