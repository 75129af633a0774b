"""Main text of web pages by wrapper inference.

Pages of one host share templates. Each page is reduced to a stream of its texts, each named by the elements
above it. Streams of a host are aligned one after another: texts that agree stay fixed, differing texts of the same
elements become a varying slot, and what only some pages have becomes optional. The result is a union-free regular
expression, the host's wrapper. Its fixed texts are template, and what pages fill in is the article. An ``article`` or
``main`` element counts as a whole, repeated headings included, if the wrapper leaves some text below it open. One that
says the same on every page is template, unless the page has no other.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import saved
from lotwise.session import ship_package

# Elements whose text is never part of an article.
NOISE = frozenset("nav header footer aside form script style noscript template iframe svg button select textarea "
                  "head title menu dialog object canvas".split())
# Words of class, id and role attributes that mark such parts.
NOISE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "consent footer header masthead menu nav navbar navigation newsletter notice popup promo related "
                        "share sharing sidebar social sponsor sponsored subscribe widget complementary contentinfo".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a start tag of the same set closes when its end tag is left out.
CLOSED_BY_NEXT = {"p": frozenset(["p"]), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
                  "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
                  "option": frozenset(["option"])}
SPACES = re.compile(r"\s+")
# The path of an ``article`` or ``main`` element, in a wrapper's token for a text below it that is not fixed.
OPEN_ARTICLE = r"(?<![^\s(])((?:[^\s/()=#]+/)*?(?:article|main)(?:\.[a-z_]+)?)(?:/[^\s()=#]*)?(?:#|=[0-9a-f])"


def _step(tag: str, attributes: list) -> str:
    """The name of an element in paths: its tag and class, without numbers that differ by page."""
    kind = re.sub("[^a-z]+", "_", " ".join(v or "" for k, v in attributes if k == "class").lower()).strip("_")
    return re.sub("[^a-z0-9-]", "_", tag) + ("." + kind if kind else "")


def _is_noise(tag: str, attributes: list) -> bool:
    if tag in NOISE:
        return True
    if tag in ("html", "body"):
        return False
    words = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role")).lower()
    # On an article, names such as "comments-open" or "no-sidebar" describe the page around it.
    return bool(words) and not NOISE_WORDS.isdisjoint(words.split() if tag in ("article", "main") else re.split(r"[^a-z]+", words))


class Page(HTMLParser):
    """Blocks of text of a page outside noise: ``(path of block elements, path of the article, all in links, text)``.

    The article is the outermost ``article`` or ``main`` element around a block; its path is empty without one.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool]] = []
        self.blocks: list[tuple[str, str, bool, str]] = []
        self.parts: list[str] = []
        self.linked = True
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        """End the current block."""
        text = SPACES.sub(" ", "".join(self.parts)).strip()
        linked, self.parts, self.linked = self.linked, [], True
        if text and not any(noise for *_, noise in self.stack):
            path = "/".join(name for _, name, _ in self.stack if name)
            named = next((i for i, (tag, *_) in enumerate(self.stack) if tag in ("article", "main")), -1)
            article = "/".join(name for _, name, _ in self.stack[:named + 1] if name)
            self.blocks.append((path or "text", article, linked, text))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.flush()
            return
        inline = tag in INLINE
        if not inline:
            self.flush()
            closes = CLOSED_BY_NEXT.get(tag, frozenset())
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] in closes:
                    del self.stack[i:]
                    break
                if self.stack[i][0] not in INLINE and self.stack[i][0] != "p":
                    break
        noise = _is_noise(tag, attrs)
        if noise:
            self.flush()
        self.stack.append((tag, "" if inline else _step(tag, attrs), noise))

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                if tag not in INLINE or self.stack[i][2]:
                    self.flush()
                del self.stack[i:]
                return
            if tag in INLINE and self.stack[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.linked and any(map(str.isalnum, data)):
            self.linked = any(tag == "a" for tag, *_ in self.stack)


def fixed_text(path: str, text: str) -> str:
    """The token of a text that several pages have below the same elements."""
    return f"{path}=={blake2b(text.encode(errors='replace'), digest_size=8).hexdigest()}"


def page_texts(blocks: list[tuple[str, str, bool, str]]) -> list[dict[str, str]]:
    """The texts of a page that may be its article: all but links outside ``article`` and ``main`` elements."""
    return [{"slot": fixed_text(path, text), "article": article, "text": text}
            for path, article, linked, text in blocks if article or not linked]


def page_stream(texts: list[dict[str, str]]) -> list[str]:
    """The texts of a page in order, as tokens ``path=digest``."""
    return fold([text["slot"].replace("==", "=") for text in texts])


def fold(tokens: list[str], longest: int = 4) -> list[str]:
    """Replace groups of up to ``longest`` tokens that repeat at once by one repeated group."""
    if len(set(_bare(tokens))) == len(tokens):
        return tokens
    for size in range(1, longest + 1):
        out: list[str] = []
        for token in tokens:
            out.append(token)
            while len(out) >= 2 * size and _bare(out[-size:]) == _bare(out[-2 * size:-size]):
                group = [_loosest(a, b) for a, b in zip(out[-2 * size:-size], out[-size:], strict=True)]
                del out[-2 * size:]
                out += [_loosest(group[0], group[0] + "+")] if size == 1 else group
                if size > 1:
                    out[-size:] = ["(" + " ".join(group) + ")+"]
        tokens = out
    return tokens


def _bare(tokens: list[str]) -> list[str]:
    return [t.rstrip("?+*").replace("==", "=") for t in tokens]


def _loosest(a: str, b: str) -> str:
    """The token with whatever either side allows: ``?`` optional, ``+`` repeated, ``*`` both."""
    marks = a[len(a.rstrip("?+*")):] + b[len(b.rstrip("?+*")):]
    optional, repeated = "?" in marks or "*" in marks, "+" in marks or "*" in marks
    return (b if "==" in b else a).rstrip("?+*") + ("*" if optional and repeated else "?" * optional + "+" * repeated)


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """Generalise a wrapper until it also matches ``stream``.

    Texts in both are fixed (``path==digest``). Between them, elements with differing texts become a varying slot
    (``path#``), other mismatches become optional, and repeats fold.
    """
    out = []
    # Slots match any text, so only fixed texts hold the two sides together.
    left = [t.replace("#", "<") for t in _bare(wrapper)]
    for kind, a, b, c, d in SequenceMatcher(None, left, _bare(stream), autojunk=False).get_opcodes():
        if kind == "equal":
            both = (_loosest(x, y) for x, y in zip(wrapper[a:b], stream[c:d], strict=True))
            out += [t.replace("==", "=").replace("=", "==") for t in both]
        else:
            out += _differing(wrapper[a:b], stream[c:d])
    # Where texts vary, one page's own text is only another of them: a wrapper does not grow with the number of pages.
    varying = {t.split("#")[0] for t in out if "#" in t}
    return fold([path + "#*" if "=" in t and "==" not in t and (path := t.split("=")[0]) in varying else t for t in out])


def _differing(a: list[str], b: list[str]) -> list[str]:
    """Both sides of a mismatch: one varying slot per path that both have, the rest optional."""
    sides = [[t for token in side for t in re.findall(r"[^\s()]+", token) if t.strip("?+*")] for side in (a, b)]
    paths = [{re.split("[=#]", t)[0] for t in side if "=" in t or "#" in t} for side in sides]
    out: dict[str, None] = {}
    for token in (*sides[0], *sides[1]):
        path = re.split("[=#]", token)[0]
        out[path + "#+" if path in paths[0] & paths[1] else _loosest(token, token + "?")] = None
    return list(out)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    streams = sorted(set(rows["wrapper"]), key=lambda s: (len(s), s))
    wrapper = streams[0].split("\n")
    for stream in streams[1:]:
        wrapper = align(wrapper, stream.split("\n"))
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": "\n".join(wrapper)})


def host_wrappers(streams: DataFrame, most: int = 64) -> DataFrame:
    """One wrapper per host from ``(host, wrapper)`` rows of page streams.

    Equal streams are counted once. A host's streams are merged in groups of about ``most``, then the groups' wrappers in
    the same way, until one is left. So no task aligns all pages of a large host.
    """
    spark = streams.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wrappers, left = saved(streams.distinct()), most + 1
    while left > most:
        counts = wrappers.groupBy("host").agg(F.count("*").alias("n"))
        left = counts.agg(F.max("n")).first()[0] or 0
        dealt = wrappers.join(counts, "host").select(
            "host", "wrapper", F.pmod(F.xxhash64("wrapper"), F.ceil(F.col("n") / most)).alias("part"))
        # Groups are small but slow to align, so Spark must not merge their partitions by size.
        wrappers = saved(dealt.repartition(tasks, "host", "part").groupBy("host", "part")
                         .applyInPandas(_merge, "host string, wrapper string"))
    return wrappers


def _parse(batches):
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            pages = [page_texts(Page(html.as_py() or "").blocks) for html in part.column(2)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(["\n".join(page_stream(page)) for page in pages], pa.string()),
                 pa.array(pages, pa.list_(pa.struct([("slot", pa.string()), ("article", pa.string()), ("text", pa.string())])))],
                ["page_id", "url", "wrapper", "blocks"])


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``.

    ``pages`` holds ``page_id``, ``url`` and ``html``. Character references are decoded, white space inside a block
    becomes one blank, and blocks are joined by line breaks in page order. Null and empty pages give an
    empty text. Pages without a host in their address form one group. Repeated rows all stay. Where no
    text of a host varies, a page of fixed texts only keeps them: nothing tells them from an article.
    """
    ship_package(pages.sparkSession)
    kind = dict(pages.dtypes)["page_id"]
    parsed = saved(pages.select("page_id", "url", "html").mapInArrow(
        _parse, f"page_id {kind}, url string, wrapper string, blocks array<struct<slot: string, article: string, text: string>>")
        .withColumn("host", F.coalesce(F.regexp_extract("url", "^[a-z]+://([^/?#]*)", 1), F.lit(""))))
    wrappers = host_wrappers(parsed.where("wrapper <> ''").select("host", "wrapper"))
    fixed = F.array_distinct(F.regexp_extract_all("wrapper", F.lit("([a-z0-9_./-]+==[0-9a-f]+)")))
    articles = F.array_distinct(F.regexp_extract_all("wrapper", F.lit(OPEN_ARTICLE)))
    templates = saved(wrappers.select("host", fixed.alias("fixed"), articles.alias("articles"),
                                      F.contains("wrapper", F.lit("#")).alias("varies")))
    inside = F.filter("blocks", lambda b: F.array_contains("articles", b.article))
    own = F.filter("blocks", lambda b: (b.article == "") & ~F.array_contains("fixed", b.slot))
    named = F.filter("blocks", lambda b: b.article != "")
    kept = (F.when(F.size(inside) > 0, inside).when(F.size(named) > 0, named).when(F.size(own) > 0, own)
            .when(~F.col("varies"), F.col("blocks")))
    text = F.coalesce(F.array_join(F.transform(kept, lambda b: b.text), "\n"), F.lit(""))
    return (parsed.join(templates, "host", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
