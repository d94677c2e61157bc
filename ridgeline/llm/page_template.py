"""Main text of web pages, by deducing the template that pages of one host share.

Every page is a sequence of tokens: starts and ends of elements with their path,
and whole text nodes with theirs. Tokens of one host that occur equally often on
every page have the same occurrence vector and form an equivalence class. Classes
that cover most pages of a host make up its template, as far as they are valid:
their tokens come in one order on every page, and each class lies in one slot of
another. A class that breaks a rule is split where it does. Tokens in different
slots then play different roles and are counted apart, which finds further
classes, until the template grows no more.

What the template leaves open is the page's own text. Slots inside navigation,
adverts, forms or comments are left out, and so is text that the template repeats.

Vectors are compared by an order-free hash, and rules are checked page by page, so
both are ordinary aggregations: a host with a third of all pages needs no task of
its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ridgeline.llm.batches import mix, slices
from ridgeline.session import scratch_path
from ridgeline.sources.tables import materialize

#: A class belongs to a host's template if it covers this share of its pages, on at least so many different pages.
MIN_COVER, MIN_PAGES = 0.8, 8
#: Digests of pages stored more than once are sent to every executor up to this many; beyond it the join is a shuffle.
MAX_BROADCAST_DIGESTS = 1_000_000

#: Elements whose content is never shown as text.
_RAW = "script|style|textarea|template|noscript|iframe|svg|title"
#: Only after an equals sign does a quote open a value, which may then hold ">".
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<[!?][^>]*>?|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements that never belong to the main text, and words that name such elements in their class, id or role.
_SIDE_ELEMENTS = frozenset("nav footer aside form head button select dialog menu".split())
_SIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus "
                        "footer form login masthead menu modal nav navbar navigation newsletter notice notices notification popup promo "
                        "related reply replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Elements around the whole page or its text, whose names tell about the layout and not about the text.
_FRAMES = frozenset("html body main".split())
#: Elements that hold text of their own; only a whole name such as "advert" makes one a side element, not "market-share".
_TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 span a b i em strong small td th li dt dd pre blockquote figcaption caption".split())


def _named_side(tag: str, names: str) -> bool:
    """Whether class, id or role call an element a side element; "has-sidebar" and the like speak of what it holds."""
    if not names or tag in _FRAMES:
        return False
    words = (name for name in names.split() if not name.startswith(("has-", "with-", "no-", "without-")))
    if tag not in _TEXT_ELEMENTS:
        words = (word for name in words for word in re.split(r"[^a-z]+", name))
    return not _SIDE_WORDS.isdisjoint(words)


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


@dataclass
class Page:
    """What a page holds: template tokens and its blocks of text."""

    tokens: list[int] = field(default_factory=list)
    #: (in an article, [(index of its token or -1, text)]) of each block outside side elements.
    blocks: list[tuple[bool, list[tuple[int, str]]]] = field(default_factory=list)


def read_page(html: str) -> Page:
    """Tokens and text blocks in page order; broken markup closes what it leaves open at the next enclosing end."""
    page, block = Page(), []
    # Open elements: name, path, the side element it lies in, whether it lies in an article, token.
    stack = [("", "", "", False, 0)]

    def close_block() -> None:
        nonlocal block
        if block:
            page.blocks.append((stack[-1][3], block))
            block = []

    def close_elements(depth: int) -> None:
        page.tokens.extend(~x[4] for x in reversed(stack[depth:]))
        del stack[depth:]

    for found in _TOKEN.finditer(html):
        text = found["text"]
        if text is not None:
            _, path, side, _, _ = stack[-1]
            if text.isspace():
                if block:
                    block.append((-1, " "))
                continue
            if not side:
                block.append((len(page.tokens), text))
            page.tokens.append(_number(f"{path}\0{text.strip()}"))
            continue
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BLOCKS:
            close_block()
        elif tag in ("br", "td", "th") and block:
            block.append((-1, " "))
        if found["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close_elements(depth)
                    break
            continue
        if tag in _VOID:
            continue
        # A paragraph or list item ends at the next one; inline elements left open in it end there too.
        if tag in _BLOCKS:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == "p" or stack[depth][0] == tag == "li":
                    close_elements(depth)
                    break
                if stack[depth][0] in _BLOCKS:
                    break
        names = " ".join("".join(x) for x in _NAMES.findall(found["attributes"])).lower()
        _, path, side, article, _ = stack[-1]
        path = f"{path}/{tag}.{names}" if names else f"{path}/{tag}"
        token = _number(path)
        page.tokens.append(token)
        if tag == "main":
            side, article = "", True
        elif tag in _SIDE_ELEMENTS or (tag == "header" and not article) or _named_side(tag, names):
            side = side or tag
        elif tag == "article":
            # Comments and teasers can be articles, too. A form may be wrapped around the whole page.
            side, article = side if side != "form" else "", True
        stack.append((tag, path, side, article, token))
    close_block()
    close_elements(1)
    return page


def main_text(page: Page, shared: frozenset[int] = frozenset()) -> str:
    """The page's own text: blocks of its article, or all if it marks none.

    ``shared`` holds the indexes of template tokens; blocks with no other text are left out.
    """
    blocks = [b for b in page.blocks if b[0]] or page.blocks
    own = (parts for _, parts in blocks if any(i not in shared for i, _ in parts if i >= 0))
    texts = (" ".join(unescape("".join(text for _, text in parts)).split()) for parts in own)
    return "\n\n".join(t for t in texts if t)


def _different_pages(pages: DataFrame) -> DataFrame:
    """(host, html, digest): one row for each different page of a host. Only pages that are stored more than once are shuffled."""
    pages = pages.where("host is not null and html is not null").select("host", "html", F.xxhash64("host", "html").alias("digest"))
    repeated = materialize(pages.groupBy("digest").count().where("count > 1").select("digest"), scratch_path(pages.sparkSession, "page-copies"))
    if repeated.count() <= MAX_BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    copies = pages.join(repeated, "digest", "left_semi").dropDuplicates(["digest"])
    return pages.join(repeated, "digest", "left_anti").unionByName(copies).select("host", "html", "digest")


class Layout:
    """The order of template roles on the pages of a host: ``before`` names the one before each in its class, or 0."""

    def __init__(self, before: dict[int, int]):
        self.before = before
        self.last = before.keys() - before.values()

    def slots(self, roles: list[int]) -> list[int]:
        """The slot of each role of a page: the latest template role of the innermost class that is still open, or 0.

        A class that began inside another ends with the slot it began in. What
        remains of it then stands in another slot than on well-nested pages.
        """
        found, latest = [], [0]
        for role in roles:
            before = self.before.get(role)
            if before and before in latest:
                while latest[-1] != before:
                    latest.pop()
                found.append(latest.pop())
            else:
                found.append(latest[-1])
            if before is not None and role not in self.last:
                latest.append(role)
        return found


def page_roles(tokens: list[int], layouts: list[Layout]) -> list[int]:
    """Roles of a page's tokens: template roles stay, other tokens are told apart by their slot. Each layout refines the one before."""
    roles = tokens
    for layout in layouts:
        slots = np.array(layout.slots(roles), np.int64).view(np.uint64)
        apart = mix(np.array(tokens, np.int64).view(np.uint64) ^ mix(slots)).view(np.int64).tolist()
        roles = [role if role in layout.before else other for role, other in zip(roles, apart)]
    return roles


def _read_tokens(pages: DataFrame) -> DataFrame:
    """(host, page, tokens) of each different page."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens = pa.array([read_page(html).tokens for html in part.column(1).to_pylist()], pa.list_(pa.int64()))
            yield pa.record_batch([part.column(0), part.column(2), tokens], names=["host", "page", "tokens"])

    tokens = _different_pages(pages).mapInArrow(read, "host string, page bigint, tokens array<bigint>")
    return materialize(tokens, scratch_path(pages.sparkSession, "page-tokens"))


def _host_layouts(hosts: pa.Array, templates: pa.Array) -> Iterator[list[Layout]]:
    """Layouts for each row; those of a host are read once."""
    known: dict[str, list[Layout]] = {}
    for i, host in enumerate(hosts.to_pylist()):
        if host not in known:
            known[host] = [Layout(dict(before)) for before in templates[i].as_py() or ()]
        yield known[host]


def _stored_roles(part: pa.RecordBatch) -> Iterator[tuple[str, list[int]]]:
    """(host, roles) of each page in a batch of the columns host, tokens and template."""
    tokens = part.column(1)
    values, ends = tokens.values.to_numpy(zero_copy_only=False), tokens.offsets.to_numpy()
    for i, (host, layouts) in enumerate(zip(part.column(0).to_pylist(), _host_layouts(part.column(0), part.column(2)))):
        yield host, page_roles(values[ends[i]:ends[i + 1]].tolist(), layouts)


def _occurrences(tokens: DataFrame, templates: DataFrame) -> DataFrame:
    """(host, role, vector, pages) of the roles on at least MIN_PAGES pages; role 0 stands once on every page."""
    def summed(pages: list[tuple[str, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        names: dict[str, int] = {}
        hosts = np.repeat([names.setdefault(host, len(names)) for host, _, _ in pages], [len(roles) for _, roles, _ in pages])
        roles, hashes = np.concatenate([roles for _, roles, _ in pages]), np.concatenate([hashes for _, _, hashes in pages])
        order = np.lexsort((roles, hosts))
        hosts, roles = hosts[order], roles[order]
        starts = np.flatnonzero(np.r_[True, (hosts[1:] != hosts[:-1]) | (roles[1:] != roles[:-1])])
        return pa.record_batch([pa.array(list(names), pa.string()).take(pa.array(hosts[starts])), pa.array(roles[starts]),
                                pa.array(np.bitwise_xor.reduceat(hashes[order], starts).view(np.int64)),
                                pa.array(np.diff(np.r_[starts, len(roles)]))], names=["host", "role", "vector", "pages"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, size = [], 0
        for part in batches:
            digests = part.column(3).to_numpy().view(np.uint64)
            for (host, own), digest in zip(_stored_roles(part), digests):
                roles, times = np.unique(np.array([0, *own], np.int64), return_counts=True)
                # The vector of a role combines one hash for each page and number of occurrences.
                pages.append((host, roles, mix(digest ^ mix(times.astype(np.uint64)))))
                size += len(roles)
                if size > 1 << 20:
                    yield summed(pages)
                    pages, size = [], 0
        if pages:
            yield summed(pages)

    return (tokens.join(templates, "host", "left").select("host", "tokens", "template", "page")
            .mapInArrow(count, "host string, role bigint, vector bigint, pages bigint")
            .groupBy("host", "role").agg(F.bit_xor("vector").alias("vector"), F.sum("pages").alias("pages"))
            .where(f"pages >= {MIN_PAGES}"))


def _compare_pages(tokens: DataFrame, templates: DataFrame, candidates: DataFrame,
                   places: Callable[[list[int], dict[int, int]], Iterator[tuple[int, int]]]) -> DataFrame:
    """(host, role, low, high): the least and greatest place of each candidate role, which are the same if all pages agree.

    ``candidates`` has the columns host, role and value. ``places`` gives
    (role, place) for the roles of a page and the values of its host.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            found: dict[str, dict[int, tuple[int, int]]] = {}
            values: dict[str, dict[int, int]] = {}
            for i, (host, roles) in enumerate(_stored_roles(part)):
                if host not in found:
                    found[host], values[host] = {}, dict(part.column(3)[i].as_py())
                own = found[host]
                for role, place in set(places(roles, values[host])):
                    low, high = own.get(role, (place, place))
                    own[role] = min(low, place), max(high, place)
            rows = [(host, role, low, high) for host, own in found.items() for role, (low, high) in own.items()]
            if rows:
                yield pa.record_batch([*map(pa.array, zip(*rows))], names=["host", "role", "low", "high"])

    by_host = candidates.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("role", "value"))).alias("values"))
    # Once stored, its size is known, and pages need no shuffle by host to meet it.
    by_host = materialize(by_host, scratch_path(tokens.sparkSession, "page-candidates"))
    return (tokens.join(templates, "host", "left").join(by_host, "host").select("host", "tokens", "template", "values")
            .mapInArrow(compare, "host string, role bigint, low bigint, high bigint")
            .groupBy("host", "role").agg(F.min("low").alias("low"), F.max("high").alias("high")))


def role_order(roles: list[int], classes: dict[int, int]) -> Iterator[tuple[int, int]]:
    """(role, the one before it in its class, or 0 for the first) for each occurrence of a class's role.

    All roles of a class occur equally often, so each round through the class has as many as the class.
    """
    members: dict[int, list[int]] = defaultdict(list)
    for role in roles:
        if role in classes:
            members[classes[role]].append(role)
    for own in members.values():
        size = len(set(own))
        for i, role in enumerate(own):
            yield role, own[i - 1] if i % size else 0


def role_slots(roles: list[int], before: dict[int, int]) -> Iterator[tuple[int, int]]:
    """(role, its slot) for each occurrence of a template role; within a class, that is the role before it."""
    return ((role, slot) for role, slot in zip(roles, Layout(before).slots(roles)) if role in before)


def nested_roles(roles: list[Row]) -> dict[int, int]:
    """{role: the one before it in its class, or 0} for classes of two roles or more that lie in one slot of the template.

    Classes inside a class that is left out are left out, too.
    """
    before = {r.role: r.value for r in roles}
    followed, inside, kept, slots = set(before.values()), defaultdict(list), {}, [0]
    for r in roles:
        if r.low == r.high and (r.value or r.role in followed):
            inside[r.low].append(r.role)
    while slots:
        for role in inside[slots.pop()]:
            kept[role] = before[role]
            slots.append(role)
    return kept


def _valid_template(tokens: DataFrame, templates: DataFrame, classes: DataFrame) -> DataFrame:
    """(host, layout): the classes of each host, split where pages differ in their order or where they cross another class."""
    spark = tokens.sparkSession
    ordered = _compare_pages(tokens, templates, classes, role_order)
    links = materialize(ordered.selectExpr("host", "role", "if(low = high, low, 0) AS value"), scratch_path(spark, "page-order"))
    while True:
        placed = materialize(_compare_pages(tokens, templates, links, role_slots).join(links, ["host", "role"]), scratch_path(spark, "page-slots"))
        crossing = "value != 0 AND (low != value OR high != value)"
        if placed.where(crossing).isEmpty():
            break
        links = placed.selectExpr("host", "role", f"if({crossing}, 0, value) AS value")
    nested = F.udf(lambda roles: nested_roles(roles), "map<bigint, bigint>")
    return placed.groupBy("host").agg(nested(F.collect_list(F.struct("role", "value", "low", "high"))).alias("layout"))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, template): layouts of each host that has a template, each refining the one before; see ``page_roles``.

    ``pages`` has the columns host and html. Copies of a page count once, or
    its own text would pass for the host's. A layout has at most
    ``1 / MIN_COVER`` times the tokens of an average page.
    """
    spark, tokens = pages.sparkSession, _read_tokens(pages)
    templates = spark.range(0).selectExpr("CAST(id AS string) AS host", "CAST(NULL AS array<map<bigint, bigint>>) AS template")
    size = 0
    while True:
        counted = materialize(_occurrences(tokens, templates), scratch_path(spark, "page-roles"))
        hosts = counted.where("role = 0").select("host", F.col("pages").alias("all_pages"))
        frequent = counted.where("role != 0").join(hosts, "host").where(F.col("pages") >= MIN_COVER * F.col("all_pages"))
        large = frequent.groupBy("host", "vector").agg(F.collect_list("role").alias("roles")).where(F.size("roles") > 1)
        classes = large.select("host", F.explode("roles").alias("role"), F.col("vector").alias("value"))
        if classes.count() <= size:
            return templates
        layouts = _valid_template(tokens, templates, classes)
        refined = layouts.join(templates, "host", "left").select(
            "host", F.concat(F.coalesce("template", F.expr("array()")), F.array("layout")).alias("template"))
        refined = materialize(refined, scratch_path(spark, "page-templates"))
        grown = refined.agg(F.sum(F.size(F.element_at("template", -1)))).first()[0] or 0
        if grown <= size:
            return templates
        templates, size = refined, grown


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars): main text of every page, blocks in page order joined by an empty line.

    Null and empty pages give an empty text. Pages without a host in their URL,
    and hosts with few pages, are read without a template. Repeated rows are
    extracted each; other columns are ignored.
    """
    narrow = pages.select(F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("page"), F.col(html_col).cast("string").alias("html"),
                          F.coalesce(F.lower(F.regexp_extract(F.col(url_col).cast("string"), "^[a-zA-Z]+://([^/?#]*)", 1)), F.lit("")).alias("host"))
    templates = deduce_templates(narrow.where("host != ''"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = []
            for html, layouts in zip(part.column(1).to_pylist(), _host_layouts(part.column(2), part.column(3)), strict=True):
                page = read_page(html)
                roles = page_roles(page.tokens, layouts)
                shared = frozenset(i for i, role in enumerate(roles) if role in layouts[-1].before) if layouts else frozenset()
                texts.append(main_text(page, shared))
            yield pa.record_batch([part.column(0), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                  names=["page", "text", "n_chars"])

    joined = narrow.join(templates, "host", "left").select("page", "html", "host", "template")
    page_type = narrow.schema["page"].dataType.simpleString()
    return (joined.mapInArrow(extract, f"page {page_type}, text string, n_chars bigint")
            .select(F.col("page.id").alias(id_col), F.col("page.url").alias(url_col), "text", "n_chars"))
