"""Extracting the main text of web pages by what the pages of a host have in common.

Pages of one host and layout come from one template: a frame. Each page's tree of block elements is aligned with that of the
frame's reference page by simple tree matching: nodes match if their parents match and they have the
same tag, in order. Text that stays the same from page to page belongs to the template; the
part of the tree whose text varies most is the slot for content. Its blocks are a page's main text, without what
repeats in nearly all pages, and without elements whose tag or class names them as menus, notices, adverts, forms or comments.
Names can mislead, so such an element stays if it holds the article or most of the varying text.

Each frame's statistics cover all of its pages. Pages that mostly copy the reference don't count as evidence for the template, so
copied articles stay whole. A page that is alone in its frame, or whose text is not where the others have it, is judged by where its text is.
Null and empty pages have an empty text. Repeated rows are extracted each. Pages without a host are told apart by layout only. An empty table gives an empty result.
Columns beside the id, address and page are not read.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.session import new_workspace, prepare

TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""hidden|display\s*:\s*none""", re.IGNORECASE)
HIDDEN_BY = re.compile(
    r"""\s*(?:(hidden)(?=[\s=/]|$)|style\s*=\s*["']?[^"'>]*?(display\s*:\s*none)|aria-hidden\s*=\s*["']?(true))?(?:[^\s"']|"[^"]*"|'[^']*')*""",
    re.IGNORECASE)
DEEPEST = 300  # elements further down count as part of the one at this depth

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LEAVES = HEADINGS | {"p", "pre"}
BLOCKS = LEAVES | frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hr html li main menu nav ol section summary table tbody td tfoot th thead tr ul caption".split())
# Elements without text of their own, or whose text is not shown as such.
UNREAD = frozenset("script style noscript template textarea title select button svg iframe object canvas datalist".split())
# An opening tag ends an open element of these kinds, if no list or table of its own is in between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NESTING = frozenset("ul ol dl table".split())
NOISE_TAGS = frozenset("nav footer aside form menu dialog".split())
NEVER_CONTENT = frozenset("nav footer aside menu".split())
# Whole class names, ids and roles that tell what an element is for.
NOISE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "login masthead menu nav navbar navigation newsletter notice notices pagination popup promo related replies share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget complementary contentinfo dialog search "
    "comment-list comments-area cookie-banner cookie-notice main-menu main-nav nav-menu related-posts share-buttons "
    "site-footer site-nav social-links widget-area".split())
NOISE = "!"  # ends the tag of an element that is named as something other than content
ARTICLE = re.compile(r"\.(?:article|main)(?:/|$)")

TEMPLATE_PAGES = 10  # pages that must repeat a text before it can count as template, or all pages of a smaller frame
LEAST_PAGES = 2  # besides the reference: what only two pages share may be a quotation
TEMPLATE_SHARE = 0.9
SLOT_SHARE = 0.8
CONSTANT_WEIGHT = 0.05  # what text that equals the reference's counts for in finding the slot


@dataclass(slots=True)
class Node:
    """A block element or, with tag ``#``, a run of text."""

    tag: str
    text: str = ""
    children: list[Node] = field(default_factory=list)


def parse(page: str) -> Node:
    """The tree of a page's block elements and texts, without unread elements. Tags of noise elements end in ``!``."""
    root = Node("#root")
    stack, run, at, noise = [root], [], 0, []
    deeper: Counter[str] = Counter()  # open elements below the deepest one kept

    def flush() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            stack[-1].children.append(Node("#", text))

    for m in TAG.finditer(page):
        if m.start() < at:
            continue
        run.append(page[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in UNREAD:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag not in BLOCKS:
            if tag == "br":
                run.append(" ")
            continue
        flush()
        if m[1]:
            if deeper[tag]:
                deeper[tag] -= 1
                continue
            tags = [n.tag for n in stack]
            if tag in tags:
                del stack[len(tags) - 1 - tags[::-1].index(tag) :]
                deeper.clear()
            continue
        if len(stack) > DEEPEST and stack[-1].tag not in LEAVES:
            deeper[tag] += tag != "hr"
            continue
        if stack[-1].tag in LEAVES:
            stack.pop()
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in NESTING:
                break
            if stack[i].tag in ENDS.get(tag, ()):
                del stack[i:]
                break
        if tag != "hr":
            node = Node(tag)
            if is_noise(tag, m[3], any(n.tag in ("article", "main") for n in stack)):
                noise.append(node)
            stack[-1].children.append(node)
            stack.append(node)
    run.append(page[at:])
    flush()
    for node in noise:
        if node.tag in NEVER_CONTENT:
            node.children.clear()
        node.tag += NOISE
    return root


def articles(node: Node, noise: bool, path: str = "") -> set[str]:
    """The tag paths of the outermost articles, with or without those in noise elements."""
    found = set()
    for child in node.children:
        if child.tag in ("article", "main"):
            found.add(f"{path}/{child.tag}")
        elif noise or not child.tag.endswith(NOISE):
            found |= articles(child, noise, f"{path}/{child.tag}")
    return found


def layout(page: Node) -> str:
    """Where a page has its articles or, without any, which kinds of containers its body has."""
    found = articles(page, False) or articles(page, True)
    if not found:
        body = page
        while inner := next((n for n in body.children if n.tag in ("html", "body")), None):
            body = inner
        found = {n.tag for n in body.children if n.tag in ("div", "section", "table")}
    return " ".join(sorted(found))


def is_noise(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element is named as something other than content; ``inside``: within an article."""
    if tag in NOISE_TAGS or tag == "header" and not inside:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    # A heading's id is an anchor made from its words.
    names = {name for m in NAMES.finditer(attributes) if tag not in HEADINGS or m[1].lower() != "id"
             for name in m[2].strip("\"'").lower().split()}
    return not NOISE_NAMES.isdisjoint(names) or bool(HIDDEN.search(attributes)) and is_hidden(attributes)


def is_hidden(attributes: str) -> bool:
    """Whether an element is hidden by an attribute; the word in other attributes' values doesn't count."""
    return any(any(m.groups()) for m in HIDDEN_BY.finditer(attributes))


def size(node: Node) -> int:
    """Nodes in a tree."""
    return 1 + sum(map(size, node.children))


def match_children(a: list[Node], b: list[Node]) -> dict[int, int]:
    """Which child in ``a`` matches which in ``b``: same tags, in order, as many nodes as possible.

    Children that agree from the front and from the back are matched first; the rest by dynamic programming.
    """
    pairs, front, back = {}, 0, 0
    least = min(len(a), len(b))
    while front < least and a[front].tag == b[front].tag:
        pairs[front] = front
        front += 1
    while back < least - front and a[-1 - back].tag == b[-1 - back].tag:
        pairs[len(a) - 1 - back] = len(b) - 1 - back
        back += 1
    rows, columns = a[front : len(a) - back], b[front : len(b) - back]
    if not rows or not columns:
        return pairs
    weights = [[min(size(x), size(y)) if x.tag == y.tag else 0 for y in columns] for x in rows]
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i in range(len(rows) - 1, -1, -1):
        for j in range(len(columns) - 1, -1, -1):
            w = weights[i][j]
            best[i][j] = max(best[i + 1][j], best[i][j + 1], w + best[i + 1][j + 1] if w else 0)
    i = j = 0
    while i < len(rows) and j < len(columns):
        if best[i][j] == best[i + 1][j]:
            i += 1
        elif best[i][j] == best[i][j + 1]:
            j += 1
        else:
            pairs[front + i] = front + j
            i, j = i + 1, j + 1
    return pairs


def mark(text: str) -> str:
    """A short stand-in for a text: its checksum and length."""
    return f"{zlib.crc32(text.encode(errors='replace')):x}:{len(text)}"


def outline(node: Node) -> str:
    """A tree as one line, with marks in place of texts."""
    return f"#{mark(node.text)} " if node.tag == "#" else f"{node.tag} {''.join(map(outline, node.children))}/ "


def read_outline(line: str) -> Node:
    """The tree of an outline; its texts are marks."""
    top = Node("")
    stack = [top]
    for part in line.split():
        if part == "/":
            stack.pop()
        elif part[0] == "#" and part != "#root":
            stack[-1].children.append(Node("#", part[1:]))
        else:
            stack[-1].children.append(Node(part))
            stack.append(stack[-1].children[-1])
    return top.children[0] if top.children else Node("#root")


def aligned_blocks(page: Node, reference: Node | None, marked: bool = False, path: str = "") -> list[tuple[str, str, bool, bool]]:
    """Per text block in page order: its place in the reference's outline, text, whether the reference
    has the same text there, and whether it is a heading. Places below an unmatched node end in ``*``, or ``*!`` within noise.
    The page's own texts are marks too if ``marked``."""
    found = []
    pairs = match_children(page.children, reference.children) if reference else {}
    for i, child in enumerate(page.children):
        twin = reference.children[pairs[i]] if i in pairs else None
        if child.tag == "#":
            same = twin is not None and twin.text == (child.text if marked else mark(child.text))
            found.append((path, child.text, same, page.tag in HEADINGS))
        else:
            place = f"{path}/{pairs[i]}.{child.tag}" if twin else path if path.endswith(("*", "*!")) else f"{path}/*"
            if not twin and child.tag.endswith(NOISE) and not place.endswith(NOISE):
                place += NOISE
            found += aligned_blocks(child, twin, marked, place)
    return found


def noise_around(place: str) -> list[str]:
    """The places of the noise elements that a place lies in."""
    return [place[: m.end()] for m in re.finditer(NOISE, place)]


def misnamed(places: list[dict]) -> list[str]:
    """Noise elements that are content all the same: they hold the article or most of the varying text.

    If an article elsewhere holds a fair share of the text, they are what their names say, such as long comments.
    """
    total = sum(p["weight"] for p in places)
    article = sum(p["weight"] for p in places if NOISE not in p["place"] and ARTICLE.search(p["place"]))
    if article > (1 - SLOT_SHARE) * total:
        return []
    held: dict[str, float] = {}
    for p in places:
        for element in noise_around(p["place"]):
            inside = ARTICLE.search(p["place"], len(element))
            held[element] = held.get(element, 0.0) + (total if inside and p["weight"] else p["weight"])
    return sorted(element for element, weight in held.items() if weight > total / 2)


def content_slot(places: list[dict]) -> str:
    """The place that holds most of the varying text and all of its main headings.

    ``places`` has ``place``, ``weight`` (characters, varying ones above all) and ``headings``.
    """
    slot = ""
    while True:
        own = [p for p in places if p["place"] == slot or p["place"].startswith(slot + "/")]
        total, headings = sum(p["weight"] for p in own), sum(p["headings"] for p in own)
        below: dict[str, list[float]] = {}
        for p in own:
            step = p["place"][len(slot) + 1 :].split("/")[0]
            if step:
                sums = below.setdefault(f"{slot}/{step}", [0.0, 0.0])
                sums[0] += p["weight"]
                sums[1] += p["headings"]
        best = max(below, key=lambda k: (below[k][0], k), default="")
        tag = best.rpartition(".")[2]
        if (not best or best.endswith(("*", "*!")) or tag.rstrip(NOISE) in LEAVES or below[best][0] < SLOT_SHARE * total
                or below[best][1] < SLOT_SHARE * headings or slot.endswith((".article", ".main"))):
            return slot
        slot = best


BLOCK = pa.struct([("place", pa.string()), ("length", pa.int64()), ("same", pa.bool_()), ("heading", pa.bool_())])


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [parse(page.as_py() or "") for page in batch.column("html")]
        frames = [f"{host} {layout(tree)}" for host, tree in zip(batch.column("host"), trees)]
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.string()), pa.array(map(outline, trees), pa.string())], ["frame", "outline"])


def frames(hosts: pa.Array, pages: pa.Array) -> pa.Array:
    """Each page's host and layout."""
    return pa.array([f"{host} {layout(parse(page.as_py() or ''))}" for host, page in zip(hosts, pages)], pa.string())


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, evidence = [], []
        for line, reference in zip(batch.column("outline"), batch.column("reference")):
            blocks = aligned_blocks(read_outline(line.as_py()), read_outline(reference.as_py()), marked=True)
            out.append([{"place": place, "length": int(text.partition(":")[2]), "same": same, "heading": heading}
                        for place, text, same, heading in blocks])
            shown = [b for b in out[-1] if NOISE not in b["place"]] or out[-1]
            evidence.append(sum(b["length"] if b["same"] else -b["length"] for b in shown) < 0)
            # One row more per page, without a place, counts the pages.
            out[-1].append({"place": None, "length": 0, "same": False, "heading": False})
        yield pa.RecordBatch.from_arrays(
            [batch.column("frame"), pa.array(evidence, pa.bool_()), pa.array(out, pa.list_(BLOCK))], ["frame", "evidence", "blocks"])


def slot_and_misnamed(places: list[dict]) -> list[str]:
    """The slot for content, followed by the noise elements that count as content."""
    content = misnamed(places)
    return [content_slot([p for p in places if set(noise_around(p["place"])) <= set(content)]), *content]


def choose_slots(places: pa.Array) -> pa.Array:
    """:func:`slot_and_misnamed` of each frame."""
    return pa.array([slot_and_misnamed(p.as_py() or []) for p in places], pa.list_(pa.string()))


def main_text(page: str, reference: str, slot: str, content: set[str], template: set[str]) -> str:
    """The blocks of a page that lie in its frame's slot and aren't template or noise, joined by line breaks.

    If the slot holds little of the page's varying text, the page gets a slot of its own.
    """
    tree = parse(page)
    blocks = aligned_blocks(tree, read_outline(reference))

    def chosen(places: list[str], slot: str, content: set[str]) -> list[bool]:
        return [(place == slot or place.startswith(slot + "/")) and content.issuperset(noise_around(place)) for place in places]

    own = [not (same and place in template) for place, _, same, _ in blocks]
    inside = chosen([b[0] for b in blocks], slot, content)
    varying = [0 if same or not content.issuperset(noise_around(place)) else len(text) for place, text, same, _ in blocks]
    reached = sum(n for n, x in zip(varying, inside) if x)
    if reached < (1 - SLOT_SHARE) * sum(varying) or not any(map(min, own, inside)):
        places = [b[0] for b in aligned_blocks(tree, tree)]
        weights = [CONSTANT_WEIGHT if same else 1.0 for _, _, same, _ in blocks]
        slot, *found = slot_and_misnamed([
            {"place": place, "weight": w * len(text), "headings": w * heading}
            for place, w, (_, text, _, heading), x in zip(places, weights, blocks, own) if x])
        inside = chosen(places, slot, set(found))
    return "\n".join(b[1] for b, x, y in zip(blocks, own, inside) if x and y)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, reference, slots, template in zip(*map(batch.column, ("html", "reference", "slots", "template"))):
            slot, *content = slots.as_py() or [""]
            texts.append(main_text(page.as_py() or "", reference.as_py(), slot, set(content), set(template.as_py() or ())))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def wrappers(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``frame``, ``reference`` (an outline), ``slots`` and ``template`` (places) from all pages' ``host`` and ``html``.

    Only outlines are compared and moved, not pages.
    """
    folder = new_workspace(spark, "outlines")
    rows.select("host", "html").mapInArrow(_outlines, "frame string, outline string").write.parquet(folder)
    outlines = spark.read.parquet(folder)
    # Any page will do as the reference, but always the same: that whose outline has the smallest hash.
    references = outlines.groupBy("frame").agg(F.min_by("outline", F.struct(F.xxhash64("outline"), "outline")).alias("reference"))
    references = references.checkpoint()  # a stored side lets adaptive execution split a frame with many pages
    aligned = outlines.join(references, "frame").mapInArrow(
        _align, "frame string, evidence boolean, blocks array<struct<place: string, length: long, same: boolean, heading: boolean>>")
    each = aligned.select("frame", "evidence", F.inline("blocks"))
    weight = F.when(F.col("same"), CONSTANT_WEIGHT).otherwise(1.0)
    places = each.groupBy("frame", "place").agg(
        F.sum(weight * F.col("length")).alias("weight"), F.sum(F.when(F.col("heading"), weight).otherwise(0.0)).alias("headings"),
        F.count_if("evidence").alias("pages"), F.count_if(F.col("evidence") & F.col("same")).alias("repeats"))
    # One row per frame; its lists are as long as the reference page has places.
    placed = F.col("place").isNotNull()
    found = places.groupBy("frame").agg(
        F.sort_array(F.collect_list(F.when(placed, F.struct("place", "weight", "headings")))).alias("places"),
        F.collect_list(F.when(placed & (F.col("repeats") >= TEMPLATE_SHARE * F.col("pages")), F.struct("place", "repeats"))).alias("repeated"),
        F.greatest(F.lit(LEAST_PAGES), F.least(F.lit(TEMPLATE_PAGES), F.max(F.when(~placed, F.col("pages"))))).alias("needed"),
    ).select(
        "frame", F.arrow_udf(choose_slots, "array<string>")("places").alias("slots"),
        F.transform(F.filter("repeated", lambda r: r["repeats"] >= F.col("needed")), lambda r: r["place"]).alias("template"))
    return references.join(found, "frame", "left").checkpoint()


def extracted(spark: SparkSession, pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text``: the main text's blocks joined by line breaks."""
    prepare(spark)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), host.alias("host"), F.col(source).alias("html"))
    kinds = dict(rows.dtypes)
    framed = rows.withColumn("frame", F.arrow_udf(frames, "string")("host", "html"))
    return framed.join(wrappers(spark, rows), "frame").mapInArrow(
        _extract, f"id {kinds['id']}, url {kinds['url']}, text string").withColumnsRenamed({"id": page_id, "url": url})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extracted(spark, spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
