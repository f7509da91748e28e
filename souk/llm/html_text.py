"""The visible text of web pages, laid out as a reader sees it.

Tags build a tree as browsers do: some elements end where the next one begins,
and end tags close what is open inside them. An element is rendered when it
ends, and its parent gets the result: text, or a least number of line breaks.
Inline elements write straight into their parent.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_ATTRIBUTE = re.compile(r"""([^\s"'>/=][^\s>/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
_HIDDEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
#: Elements without content, elements whose content is no markup, and elements that browsers don't show.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title noscript iframe".split())
UNSEEN = set("head script style template title noscript iframe object canvas audio video datalist defs symbol desc metadata".split())
#: What may stand in a page's head; anything else, text too, begins its body.
IN_HEAD = set("html head base link meta title style script noscript template".split())
#: Line breaks around block elements; two leave an empty line.
BREAKS = dict.fromkeys("address article aside body caption dd details div dt fieldset figcaption footer form header html li main nav section summary text tr thead tbody tfoot".split(), 1) | dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split(), 2)
#: A line break of its own: unlike the breaks around blocks, several in a row add up.
FEED = 0
#: Start tags that end an open element, and the elements that keep it open.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
        "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}), "body": ({"head"}, set()),
        "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"})}
#: States of an option.
SELECTED, DISABLED = 1, 2
#: Wider cells aren't padded, nor are columns made as wide as they are.
WIDEST_CELL = 60
#: Lists inside more lists than this are not indented further.
DEEPEST_LIST = 8


def _attributes(tag: str) -> dict[str, str]:
    """Names, in lower case, and values of a tag's attributes; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _number(value: str | None) -> int | None:
    digits = re.match(r"\s*(\d{1,9})", value or "")
    return int(digits[1]) if digits else None


class _Element:
    __slots__ = ("tag", "parts", "hidden", "rows", "number", "depth", "plain")

    def __init__(self, tag: str, hidden: bool, depth: int, plain: bool = False, parts: list[str | int] | None = None):
        self.tag, self.hidden, self.depth = tag, hidden, depth
        #: Whether line feeds and spaces are kept, as inside pre.
        self.plain = plain
        self.parts = [] if parts is None else parts
        #: A table's cells; of a select, each option's state and text.
        self.rows: list[list] = []
        self.number = 0

    def text(self) -> str:
        """The parts as one text: spaces joined, breaks between lines and none at the ends."""
        out, breaks, feeds, space = [], 0, 0, False
        for part in self.parts:
            if isinstance(part, int):
                feeds += part == FEED
                breaks, space = max(breaks, feeds, part), False
                continue
            if breaks or not out:
                part = part.lstrip(" ")
            elif space:
                part = part.lstrip(" ")
            if not part:
                continue
            if breaks and out:
                out[-1] = out[-1].rstrip(" ")
                out.append("\n" * breaks)
            out.append(part)
            breaks, feeds, space = 0, 0, part[-1] == " "
        return "".join(out).strip(" ")


def _table(rows: list[list[str]]) -> str:
    """Cells in columns, padded so that each column begins below the same place."""
    width = [max((len(r[k]) for r in rows if k < len(r) and len(r[k]) <= WIDEST_CELL), default=0) for k in range(max(map(len, rows)))]
    return "\n".join("  ".join(c.ljust(width[k]) for k, c in enumerate(r)).rstrip() for r in rows)


def _shown_options(select: _Element) -> list[str | int]:
    """All options of a list box; of a closed menu the last selected one, or else the first that can be chosen."""
    if select.number:
        return [part for _, text in select.rows for part in (1, text, 1)]
    chosen = [text for state, text in select.rows if state == SELECTED][-1:] or [text for state, text in select.rows if state != DISABLED][:1]
    return list(chosen)


def _close(stack: list[_Element]) -> None:
    """End the innermost element and hand what it shows to its parent."""
    own = stack.pop()
    parent = stack[-1]
    if own.hidden:
        return
    if own.tag in ("td", "th"):
        home = next((e for e in reversed(stack) if e.tag == "table"), None)
        if home is not None:
            home.rows = home.rows or [[]]
            home.rows[-1].append(" ".join(own.text().split()))
            return
    if own.tag == "option":
        home = next((e for e in reversed(stack) if e.tag == "select"), None)
        if home is not None:
            home.rows.append([own.number, own.text()])
            return
    if own.tag == "select":
        own.parts = _shown_options(own)
    breaks = BREAKS.get(own.tag, 0)
    if own.tag == "table" and own.rows:
        own.parts += [1, _table([r for r in own.rows if r] or [[""]])]
    if not breaks:
        if own.parts is not parent.parts:
            parent.parts += own.parts
        return
    text = own.text() if own.tag != "pre" else "".join(p if isinstance(p, str) else "\n" * p for p in own.parts).strip("\n")
    if own.tag == "li":
        home = next((e for e in reversed(stack) if e.tag in ("ul", "ol")), parent)
        home.number += 1
        mark = f"{home.number}. " if home.tag == "ol" else "- "
        text = mark + (text.replace("\n", "\n" + " " * len(mark)) if own.depth <= DEEPEST_LIST else text)
    if own.tag in ("ul", "ol") and own.depth > 1:
        breaks = 1
    parent.parts += [breaks, text, breaks]


def visible_text(html: str) -> str:
    """What a browser shows of a page, with its blocks, lists and table columns."""
    stack = [_Element("", False, 0)]
    at, end, last = 0, len(html), html.rfind(">")
    opened = Counter()

    def leave() -> None:
        opened[stack[-1].tag] -= 1
        _close(stack)

    def say(text: str) -> None:
        if stack[-1].tag == "head" and text.strip():
            leave()
        top = stack[-1]
        if text and not top.hidden and not (top.tag == "details" and top.number):
            text = unescape(text)
            top.parts.append(text if top.plain else _SPACE.sub(" ", text))

    while at < end:
        tag = _TAG.search(html, at) if at <= last or "<!--" in html[at:] else None
        if not tag:
            say(html[at:])
            break
        say(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name, top = tag[2].lower(), stack[-1]
        if tag[1]:
            if opened[name]:
                while stack[-1].tag != name:
                    leave()
                leave()
            continue
        if top.tag == "head" and name not in IN_HEAD:
            leave()
            top = stack[-1]
        if name == "br":
            top.parts.append("\n" if top.plain else FEED)
            continue
        if name in VOID:
            top.parts += [BREAKS[name]] if name in BREAKS else []
            continue
        if (name == "svg" or opened["svg"]) and tag[3].endswith("/"):
            continue
        ends, keeps = ENDS.get(name, (set(), set()))
        if name in BREAKS and name not in ENDS:
            ends, keeps = {"p"}, {"td", "th", "li", "div", "table", "button", "object", "svg"}
        for k in range(len(stack) - 1, 0, -1) if any(opened[e] for e in ends) else ():
            if stack[k].tag in keeps:
                break
            if stack[k].tag in ends:
                while len(stack) > k:
                    leave()
                break
        top = stack[-1]
        if name == "tr":
            home = next((e for e in reversed(stack) if e.tag == "table"), None)
            if home is not None:
                home.rows.append([])
        given = _attributes(tag[3]) if tag[3] else {}
        hidden = top.hidden or name in UNSEEN or "hidden" in given or bool(_HIDDEN.search(given.get("style", ""))) or (top.tag == "details" and name != "summary" and top.number == 1)
        inline = not hidden and name not in BREAKS and name not in ("td", "th", "select", "option")
        own = _Element(name, hidden, top.depth + (name in ("ul", "ol")), top.plain or name == "pre", top.parts if inline else None)
        if name == "details":
            own.number = int("open" not in given)
        if name == "ol" and (start := _number(given.get("start"))) is not None:
            own.number = start - 1
        if name == "select":
            own.number = int("multiple" in given or (_number(given.get("size")) or 1) > 1)
        if name == "option":
            own.number = SELECTED if "selected" in given else DISABLED if "disabled" in given else 0
        stack.append(own)
        opened[name] += 1
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            say(html[at : close.start() if close else end])
            at = close.end() if close else end
            leave()
    while len(stack) > 1:
        _close(stack)
    return stack[0].text()


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add to every page its visible text, as column text (which it replaces).

    A null or empty page gives an empty text. Text without tags is one line.
    Repeated pages are read alike.
    """

    @F.pandas_udf("string")
    def seen(column: pd.Series) -> pd.Series:
        return column.map(lambda page: visible_text(page or ""))

    return pages.withColumn("text", seen(F.coalesce(html, F.lit(""))))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's visible text and its length."""
    pages = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
