"""One pass over a stored page, reducing it to the features extraction needs.

This runs inside Python workers, one page at a time. It follows the HTML5
tree-building rules that change which element a text node belongs to: void
elements, paragraphs and list items closed by the tags that imply their end,
end tags ignored when nothing matching is in scope, the head/body split, and
unclosed links and text styles re-opened after the element that ended them (as
browsers do). A tag that the page ends in is dropped.
Entities are decoded; comments are dropped; script and style bodies are text.
"""

from __future__ import annotations

import json
import re
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

from dirforge.sources.feed_json import whole_characters

VOID = frozenset(
    "area base basefont bgsound br col embed frame hr image img input keygen "
    "link meta param source track wbr".split())
HEAD_ONLY = frozenset(
    "base basefont bgsound link meta noframes script style template title".split())
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt "
    "listing main menu nav ol p plaintext pre search section summary ul xmp".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SCOPE = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE = SCOPE | {"button"}
LIST_SCOPE = SCOPE | {"ol", "ul"}
BLOCK_END = frozenset(
    "address article aside blockquote button center details dialog dir div dl "
    "fieldset figcaption figure footer form header hgroup listing main menu nav "
    "ol pre search section summary ul".split())
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br "
    "button caption center col colgroup dd details dir div dl dt embed fieldset "
    "figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html iframe img input keygen li link listing main marquee menu meta "
    "nav noembed noframes noscript object ol p param plaintext pre script search "
    "section select source style summary table tbody td template textarea tfoot th "
    "thead title tr track ul wbr xmp".split())
# Boundary tags of a scope test: the scope's tags that are not searched for.
_SCOPE_BOUNDS: dict = {}
# Special elements that a new list item looks past for an open item.
LIST_ITEM_PASS = frozenset(("address", "div", "p"))
# Elements that only style text. They and links are re-opened while unclosed.
STYLES = frozenset("b big code em font i nobr s small strike strong tt u".split())
# Of one kind of element, only the latest unclosed ones are re-opened.
MOST_REOPENED = 3
# Start tags before which unclosed elements are not re-opened.
NO_REOPEN = CLOSES_P | HEAD_ONLY | frozenset(
    "html head body frameset table caption colgroup col tbody thead tfoot tr td th".split())
HTML_SPACE = " \t\n\f\r"
TAG_START = re.compile(r"<[A-Za-z/!?]")
# Head elements whose content is text that belongs to the head, not the body.
RAW_HEAD = frozenset("noframes script style template title".split())


class _Text:
    __slots__ = ("parts",)

    def __init__(self, s: str):
        self.parts = [s]

    def value(self) -> str:
        return "".join(self.parts)


class _Node:
    __slots__ = ("tag", "attrs", "classes", "last_child", "anchor", "h3_text",
                 "list_idx", "addr_line", "first_text", "order", "flags", "open")

    def __init__(self, tag, attrs, order):
        self.tag = tag
        self.attrs = attrs
        cls = attrs.get("class")
        self.classes = cls.split() if cls else []
        self.last_child = None
        self.anchor = None
        self.h3_text = None
        self.list_idx = None
        self.addr_line = False
        self.first_text = None
        self.order = order
        self.flags = ()
        self.open = False


class PageParser(HTMLParser):
    """Collects anchors, text-node lists and JSON-LD of one page.

    Every check against the open elements takes constant time, however deep
    the page nests: open elements are also indexed by tag and by the roles
    that collect text, each list in document order, so a scope test compares
    the order of the topmost match with that of the topmost boundary instead
    of walking the stack. An element closed out of order stays in the stack,
    marked closed, until it reaches the top.
    """

    # Elements whose content is text, whatever it looks like.
    CDATA_CONTENT_ELEMENTS = ("script", "style", "iframe", "noembed", "noframes", "xmp", "title", "textarea")

    def __init__(self, markers: dict):
        super().__init__(convert_charrefs=True)
        self.m = markers
        self.stack: list[_Node] = []
        # Open elements by tag and by role, each in document (push) order.
        self.open_tag: dict[str, list[_Node]] = {}
        self.open_special: list[_Node] = []
        self.open_barrier: list[_Node] = []
        self.open_anchors: list[_Node] = []
        self.open_h3: list[_Node] = []
        self.open_lists: list[_Node] = []
        self.pending_addr: list[_Node] = []
        # Parent of top-level elements, so their siblings are tracked too.
        self.root = _Node("#root", {}, 0)
        self.mode = "pre"           # pre (before/after head), head, body
        self.quirks = True
        self.order = 0
        self.open_text: _Text | None = None
        self.open_text_refs: list = []
        self.counts = {"p": 0, "statement": 0, "tile": 0, "addr": 0, "results": 0,
                       "head_raw": 0, "code": 0}
        self.head_seen = False
        self.reopen: list[_Node] = []   # unclosed links and styles to re-open
        self.anchors: list[dict] = []
        self.name_nodes: list[_Text] = []
        self.statement_nodes: list[_Text] = []
        self.address_nodes: list[_Text] = []
        self.body_nodes: list[_Text] = []
        self.code_nodes: list[int] = []     # which body nodes are scripts or styles
        self.p_nodes: list[_Text] = []
        self.lists: list[dict] = []
        self.last_lines: list[tuple[int, _Text | None]] = []
        self.json_ld: _Text | None = None
        self.json_ld_node: _Node | None = None
        self.is_profile = False

    # ----- stack ---------------------------------------------------------
    def _roles(self, node: _Node) -> list[list[_Node]]:
        roles = [self.open_tag.setdefault(node.tag, [])]
        if node.tag in SPECIAL:
            roles.append(self.open_special)
            if node.tag not in LIST_ITEM_PASS:
                roles.append(self.open_barrier)
        if node.anchor is not None:
            roles.append(self.open_anchors)
        if node.h3_text is not None:
            roles.append(self.open_h3)
        if node.list_idx is not None:
            roles.append(self.open_lists)
        return roles

    def _top(self) -> _Node | None:
        """The topmost open element, dropping elements closed out of order."""
        stack = self.stack
        while stack and not stack[-1].open:
            stack.pop()
        return stack[-1] if stack else None

    def _push(self, tag, attrs):
        self.open_text = None
        self.order += 1
        node = _Node(tag, attrs, self.order)
        parent = self._top() or self.root
        prev = parent.last_child
        parent.last_child = node
        flags = []
        if tag == "p":
            flags.append("p")
            if self.m["address_line"] in node.classes and self.counts["tile"] > 0:
                node.addr_line = True
                flags.append("addr")
        elif tag == "div":
            if self.m["statement"] in node.classes:
                flags.append("statement")
            if self.m["address_tile"] in node.classes:
                flags.append("tile")
            if self.m["results_row"] in node.classes:
                flags.append("results")
        elif tag == "h1" and self.m["profile_title"] in node.classes:
            self.is_profile = True
        elif tag == "h3":
            node.h3_text = []
        elif tag == "ul" and prev is not None and prev.tag == "h3":
            node.list_idx = len(self.lists)
            self.lists.append({"heading": "".join(x.value() for x in prev.h3_text),
                               "nodes": []})
        if tag == "script" and self.json_ld_node is None and \
                attrs.get("type") == "application/ld+json":
            self.json_ld_node = node
        if self.mode != "body" and tag in RAW_HEAD:
            flags.append("head_raw")
        if tag in ("script", "style"):
            flags.append("code")
        for f in flags:
            self.counts[f] += 1
        node.flags = tuple(flags)
        if tag == "a":
            node.anchor = {
                "href": attrs.get("href"), "text": [], "title": attrs.get("title"),
                "classes": list(node.classes), "data_x": attrs.get("data-x"),
                "in_results_row": self.counts["results"] > 0,
            }
            self.anchors.append(node.anchor)
        if tag not in VOID:
            node.open = True
            self.stack.append(node)
            for role in self._roles(node):
                role.append(node)
            if node.addr_line:
                self.pending_addr.append(node)
        return node

    def _close(self, node: _Node):
        self.open_text = None
        node.open = False
        for role in self._roles(node):
            if role[-1] is node:
                role.pop()
            else:
                role.remove(node)
        if node.addr_line and node.first_text is None:
            self.pending_addr.remove(node)
        for f in node.flags:
            self.counts[f] -= 1
        last = node.last_child
        if last is not None and last.addr_line:
            self.last_lines.append((last.order, last.first_text))

    def _pop(self):
        node = self._top()
        self.stack.pop()
        self._close(node)
        return node

    def _pop_until(self, tags):
        while self._top() is not None:
            if self._pop().tag in tags:
                return

    def _pop_to(self, node: _Node):
        while self._pop() is not node:
            pass

    def _remove(self, node):
        self._close(node)

    def _top_order(self, tags) -> int:
        """Order of the topmost open element with one of ``tags`` (0 if none)."""
        best = 0
        for t in tags:
            nodes = self.open_tag.get(t)
            if nodes and nodes[-1].order > best:
                best = nodes[-1].order
        return best

    @staticmethod
    def _top_order_except(nodes: list[_Node], tags) -> int:
        """Order of the topmost of ``nodes`` whose tag is not in ``tags``."""
        for node in reversed(nodes):
            if node.tag not in tags:
                return node.order
        return 0

    def _in_scope(self, tags, scope=SCOPE):
        found = self._top_order(tags)
        if not found:
            return False
        bounds = _SCOPE_BOUNDS.get((tags, scope))
        if bounds is None:
            bounds = _SCOPE_BOUNDS[(tags, scope)] = tuple(t for t in scope if t not in tags)
        return found > self._top_order(bounds)

    def _close_p(self):
        if self._in_scope(("p",), BUTTON_SCOPE):
            self._pop_until(("p",))

    def _close_latest(self, tag: str):
        """End the latest unclosed link or style of that tag: pop to it, or
        unlink it when blocks lie above it."""
        link = next((n for n in reversed(self.reopen) if n.tag == tag), None)
        if link is None:
            return
        self.reopen = [n for n in self.reopen if n is not link]
        if not link.open:
            return
        if self.open_special and self.open_special[-1].order > link.order:
            self._remove(link)
        else:
            self._pop_to(link)

    def _reopen_unclosed(self):
        """Re-open what an unrelated end tag closed (cloned, as browsers do)."""
        for i, node in enumerate(self.reopen):
            if not node.open:
                self.reopen[i] = self._push(node.tag, node.attrs)

    def _start_body(self):
        self.mode = "body"

    # ----- text ----------------------------------------------------------
    def _add_text(self, data: str):
        if self.open_text is not None:
            self.open_text.parts.append(data)
            return
        t = _Text(data)
        self.open_text = t
        top = self._top()
        in_body = self.mode == "body" and self.counts["head_raw"] == 0
        if in_body:
            if self.counts["code"]:
                self.code_nodes.append(len(self.body_nodes))
            self.body_nodes.append(t)
        if top is not None:
            if top.tag == "h1" and self.m["profile_title"] in top.classes:
                self.name_nodes.append(t)
            if top is self.json_ld_node and self.json_ld is None:
                self.json_ld = t
        if self.counts["p"]:
            self.p_nodes.append(t)
        if self.counts["statement"]:
            self.statement_nodes.append(t)
        if self.counts["addr"]:
            self.address_nodes.append(t)
        # A heading's list collects the text of list items open above it.
        items = self.open_tag.get("li")
        if items and self.open_lists:
            top_item = items[-1].order
            for ul in self.open_lists:
                if ul.order > top_item:
                    break
                self.lists[ul.list_idx]["nodes"].append(t)
        if self.pending_addr:
            for node in self.pending_addr:
                node.first_text = t
            self.pending_addr = []
        for node in self.open_anchors:
            node.anchor["text"].append(t)
        for node in self.open_h3:
            node.h3_text.append(t)

    # ----- parser callbacks ------------------------------------------------
    def handle_decl(self, decl):
        if decl.lower().startswith("doctype"):
            self.quirks = False

    def handle_comment(self, data):
        self.open_text = None

    def handle_starttag(self, tag, attrs_list):
        attrs = {}
        for k, v in attrs_list:
            if k not in attrs:
                attrs[k] = "" if v is None else v
        if tag == "html":
            return
        if self.mode != "body":
            if tag == "head":
                if self.mode == "pre" and not self.head_seen:
                    self.mode = "head"
                    self.head_seen = True
                return
            if tag in HEAD_ONLY:
                self._push(tag, attrs)
                return
            self._start_body()
            if tag == "body":
                return
        if tag == "body":
            return
        if tag in CLOSES_P and not (tag == "table" and self.quirks):
            if tag in ("li", "dd", "dt"):
                names = ("li",) if tag == "li" else ("dd", "dt")
                found = self._top_order(names)
                if found and found > self._top_order_except(self.open_barrier, names):
                    item = max((self.open_tag[n][-1] for n in names if self.open_tag.get(n)),
                               key=lambda n: n.order)
                    self._pop_to(item)
            self._close_p()
            top = self._top()
            if tag in HEADINGS and top is not None and top.tag in HEADINGS:
                self._pop()
        if tag == "a":
            self._close_latest("a")
        if tag not in NO_REOPEN:
            self._reopen_unclosed()
        node = self._push(tag, attrs)
        if tag == "a" or tag in STYLES:
            same = [n for n in self.reopen if n.tag == tag]
            if len(same) == MOST_REOPENED:
                self.reopen.remove(same[0])
            self.reopen.append(node)

    def handle_startendtag(self, tag, attrs):
        # '<div/>' opens a div in HTML: the self-closing flag is ignored.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.mode != "body":
            if tag == "head" and self.mode == "head":
                self.mode = "pre"
                return
            top = self._top()
            if top is not None and top.tag == tag and tag in HEAD_ONLY:
                self._pop()
                return
            if tag in ("body", "html", "br"):
                self._start_body()
            return
        if tag in ("body", "html"):
            return
        if tag == "br":
            self._reopen_unclosed()
            self._push("br", {})
            return
        if tag == "p":
            if self._in_scope(("p",), BUTTON_SCOPE):
                self._pop_until(("p",))
            return
        if tag == "li":
            if self._in_scope(("li",), LIST_SCOPE):
                self._pop_until(("li",))
            return
        if tag in ("dd", "dt") or tag in BLOCK_END:
            if self._in_scope((tag,)):
                self._pop_until((tag,))
            return
        if tag in HEADINGS:
            if self._in_scope(HEADINGS):
                self._pop_until(HEADINGS)
            return
        if tag == "a" or tag in STYLES and any(n.tag == tag for n in self.reopen):
            self._close_latest(tag)
            return
        nodes = self.open_tag.get(tag)
        if nodes and nodes[-1].order > self._top_order_except(self.open_special, (tag,)):
            self._pop_to(nodes[-1])

    def parse_marked_section(self, i, report=1):
        """``<![...`` starts a comment up to the next ``>`` in HTML."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if not data:
            return
        if self.cdata_elem in ("title", "textarea"):
            data = unescape(data)
        if self.mode != "body" and self.counts["head_raw"] == 0:
            stripped = data.lstrip(HTML_SPACE)
            if not stripped:
                return
            self._start_body()
            data = stripped
        if self.mode == "body" and self.counts["head_raw"] == 0 and self.open_text is None:
            self._reopen_unclosed()
        self._add_text(data)

    def read(self, page: str):
        """Parse a whole page.

        What follows the last ``>`` holds no whole tag. It is text up to where
        a tag begins, and all of it within a script or the like.
        """
        end = page.rfind(">") + 1
        self.feed(page[:end])
        rest, self.rawdata = self.rawdata + page[end:], ""
        if self.cdata_elem is None:
            begun = TAG_START.search(rest)
            self.handle_data(unescape(rest[: begun.start()] if begun else rest))
        else:
            self.handle_data(rest)
        self.close()
        while self._top() is not None:
            self._pop()


def _ld_values(value) -> list[str]:
    if isinstance(value, str):
        return [whole_characters(value)]
    if isinstance(value, list):
        return [whole_characters(v) for v in value if isinstance(v, str)]
    return []


def _reject_constant(name):
    raise ValueError(name)


def jsonld_contacts(text: str | None):
    """Emails, telephones and sameAs links of the @graph nodes, in order."""
    emails, phones, same_as = [], [], []
    if text is None:
        return emails, phones, same_as
    try:
        data = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return emails, phones, same_as
    graph = data.get("@graph") if isinstance(data, dict) else None
    if not isinstance(graph, list):
        return emails, phones, same_as
    for item in graph:
        if isinstance(item, dict):
            emails.extend(_ld_values(item.get("email")))
            phones.extend(_ld_values(item.get("telephone")))
            same_as.extend(_ld_values(item.get("sameAs")))
    return emails, phones, same_as


def absolute_url(page_url: str | None, href: str | None) -> str | None:
    """``href`` resolved against its page; null where it names no valid URL,
    such as a placeholder ``http://[your-site]/``."""
    if href is None:
        return None
    href = href.strip(HTML_SPACE)
    try:
        # An empty link leads to its page, without the fragment.
        return urljoin(page_url or "", href) if href else urldefrag(page_url or "").url
    except ValueError:
        return None


def _values(nodes) -> list[str]:
    return [n.value() for n in nodes]


def page_features(html: str, url: str | None, markers: dict) -> dict:
    """Reduce one page to anchors, text-node lists, lists and JSON-LD contacts."""
    parser = PageParser(markers)
    parser.read(html.replace("\r\n", "\n").replace("\r", "\n"))
    anchors = []
    for a in parser.anchors:
        href = a["href"]
        anchors.append({
            "href": href,
            "abs_url": absolute_url(url, href),
            "text": "".join(t.value() for t in a["text"]),
            "title": a["title"],
            "classes": a["classes"],
            "data_x": a["data_x"],
            "in_results_row": a["in_results_row"],
        })
    last_line = None
    if parser.last_lines:
        first = min(parser.last_lines, key=lambda x: x[0])
        last_line = first[1].value() if first[1] is not None else None
    json_text = parser.json_ld.value() if parser.json_ld is not None else None
    emails, phones, same_as = jsonld_contacts(json_text)
    return {
        "is_profile": parser.is_profile,
        "anchors": anchors,
        "name_nodes": _values(parser.name_nodes),
        "statement_nodes": _values(parser.statement_nodes),
        "address_nodes": _values(parser.address_nodes),
        "last_address_line": last_line,
        "lists": [{"heading": x["heading"], "nodes": _values(x["nodes"])}
                  for x in parser.lists],
        "body_nodes": _values(parser.body_nodes),
        "code_nodes": parser.code_nodes,
        "p_nodes": _values(parser.p_nodes),
        "json_ld": json_text,
        "ld_emails": emails,
        "ld_phones": phones,
        "ld_same_as": same_as,
    }
