"""Cut stored HTML pages into well-formed XML fragments.

Stored pages are real-world HTML: unquoted attributes, unclosed ``li`` and
``br``, scripts holding ``<`` and ``&&``, entities.  Spark's ``xpath_*``
functions need well-formed XML, so this module parses each page once with the
standard library's ``html.parser``, rebuilds an element tree with the usual
browser rules for implicitly closed tags, and serializes the parts we need:

* one fragment per *tile* (an element matched by a tag-and-class path), and
* a few named *page fragments* (the first element matched by another path,
  or its parent), such as a pager or an out-of-stock price.

Fields whose place is a chain of tag-and-class steps are read from the tree
itself, which spares writing the markup and parsing it again; other fields are
left to Spark's own XPath over the fragments.  Links (``a/@href``) are resolved
against the page URL the way a browser reports ``element.href``.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from html import unescape
from html.parser import HTMLParser
from urllib.parse import quote

# Elements that never have content in HTML.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose whole content is dropped from the fragments.
DROPPED_TAGS = frozenset(("script", "style"))
# Start tags that close an open <p> (HTML "close a p element" rule).
P_CLOSERS = frozenset(
    (
        "address article aside blockquote details dialog div dl fieldset figcaption figure "
        "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul"
    ).split()
)

_XML_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9._-]*$")
_XML_BAD_CHARS = re.compile("[^\\t\\n\\r\\x20-\\ud7ff\\ue000-\\ufffd\\U00010000-\\U0010ffff]")

_NEEDS_CARE = re.compile("[&<>\"\\t\\n\\r]|" + _XML_BAD_CHARS.pattern)


@dataclass(frozen=True)
class Step:
    """One element test: tag name plus an optional class test.

    ``op`` is ``contains`` (substring of the class attribute, as XPath
    ``contains(@class, ...)``) or ``equals``.  ``first`` keeps only the first
    sibling that passes the test, as ``//li[@class='x'][1]`` does.  ``needs``
    names an attribute the element must carry.  ``place`` is the element's
    number among its siblings with the same tag, from 1, as in ``//div[12]``.
    """

    tag: str
    cls: str | None = None
    op: str = "contains"
    first: bool = False
    needs: str | None = None
    place: int | None = None

    def test(self, tag: str, attrs: dict) -> bool:
        if tag != self.tag:
            return False
        if self.needs is not None and self.needs not in attrs:
            return False
        if self.cls is None:
            return True
        value = attrs.get("class")
        if value is None:
            return False
        return self.cls in value if self.op == "contains" else value == self.cls


@dataclass(frozen=True)
class Path:
    """A chain of steps joined by the descendant axis (``//``)."""

    steps: tuple

    @staticmethod
    def of(*steps: Step) -> "Path":
        return Path(tuple(steps))


@dataclass(frozen=True)
class Field:
    """One field: ``path`` from the fragment root, optional attribute.

    ``path`` is an XPath, or a :class:`Path` for fields read while the page is
    split.  ``default`` replaces the value when the element is absent.  Fields that
    share a ``group`` fall back together: when any element of the group is
    absent, every field of the group takes its default.  ``count`` reads the
    number of matches instead of a value.  With ``inside``, the field is looked
    for in the first element that this other :class:`Path` matches.
    """

    name: str
    path: str | Path
    attr: str | None = None
    default: str | None = None
    group: str | None = None
    count: bool = False
    nth: int = 1
    inside: Path | None = None


@dataclass(frozen=True)
class SplitSpec:
    """What to cut from a page.

    ``tile`` is the tile path (``None`` for pages read only as a whole).
    ``fragments`` maps a name to ``(path, level)``; level 0 emits the first
    matching element, level 1 its parent.  Fragments named in ``tile_fragments``
    are copied to every tile row as well (they must stay small).
    ``whole_page`` adds the full page as fragment ``page``.  ``attrs``, when
    given, names the only attributes written to the fragments (the ones the
    fields read), which keeps the fragments small.  With ``only_count``, tiles
    are counted but not written.  With ``fields``, these are read from every
    tile in place of writing it; ``page_fields`` are read from the whole page.
    """

    tile: Path | None
    fragments: dict = field(default_factory=dict)
    tile_fragments: tuple = ()
    whole_page: bool = False
    keep_raw_href: bool = False
    attrs: frozenset | None = None
    only_count: bool = False
    fields: tuple = ()
    page_fields: tuple = ()

    def __getstate__(self) -> dict:
        # What a worker has learned about its pages stays there.
        return {name: getattr(self, name) for name in self.__dataclass_fields__}

    @cached_property
    def page_finder(self) -> "Finder":
        tile = [self.tile] if self.tile is not None else []
        return Finder(tile + [path for path, _ in self.fragments.values()] + [f.inside or f.path for f in self.page_fields])

    @cached_property
    def tile_finder(self) -> "Finder":
        return Finder([f.inside or f.path for f in self.fields])

    @cached_property
    def walk(self) -> "PageWalk | None":
        """Reads ordinary pages without their tree, where the spec allows it."""
        return PageWalk(self) if PageWalk.suits(self) else None


class _Node:
    # No link to the parent: without cycles, a page's tree goes as soon as it is done with.
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []


# Start tags that close an earlier element, and the elements that shield it.
_CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
    "a": (("a",), ()),
}
_P_SHIELDS = ("button", "table", "td", "th")


def _attributes(attrs) -> dict:
    """Attributes by name; HTML keeps the first of repeated ones."""
    found = {}
    for k, v in attrs:
        if k not in found:
            found[k] = "" if v is None else v
    return found


class _TreeBuilder(HTMLParser):
    """Builds a forgiving element tree from HTML."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]
        self.tags = ["#root"]  # of the stack's elements
        self._skip = 0  # depth inside dropped elements

    # -- helpers -------------------------------------------------------------
    def _open_index(self, tag, stop=()):
        if tag not in self.tags:
            return -1
        for i in range(len(self.tags) - 1, 0, -1):
            t = self.tags[i]
            if t == tag:
                return i
            if t in stop:
                return -1
        return -1

    def _close_to(self, index):
        del self.stack[index:]
        del self.tags[index:]

    def _implicit_close(self, tag):
        if tag in _CLOSES:
            closed, shields = _CLOSES[tag]
            i = max(self._open_index(t, shields) for t in closed)
            if i > 0:
                self._close_to(i)
        if tag in P_CLOSERS:
            i = self._open_index("p", _P_SHIELDS)
            if i > 0:
                self._close_to(i)

    def start(self, tag: str, attrs: dict) -> None:
        if self._skip:
            if tag in DROPPED_TAGS:
                self._skip += 1
            return
        if tag in DROPPED_TAGS:
            self._skip = 1
            return
        self._implicit_close(tag)
        node = _Node(tag, attrs)
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)
            self.tags.append(tag)

    def start_and_end(self, tag: str, attrs: dict) -> None:
        self.start(tag, attrs)
        # Self-closing syntax only counts inside foreign content (svg, math).
        if tag not in VOID_TAGS and not self._skip and self._in_foreign():
            self.handle_endtag(tag)

    def _in_foreign(self):
        return "svg" in self.tags[:-1] or "math" in self.tags[:-1]

    # -- parser callbacks ----------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self.start(tag, _attributes(attrs))

    def handle_startendtag(self, tag, attrs):
        self.start_and_end(tag, _attributes(attrs))

    def handle_endtag(self, tag):
        if self._skip:
            if tag in DROPPED_TAGS:
                self._skip -= 1
            return
        i = self._open_index(tag)
        if i > 0:
            self._close_to(i)

    def handle_data(self, data):
        if not self._skip and data:
            self.stack[-1].children.append(data)


# Scripts and styles with their content, or whatever stands between angle brackets.
_PIECES = re.compile(
    r"(<(?:(?i:script)(?:\s[^<>]*)?(?<!/)>.*?</(?i:script)>|(?i:style)(?:\s[^<>]*)?(?<!/)>.*?</(?i:style)>|[^<>]*>))", re.DOTALL
)
_PLAIN_SCRIPT = re.compile(r"<(script|style)\b[^<>]*>(?:[^<]|<(?!/\s*\1|!--))*</\1>", re.IGNORECASE)
# Elements whose content some parsers read as text: ordinary only without tags inside.
_TEXT_ONLY = frozenset("title textarea iframe noembed noframes noscript plaintext xmp".split())
# Start tags that need more than opening an element, apart from those that may close a <p>.
_SPECIAL_TAGS = VOID_TAGS | DROPPED_TAGS | _TEXT_ONLY | frozenset(_CLOSES)


# A start tag with names and quoted or bare values in their plainest form, and an end tag.
_PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z0-9-]*(?:="[^"&]*"|=[^\s"\'=`&/]+)?)*)>')
_PLAIN_ATTR = re.compile(r' ([a-z][a-z0-9-]*)(?:="([^"]*)"|=([^ ]+))?')
_PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")


class _TagReader(HTMLParser):
    """Notes what a single tag says."""

    def reset(self):
        super().reset()
        self.found = []

    def handle_starttag(self, tag, attrs):
        self.found.append(("start", tag, _attributes(attrs)))

    def handle_startendtag(self, tag, attrs):
        self.found.append(("start_and_end", tag, _attributes(attrs)))

    def handle_endtag(self, tag):
        self.found.append(("end", tag, None))

    def handle_data(self, data):
        self.found.append(("text", data, None))


@lru_cache(maxsize=1 << 14)
def _read_tag(piece: str) -> tuple | None:
    """``(kind, tag, attributes)`` of one tag, ``("none", ...)`` for comments, None if it is no complete tag.

    Most tags of a page, and of a storefront, are the same few.
    """
    plain = _PLAIN_START.fullmatch(piece)
    if plain:
        return "start", plain[1], _attributes((k, v or bare) for k, v, bare in _PLAIN_ATTR.findall(plain[2]))
    plain = _PLAIN_END.fullmatch(piece)
    if plain:
        return "end", plain[1], None
    reader = _TagReader()
    reader.feed(piece)
    if reader.rawdata or len(reader.found) > 1 or (reader.found and reader.found[0][0] == "text"):
        return None
    return reader.found[0] if reader.found else ("none", "", None)


def _ordinary_tree(html: str) -> _Node | None:
    """The tree of a page in which every angle bracket belongs to a complete tag, else None."""
    return _tree_of(_PIECES.split(html))


def _tree_of(pieces: list) -> _Node | None:
    """As :func:`_ordinary_tree`, from a page's texts and tags in turn."""
    builder = _TreeBuilder()
    stack, tags = builder.stack, builder.tags
    here = builder.root.children  # of the innermost open element
    pieces = [*pieces, ""]
    for i in range(0, len(pieces), 2):
        text, piece = pieces[i], pieces[i + 1]
        if text:
            if "<" in text:
                return None
            if "&" in text:
                text = unescape(text)
            if text:
                here.append(text)
        if not piece:
            break
        if piece.count("<") > 1:  # a script or style
            if not _PLAIN_SCRIPT.fullmatch(piece):
                return None
            continue
        read = _read_tag(piece)
        if read is None:
            return None
        kind, tag, attrs = read
        if kind == "end":
            if tags[-1] == tag:
                stack.pop()
                tags.pop()
            else:
                builder.handle_endtag(tag)
            here = stack[-1].children
        elif kind == "start" and tag not in _SPECIAL_TAGS and (tag not in P_CLOSERS or "p" not in tags):
            # Opens an element and closes none.
            node = _Node(tag, attrs)
            here.append(node)
            stack.append(node)
            tags.append(tag)
            here = node.children
        elif kind != "none":
            if tag in DROPPED_TAGS or (tag in _TEXT_ONLY and pieces[i + 3 : i + 4] != [f"</{tag}>"]):
                return None
            if kind == "start":
                builder.start(tag, attrs)
            else:
                builder.start_and_end(tag, attrs)
            here = stack[-1].children
    return builder.root


def parse_html(html: str) -> _Node:
    """The element tree of a page.

    Pages of ordinary markup are cut at their tags, each different tag being
    read once; all others go through the parser as a whole, with the same result.
    """
    root = _ordinary_tree(html)
    if root is None:
        builder = _TreeBuilder()
        builder.feed(html)
        builder.close()
        root = builder.root
    return root


# -- links -----------------------------------------------------------------------
_STRIP = "".join(chr(c) for c in range(0x21))
_PATH_SAFE = "!$&'()*+,;=:@/%-._~[]|^\\"
_QUERY_SAFE = "!$&()*+,;=:@/?%-._~[]|^\\`{}"
_FRAG_SAFE = "!$&'()*+,;=:@/?%-._~[]|^\\#{}"
_OPAQUE_SAFE = _PATH_SAFE + " \"<>`{}"
_SCHEME = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(.*)", re.DOTALL)
_DEFAULT_PORT = {"http": "80", "https": "443"}
_SINGLE_DOT, _DOUBLE_DOT = {".", "%2e"}, {"..", ".%2e", "%2e.", "%2e%2e"}


def _cut(url: str) -> tuple:
    """Path, query and fragment; the last two with their mark, or empty."""
    rest, hash_mark, fragment = url.partition("#")
    path, query_mark, query = rest.partition("?")
    return path, query_mark + query, hash_mark + fragment


def _without_dots(path: str) -> str:
    """The absolute path with its ``.`` and ``..`` segments applied."""
    segments = path.split("/")[1:]
    out: list = []
    for segment in segments:
        if segment.lower() in _DOUBLE_DOT:
            del out[-1:]
        elif segment.lower() not in _SINGLE_DOT:
            out.append(segment)
    if segments and segments[-1].lower() in _SINGLE_DOT | _DOUBLE_DOT:
        out.append("")
    return "/" + "/".join(out)


def _host(authority: str, scheme: str) -> str:
    user, at, host = authority.rpartition("@")
    host = host.lower()
    name, colon, port = host.rpartition(":")
    if colon and (not port or port == _DEFAULT_PORT[scheme]):
        host = name
    return user + at + host


# A path from the root that resolving leaves as it is: safe characters, no dot segments.
_PLAIN_PATH = re.compile(r"(?!//)(?:/(?!\.|%2[eE])[A-Za-z0-9_.~%=&+,:@-]*)+(?:\?[A-Za-z0-9_.~%=&+,:@/-]+)?")


@lru_cache(maxsize=1 << 10)
def _origin(base: str | None) -> str | None:
    """Scheme and host of a web page's URL, as a link on it shows them; None for other pages."""
    page = _SCHEME.fullmatch((base or "").strip(_STRIP))
    if page is None or page[1].lower() not in _DEFAULT_PORT:
        return None
    return resolve_url("/#", base)[:-2]


def resolve_url(href: str | None, base: str | None) -> str | None:
    """Resolve a link target the way a browser serializes ``element.href``.

    Leading and trailing C0 controls and spaces are removed, tabs and newlines
    dropped, and the link is resolved against the page URL.  In web addresses
    a backslash before the query counts as a slash, dot segments are applied,
    the host is lowercased, a default port left out, and unsafe characters are
    percent-encoded as UTF-8.  Other schemes (``mailto:``) keep their text.
    A relative link on a page without a web address stays as it is.
    """
    if href is None:
        return None
    if _PLAIN_PATH.fullmatch(href):
        origin = _origin(base)
        if origin is not None:
            return origin + href
    ref = href.strip(_STRIP).replace("\t", "").replace("\n", "").replace("\r", "")
    page = _SCHEME.fullmatch((base or "").strip(_STRIP))
    scheme = page[1].lower() if page else ""
    own = _SCHEME.fullmatch(ref)
    if own and own[1].lower() not in _DEFAULT_PORT:
        path, query, fragment = _cut(own[2])
        return f"{own[1].lower()}:{quote(path, safe=_OPAQUE_SAFE)}{quote(query, safe=_QUERY_SAFE + chr(39))}{quote(fragment, safe=_FRAG_SAFE)}"
    path, query, fragment = _cut(own[2] if own else ref)
    path = path.replace("\\", "/")
    if own and (own[1].lower() != scheme or path.startswith("//")):
        scheme, path = own[1].lower(), "//" + path.lstrip("/")
    elif scheme not in _DEFAULT_PORT:
        return ref
    if path.startswith("//"):
        authority, slash, path = path.lstrip("/").partition("/")
        path = slash + path
    else:
        page_path, page_query, _ = _cut(page[2])
        authority, slash, page_path = page_path.replace("\\", "/").lstrip("/").partition("/")
        page_path = slash + page_path
        if not path:
            path, query = page_path, query or page_query
        elif not path.startswith("/"):
            path = (page_path.rpartition("/")[0]) + "/" + path
    path = quote(_without_dots(path or "/"), safe=_PATH_SAFE)
    return f"{scheme}://{_host(authority, scheme)}{path}{quote(query, safe=_QUERY_SAFE)}{quote(fragment, safe=_FRAG_SAFE)}"


# -- serialization ---------------------------------------------------------------
def _clean_chars(text: str) -> str:
    return _XML_BAD_CHARS.sub("", text)


def _esc_text(text: str) -> str:
    if not _NEEDS_CARE.search(text):
        return text
    return _clean_chars(text).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _esc_attr(text: str) -> str:
    if not _NEEDS_CARE.search(text):
        return text
    return (
        _clean_chars(text)
        .replace("&", "&amp;")
        .replace("<", "&lt;")
        .replace(">", "&gt;")
        .replace('"', "&quot;")
        .replace("\t", "&#9;")
        .replace("\n", "&#10;")
        .replace("\r", "&#13;")
    )


def _xml_tag(tag: str) -> str:
    if _XML_NAME.match(tag):
        return tag
    cleaned = re.sub(r"[^A-Za-z0-9._-]", "_", tag)
    return cleaned if _XML_NAME.match(cleaned) else "x" + cleaned


def _xml_start(node: _Node, base_url: str | None, keep_raw_href: bool, attrs: frozenset | None) -> tuple:
    """An element's name and its start tag, still without the closing bracket."""
    tag = _xml_tag(node.tag)
    parts = ["<", tag]
    for k, v in node.attrs.items():
        if (attrs is not None and k not in attrs) or not _XML_NAME.match(k):
            continue
        if k == "href" and node.tag == "a":
            if keep_raw_href:
                parts.append(' data-raw-href="' + _esc_attr(v) + '"')
            v = resolve_url(v, base_url)
        parts.append(" " + k + '="' + _esc_attr(v) + '"')
    return tag, "".join(parts)


def to_xml(
    node: _Node, base_url: str | None, keep_raw_href: bool = False, attrs: frozenset | None = None, known: dict | None = None
) -> str:
    """Serialize an element subtree as well-formed XML (iteratively).

    With ``attrs``, only those attributes are written.  ``known`` keeps the
    start tags already written for the same page, by their attributes.
    """
    known = {} if known is None else known
    out = []
    stack = [(iter((node,)), "")]
    while stack:
        children, end = stack[-1]
        for item in children:
            if isinstance(item, str):
                out.append(_esc_text(item))
                continue
            key = id(item.attrs)
            start = known.get(key)
            if start is None:
                start = known[key] = _xml_start(item, base_url, keep_raw_href, attrs)
            if not item.children:
                out.append(start[1] + "/>")
                continue
            out.append(start[1] + ">")
            stack.append((iter(item.children), "</" + start[0] + ">"))
            break
        else:
            out.append(end)
            stack.pop()
    return "".join(out)


# -- matching --------------------------------------------------------------------
class Finder:
    """Finds what each of some paths matches beneath an element, in one walk.

    Each element carries, per path, the set of step prefixes matched along its
    ancestors (descendant axis); a step marked ``first`` only counts for the
    first sibling passing its test.  Elements alike in tag, class, needed
    attributes and place move on alike, so a move is worked out once.
    """

    MOST_MOVES = 1 << 14  # kept from page to page

    def __init__(self, paths: list):
        self.steps = [p.steps for p in paths]
        every = [s for path in self.steps for s in path]
        self.needed = sorted({s.needs for s in every if s.needs is not None})
        self.placed = frozenset(s.tag for s in every if s.place is not None)
        self.has_first = any(s.first for s in every)
        self.moves: dict = {}
        self.n_moves = 0

    def _move(self, states: tuple, child: _Node, place: int, seen: set) -> tuple:
        """The states of ``child``, and the paths it completes."""
        out = []
        for p, path in enumerate(self.steps):
            nxt = set()
            for k in states[p]:
                if k < len(path):
                    nxt.add(k)
                    if path[k].test(child.tag, child.attrs) and path[k].place in (None, place):
                        if path[k].first:
                            if (p, k) in seen:
                                continue
                            seen.add((p, k))
                        nxt.add(k + 1)
            out.append(frozenset(nxt))
        return tuple(out), tuple(p for p, path in enumerate(self.steps) if len(path) in out[p])

    def _table(self, states: tuple) -> tuple:
        """The states with the moves known from them."""
        return self.moves.setdefault(states, (states, {}))

    def find(self, root: _Node) -> list:
        """Per path, the matching elements and their parents in document order."""
        found: list = [[] for _ in self.steps]
        if self.n_moves > self.MOST_MOVES:
            self.moves, self.n_moves = {}, 0
        needed, placed, has_first = self.needed, self.placed, self.has_first
        stack = [(root, None, self._table(tuple(frozenset((0,)) for _ in self.steps)), ())]
        while stack:
            node, parent, (states, known), hits = stack.pop()
            for p in hits:
                found[p].append((node, parent))
            seen: set = set()
            places: dict = {}
            place = 0
            pending = []
            for child in node.children:
                if child.__class__ is str:
                    continue
                tag = child.tag
                if tag in placed:
                    place = places[tag] = places.get(tag, 0) + 1
                    key = (tag, child.attrs.get("class"), place)
                else:
                    key = (tag, child.attrs.get("class"))
                if needed:
                    key += tuple(n in child.attrs for n in needed)
                after = None if has_first else known.get(key)
                if after is None:
                    moved, completed = self._move(states, child, place, seen)
                    after = known[key] = (self._table(moved), completed)
                    self.n_moves += 1
                if after[1] or child.children:
                    pending.append((child, node, *after))
            pending.reverse()
            stack += pending
        return found


# -- fields ----------------------------------------------------------------------
def text_of(node: _Node) -> str:
    """An element's text as a page renders it: white-space runs become one space, ends trimmed."""
    parts = []
    stack = [node]
    while stack:
        item = stack.pop()
        if item.__class__ is str:
            parts.append(item)
        else:
            stack += item.children[::-1]
    return " ".join(_clean_chars("".join(parts)).split())


def read_matches(fields: tuple, matches: list, page_url: str | None) -> list:
    """What ``fields`` say, from the matches of their paths (of ``inside``, where given).

    Texts and counts take one item each, None if absent.  Attributes take
    two: whether the element is there (an empty text or None), and the value.
    """
    out: list = []
    for f, found in zip(fields, matches):
        if f.inside is not None:
            found = Finder([f.path]).find(found[0][0])[0] if found else []
        if f.count:
            out.append(str(len(found)))
            continue
        node = found[f.nth - 1][0] if len(found) >= f.nth else None
        if f.attr is None:
            out.append(None if node is None else text_of(node))
            continue
        value = None if node is None else node.attrs.get(f.attr)
        if value is not None:
            value = _clean_chars(resolve_url(value, page_url) if f.attr == "href" and node.tag == "a" else value)
        out += [None if node is None else "", value]
    return out


# A start tag whose class, if any, is written plainly; its other attributes are left unread.
_ATTR = r' (?!class[ =/>])[a-z][a-z0-9-]*(?:="[^"]*"|=[^\s"\'=`&/>]+)?'
_CLASSED_START = re.compile(rf'<([a-z][a-z0-9]*)(?:{_ATTR})*(?: class="([^"&]*)"(?:{_ATTR})*)?>')

# What a tag does where it stands.
_END, _OPEN, _OPEN_UNLESS_P, _COUNT, _NOTHING, _CARE, _UNKNOWN = range(7)
_FOREIGN = ("svg", "math")


class _Forms(dict):
    """One character per form of a tag: its kind, name and class, whatever its other attributes say.

    So a page's markup becomes a short text, and elements built alike read alike.
    ``tags`` tells what a character stands for; ``tile_starts`` has those that may open a tile.
    """

    UNKNOWN = "\0"

    def __init__(self, tile: Path | None):
        super().__init__()
        self.last_step = tile.steps[-1] if tile is not None else None
        self.known: dict = {}
        self.tags = {self.UNKNOWN: None}
        self.tile_starts = ""

    def __missing__(self, piece: str) -> str:
        plain = _CLASSED_START.fullmatch(piece)
        if plain:
            tag = ("start", plain[1], plain[2])
        elif piece.count("<") > 1:  # a script or style
            tag = ("none", "", None) if _PLAIN_SCRIPT.fullmatch(piece) else None
        else:
            tag = _read_tag(piece)
            if tag is not None and tag[0] == "end":
                tag = ("end", tag[1], piece == f"</{tag[1]}>")
            elif tag is not None and tag[0] != "none":
                tag = (tag[0], tag[1], tag[2].get("class"))
        form = self[piece] = self.UNKNOWN if tag is None else self.known.get(tag) or self._add(tag)
        return form

    def _add(self, tag: tuple) -> str:
        if len(self.tags) > sys.maxunicode:
            return self.UNKNOWN
        form = self.known[tag] = chr(len(self.tags))
        self.tags[form] = tag
        kind, name, cls = tag
        if self.last_step is not None and kind.startswith("start") and self.last_step.test(name, {} if cls is None else {"class": cls}):
            self.tile_starts += form
        return form


class _Place(dict):
    """What each form of a tag does in some place of a page, worked out when it is first met.

    The place is given by the steps matched so far by the page's paths and, in
    a tile, by the tile's.  A tag leads to ``(action, name, next place, page
    paths completed, tile paths completed, whether it ends at once)``.
    """

    __slots__ = ("walk", "page", "tile", "counted", "numbered")

    def __init__(self, walk: "PageWalk", page: tuple, tile: tuple | None):
        super().__init__()
        self.walk, self.page, self.tile, self.numbered = walk, page, tile, {}
        # Whether a child's number among its siblings can matter.
        self.counted = tile is not None and any(
            k < len(path) and path[k].place is not None for ks, path in zip(tile, walk.tile_finder.steps) for k in ks
        )

    def __missing__(self, form: str) -> tuple:
        tag = self.walk.forms.tags[form]
        if tag is None:
            found = (_UNKNOWN,)
        elif tag[0] == "none":
            found = (_NOTHING,)
        elif tag[0] == "end":
            found = (_END, tag[1])
        else:
            found = self._start(tag[1], tag[2], tag[0] == "start_and_end", 0)
        self[form] = found
        return found

    def start(self, form: str, number: int) -> tuple:
        """As looking up ``form``, for the child with this number among its siblings."""
        found = self.numbered.get((form, number))
        if found is None:
            kind, tag, cls = self.walk.forms.tags[form]
            found = self.numbered[form, number] = self._start(tag, cls, kind == "start_and_end", number)
        return found

    def _start(self, tag: str, cls: str | None, closed: bool, number: int) -> tuple:
        if tag in DROPPED_TAGS:
            return (_UNKNOWN,)
        walk, node = self.walk, _Node(tag, {} if cls is None else {"class": cls})
        page, page_hits = walk.page_finder._move(self.page, node, 0, set())
        tile, tile_hits = None, ()
        if self.tile is not None:
            tile, tile_hits = walk.tile_finder._move(self.tile, node, number, set())
        if walk.has_tiles and 0 in page_hits and not walk.spec.only_count:
            if tile is not None:
                return (_UNKNOWN,)  # a tile inside another one
            tile = walk.tile_start
        after = walk.place(page, tile)
        action = _CARE
        if not (page_hits or tile_hits or closed or tag in _SPECIAL_TAGS or tag == "p" or tag in _FOREIGN):
            if self.counted and tag in walk.tile_finder.placed:
                action = _COUNT
            elif not (self.counted or after.counted):
                action = _OPEN_UNLESS_P if tag in P_CLOSERS else _OPEN
        return action, tag, after, page_hits, tile_hits, closed


class PageWalk:
    """Reads the fields of a page's tiles in one walk over its tags, without building its tree.

    Tags are told apart by what they do to the paths sought, so most of them
    cost one look-up; a tile built like an earlier one in the same place is not
    walked again.  Elements that fields name are kept as stretches of the
    page; only the few whose inside matters further become trees.
    Pages of unusual markup are left to :func:`parse_html`; results are the same.
    """

    MOST_KNOWN = 1 << 16  # tags kept from page to page
    MOST_WALKED = 1 << 20  # and tags in the tiles kept

    @staticmethod
    def suits(spec: SplitSpec) -> bool:
        if spec.whole_page or spec.tile_fragments or (spec.tile is not None and not (spec.fields or spec.only_count)):
            return False
        finders = (spec.page_finder, spec.tile_finder)
        if any(f.has_first or f.needed for f in finders):
            return False
        return not spec.page_finder.placed and len(spec.tile_finder.placed) < 2

    def __init__(self, spec: SplitSpec):
        self.spec, self.has_tiles = spec, spec.tile is not None
        self.page_finder, self.tile_finder = spec.page_finder, spec.tile_finder
        self.tile_start = tuple(frozenset((0,)) for _ in spec.fields)
        self.numbered = {s.place for path in self.tile_finder.steps for s in path}
        # Matches that are read, per path; further ones are only counted.
        self.page_reads = [0] * self.has_tiles + [1] * len(spec.fragments) + [f.nth for f in spec.page_fields]
        self.tile_reads = [f.nth for f in spec.fields]
        self.levels = [0] * self.has_tiles + [level for _, level in spec.fragments.values()] + [0] * len(spec.page_fields)
        self._forget()

    def _forget(self) -> None:
        self.places: dict = {}
        self.forms = _Forms(self.spec.tile)
        self.walked: dict = {}  # what tiles did, by where they stand and how they are built
        self.n_walked = 0  # tags in them
        self.start = self.place(tuple(frozenset((0,)) for _ in self.page_finder.steps), None)

    def place(self, page: tuple, tile: tuple | None) -> _Place:
        found = self.places.get((page, tile))
        if found is None:
            found = self.places[page, tile] = _Place(self, page, tile)
        return found

    def read(self, html: str, page_url: str | None) -> tuple | None:
        """What :func:`split_and_read` says of the page, or None if its markup is unusual."""
        if len(self.forms) > self.MOST_KNOWN or self.n_walked > self.MOST_WALKED:
            self._forget()
        pieces = _PIECES.split(html)
        texts, tags = pieces[::2], pieces[1::2]
        if "<" in "".join(texts):
            return None
        forms = "".join(map(self.forms.__getitem__, tags))
        # Without tiles, pages built alike have their fields in the same places.
        walked = None if self.has_tiles else self.walked.get(forms)
        if walked is None:
            walked = self._walk(tags, forms)
            if walked is not None and not self.has_tiles:
                self.walked[forms] = walked
                self.n_walked += len(forms)
        if walked is None:
            return None
        page, tiles = walked
        spec, stretch = self.spec, (texts, tags, page_url)
        frags = {}
        for name, hits in zip(spec.fragments, page[self.has_tiles :]):
            if hits:
                frags[name] = to_xml(_subtree(texts, tags, *hits[0]), page_url, spec.keep_raw_href, spec.attrs)
        page_fields = _read_stretches(spec.page_fields, page[self.has_tiles + len(spec.fragments) :], *stretch)
        if spec.only_count:
            return [None] * len(page[0]), frags, page_fields
        return [_read_stretches(spec.fields, tile, *stretch, at) for at, tile in tiles], frags, page_fields

    def _walk(self, tags: list, forms: str) -> tuple | None:
        """Per page path its matches, and for each tile where it starts and the same for its paths.

        A match is ``[first tag, tag that ends it]``, in tiles counted from the tile's start.
        """
        place = self.start
        stack = [(_OPEN, "#root", place)]  # open elements
        firsts = [-1]  # and their start tags
        page: list = [[] for _ in self.page_finder.steps]
        tiles: list = []
        watched: list = []  # depth and match of the open elements whose end is wanted
        deepest = 0  # depth of the last of them
        open_p = 0
        foreign = 0  # depth of the outermost svg or math element
        numbers: dict = {}  # children counted so far, by depth
        numbered = self.numbered

        def close(depth: int, at: int) -> None:
            nonlocal open_p, deepest, foreign
            if open_p:
                open_p -= sum(e[1] == "p" for e in stack[depth:])
            del stack[depth:], firsts[depth:]
            while watched and watched[-1][0] >= depth:
                watched.pop()[1][1] = at
            deepest = watched[-1][0] if watched else 0
            if foreign >= depth:
                foreign = 0

        def last_open(tag: str, shields: tuple = ()) -> int:
            for depth in range(len(stack) - 1, 0, -1):
                name = stack[depth][1]
                if name == tag:
                    return depth
                if name in shields:
                    return -1
            return -1

        starts = [m.start() for m in re.finditer(f"[{re.escape(self.forms.tile_starts)}]", forms)] if self.forms.tile_starts else []
        for begin, end in zip([0, *starts], [*starts, len(forms)]):
            key = None
            if begin and end < len(forms) and place.tile is None and not watched and not foreign:
                # From one tile to the next, all depends on the open elements, the tags and the matches still sought.
                above = "".join([forms[first] for first in firsts[1:]])
                sought = tuple([min(len(hits), most) for hits, most in zip(page[self.has_tiles :], self.page_reads[self.has_tiles :])])
                key = (above, forms[begin:end], sought)
                known = self.walked.get(key)
                if known is not None:
                    added, tile, depth, opened, opened_at, open_p = known
                    for p, first, last in added:
                        page[p].append([begin + first, begin + last])
                    if tile is not None:
                        tiles.append((begin, tile))
                    stack[depth:] = opened
                    firsts[depth:] = [begin + first for first in opened_at]
                    place = stack[-1][2]
                    continue
                before = [len(hits) for hits in page]
                n_tiles = len(tiles)
            for i, form in enumerate(forms[begin:end], begin):
                found = place[form]
                action = found[0]
                if action == _END:
                    depth = len(stack) - 1
                    if stack[depth][1] == found[1] and depth != deepest and found[1] != "p":
                        stack.pop()
                        firsts.pop()
                    else:
                        depth = last_open(found[1])
                        if depth > 0:
                            close(depth, i)
                    place = stack[-1][2]
                    continue
                if action == _OPEN or (action == _OPEN_UNLESS_P and not open_p):
                    stack.append(found)
                    firsts.append(i)
                    place = found[2]
                    continue
                if action == _COUNT and not open_p:
                    depth = len(stack)
                    if numbers[depth] + 1 not in numbered:
                        numbers[depth] += 1
                        numbers[depth + 1] = 0
                        stack.append(found)
                        firsts.append(i)
                        place = found[2]
                        continue
                elif action == _NOTHING:
                    continue
                if action == _UNKNOWN:
                    return None
                tag = found[1]
                if tag in _CLOSES:
                    closed, shields = _CLOSES[tag]
                    depth = max(last_open(t, shields) for t in closed)
                    if depth > 0:
                        close(depth, i)
                if open_p and tag in P_CLOSERS:
                    depth = last_open("p", _P_SHIELDS)
                    if depth > 0:
                        close(depth, i)
                if tag in _TEXT_ONLY and tags[i + 1 : i + 2] != [f"</{tag}>"]:
                    return None
                if stack[-1][2] is not place:
                    place = stack[-1][2]
                    found = place[form]
                    if found[0] == _UNKNOWN:
                        return None
                depth = len(stack)
                if place.counted and tag in self.tile_finder.placed:
                    number = numbers[depth] = numbers[depth] + 1
                    if number in numbered:
                        found = place.start(form, number)
                _, _, after, page_hits, tile_hits, ends = found
                if foreign and (page_hits or tile_hits):
                    return None
                for p in tile_hits:
                    hits = tiles[-1][1][p]
                    match = [i, i]
                    if len(hits) < self.tile_reads[p]:
                        watched.append((depth, match))
                    hits.append(match)
                for p in page_hits:
                    if p == 0 and self.has_tiles:
                        if not self.spec.only_count:
                            tiles.append((0, [[] for _ in self.tile_finder.steps]))
                    match = [i, i]
                    if len(page[p]) < self.page_reads[p]:
                        if self.levels[p] and depth > 1:
                            match[0] = firsts[-1]
                            watched.insert(sum(w[0] < depth for w in watched), (depth - 1, match))
                        else:
                            watched.append((depth, match))
                    page[p].append(match)
                if tag in _FOREIGN and not foreign:
                    foreign = depth
                    watched.append((depth, [i, i]))
                stack.append(found)
                firsts.append(i)
                place = after
                deepest = watched[-1][0] if watched else 0
                if place.counted:
                    numbers[depth + 1] = 0
                if tag == "p":
                    open_p += 1
                if tag in VOID_TAGS or (ends and 0 < foreign < depth):
                    close(depth, i)
                    place = stack[-1][2]
            if key is not None and place.tile is None and not watched and not foreign:
                added = [(p, first - begin, last - begin) for p, n in enumerate(before) for first, last in page[p][n:]]
                tile = None
                if len(tiles) > n_tiles:
                    tile = [[(first - begin, last - begin) for first, last in hits] for hits in tiles[-1][1]]
                depth = sum(first < begin for first in firsts)
                self.walked[key] = (added, tile, depth, stack[depth:], [first - begin for first in firsts[depth:]], open_p)
                self.n_walked += end - begin
        close(1, len(tags))
        return page, tiles


def _subtree(texts: list, tags: list, first: int, end: int) -> _Node:
    """The element that starts with tag ``first`` and ends at tag ``end``."""
    pieces = [""]
    for i in range(first, max(end, first + 1)):
        pieces += tags[i], texts[i + 1] if i < end else ""
    if end > first and end < len(tags) and tags[end].startswith("</"):
        pieces += tags[end], ""
    return _tree_of(pieces).children[0]


def _read_stretches(fields: tuple, matches: list, texts: list, tags: list, page_url: str | None, at: int = 0) -> list:
    """As :func:`read_matches`, for matches that are stretches of the page, counted from tag ``at``."""
    out: list = []
    for f, found in zip(fields, matches):
        if f.inside is not None:
            inside = [(_subtree(texts, tags, at + found[0][0], at + found[0][1]), None)] if found else []
            out += read_matches((f,), [inside], page_url)
        elif f.count:
            out.append(str(len(found)))
        elif len(found) < f.nth:
            out += (None,) if f.attr is None else (None, None)
        elif f.attr is None:
            first, end = found[f.nth - 1]
            if end == first + 1:
                text = texts[at + end]
                if "&" in text:
                    text = unescape(text)
            else:
                parts = texts[at + first + 1 : at + end + 1]
                text = "".join(parts)
                if "&" in text:
                    text = "".join([unescape(t) for t in parts])
            out.append(" ".join((text if text.isprintable() else _clean_chars(text)).split()))
        else:
            _, tag, attrs = _read_tag(tags[at + found[f.nth - 1][0]])
            value = attrs.get(f.attr)
            if value is not None:
                value = resolve_url(value, page_url) if f.attr == "href" and tag == "a" else value
                value = value if value.isprintable() else _clean_chars(value)
            out += ("", value)
    return out


def page_links(html: str | None, page_url: str | None) -> list:
    """``(href, url)`` of every ``a`` with an ``href``, in document order: as written, and resolved."""
    links = []
    stack = [parse_html(html or "")]
    while stack:
        node = stack.pop()
        if node.tag == "a" and "href" in node.attrs:
            href = node.attrs["href"]
            links.append((_clean_chars(href), _clean_chars(resolve_url(href, page_url))))
        stack += [c for c in reversed(node.children) if not isinstance(c, str)]
    return links


def split_page(html: str | None, page_url: str | None, spec: SplitSpec):
    """Split one page: returns ``(tiles, fragments_dict)``.

    A tile is its XML, the list of its fields if the spec has ``fields``, or None if tiles are only counted.
    """
    return split_and_read(html, page_url, spec)[:2]


def split_and_read(html: str | None, page_url: str | None, spec: SplitSpec) -> tuple:
    """As :func:`split_page`, followed by the list of the page's own fields."""
    walked = spec.walk.read(html or "", page_url) if spec.walk is not None else None
    if walked is not None:
        return walked
    root = parse_html(html or "")
    matches = spec.page_finder.find(root)
    tiles: list = []
    known: dict = {}
    if spec.tile is not None:
        found = matches.pop(0)
        if spec.only_count:
            tiles = [None] * len(found)
        elif spec.fields:
            tiles = [read_matches(spec.fields, spec.tile_finder.find(n), page_url) for n, _ in found]
        else:
            tiles = [to_xml(n, page_url, spec.keep_raw_href, spec.attrs, known) for n, _ in found]
    frags = {}
    for (name, (_, level)), hits in zip(spec.fragments.items(), matches):
        if not hits:
            continue
        node, parent = hits[0]
        if level and parent is not root:
            node = parent
        frags[name] = to_xml(node, page_url, spec.keep_raw_href, spec.attrs, known)
    if spec.whole_page:
        wrapper = _Node("page", {})
        wrapper.children = root.children
        frags["page"] = to_xml(wrapper, page_url, spec.keep_raw_href, spec.attrs, known)
    return tiles, frags, read_matches(spec.page_fields, matches[len(spec.fragments) :], page_url)
