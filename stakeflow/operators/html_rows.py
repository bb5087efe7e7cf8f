"""Lenient HTML table-row extraction, run inside Spark tasks.

Only the standard library is used, so the module ships to executors by
value (see ``stakeflow.operators.html``).  The tokenizer is
``html.parser``; this module adds the tree building a lenient reader needs:
unclosed ``td``, ``tr``, ``p``, ``li`` and inline tags close implicitly,
void elements never open, comments and script text are not markup, and
entities are decoded.

Selectors are the small subset listing pages need: tag names joined by
descendant (space) or child (``>``) steps, evaluated from a table cell the
way CSS is evaluated on an element: the cell itself may match the first
step.  ``text(selector, cell)`` is the first text node, in document order,
directly inside a matching element, blank text included.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these closes an open <p> (as a browser does).
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul li".split())
# Scopes that bound implicit closing of table parts.
TABLE_SCOPE = frozenset(["table"])
SECTION_TAGS = frozenset(["thead", "tbody", "tfoot"])
CELL_TAGS = frozenset(["td", "th"])

OWN_TEXT = "#own"


class Node:
    __slots__ = ("tag", "parent", "children")

    def __init__(self, tag, parent):
        self.tag = tag
        self.parent = parent
        self.children = []


class Text:
    __slots__ = ("text", "parent")

    def __init__(self, text, parent):
        self.text = text
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", None)
        self.stack = [self.root]

    # -- helpers ---------------------------------------------------------
    def _open_index(self, tags, stop=frozenset()):
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in stop:
                return None
        return None

    def _pop_to(self, index):
        del self.stack[index:]

    # -- events ----------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in CELL_TAGS:
            i = self._open_index(CELL_TAGS, stop=TABLE_SCOPE | {"tr"})
            if i is not None:
                self._pop_to(i)
        elif tag == "tr":
            i = self._open_index({"tr"}, stop=TABLE_SCOPE | SECTION_TAGS)
            if i is not None:
                self._pop_to(i)
            else:
                i = self._open_index(CELL_TAGS, stop=TABLE_SCOPE)
                if i is not None:
                    self._pop_to(i)
        elif tag in SECTION_TAGS:
            i = self._open_index(SECTION_TAGS | {"tr"} | CELL_TAGS, stop=TABLE_SCOPE)
            if i is not None:
                self._pop_to(i)
        elif tag == "li":
            i = self._open_index({"li"}, stop=frozenset(["ul", "ol"]))
            if i is not None:
                self._pop_to(i)
        if tag in CLOSES_P:
            i = self._open_index({"p"}, stop=TABLE_SCOPE | CELL_TAGS)
            if i is not None:
                self._pop_to(i)
        node = Node(tag, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if tag == "table":
            stop = frozenset()
        elif tag in CELL_TAGS | {"tr"} | SECTION_TAGS:
            stop = TABLE_SCOPE
        else:                       # a stray end tag in a cell closes nothing outside it
            stop = TABLE_SCOPE | CELL_TAGS
        i = self._open_index({tag}, stop=stop)
        if i is not None:
            self._pop_to(i)

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], Text):
            parent.children[-1].text += data     # a bare "<" arrives as a piece of its own
        else:
            parent.children.append(Text(data, parent))


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def iter_nodes(node):
    """Elements and text nodes below ``node`` in document order."""
    todo = list(reversed(node.children))
    while todo:
        n = todo.pop()
        yield n
        if isinstance(n, Node):
            todo.extend(reversed(n.children))


def elements(node, tag):
    return [n for n in iter_nodes(node) if isinstance(n, Node) and n.tag == tag]


def has_ancestor(node, tag):
    p = node.parent
    while p is not None:
        if p.tag == tag:
            return True
        p = p.parent
    return False


def parse_selector(selector: str):
    """'td > span' -> [('td', None), ('span', '>')]: tags with the step before each."""
    steps, comb = [], None
    for tok in selector.replace(">", " > ").split():
        if tok == ">":
            comb = ">"
        else:
            steps.append((tok, comb if steps else None))
            comb = " "
    return steps


def _matches(chain, steps):
    """Does the last element of ``chain`` (root-first path) match ``steps``?"""
    def match(ci, si):
        tag, comb = steps[si]
        if chain[ci] != tag:
            return False
        if si == 0:
            return True
        prev_comb = steps[si][1]
        if prev_comb == ">":
            return ci > 0 and match(ci - 1, si - 1)
        return any(match(j, si - 1) for j in range(ci - 1, -1, -1))
    return bool(chain) and match(len(chain) - 1, len(steps) - 1)


def cell_text(cell: Node, steps) -> str | None:
    """First text node directly inside an element matching ``steps`` in ``cell``."""
    if steps == OWN_TEXT:
        for child in cell.children:
            if isinstance(child, Text):
                return child.text
        return None
    for n in iter_nodes_with_self(cell):
        if isinstance(n, Text):
            chain = _chain(n.parent, cell)
            if chain is not None and _matches(chain, steps):
                return n.text
    return None


def iter_nodes_with_self(node):
    yield node
    yield from iter_nodes(node)


def _chain(element, cell):
    """Tags from ``cell`` down to ``element``; None when outside the cell."""
    tags = []
    n = element
    while n is not None:
        tags.append(n.tag)
        if n is cell:
            return tags[::-1]
        n = n.parent
    return None


def table_rows(html: str | None, mode: str):
    """Rows of a page: 'all_but_first' (every tr but the page's first) or 'tbody'."""
    if html is None:
        return []
    trs = elements(parse(html), "tr")
    if mode == "all_but_first":
        return trs[1:]
    if mode == "tbody":
        return [tr for tr in trs if has_ancestor(tr, "tbody")]
    raise ValueError(mode)


def extract_rows(html: str | None, mode: str, fields):
    """(row_idx, cells, [field texts]) for each row; fields: (cell index, selector)."""
    compiled = [(k, OWN_TEXT if sel == OWN_TEXT else parse_selector(sel)) for k, sel in fields]
    out = []
    for idx, tr in enumerate(table_rows(html, mode)):
        cells = elements(tr, "td")
        texts = []
        for k, steps in compiled:
            texts.append(cell_text(cells[k], steps) if k < len(cells) else None)
        out.append((idx, len(cells), texts))
    return out
