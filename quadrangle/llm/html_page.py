"""Parse an HTML page into a tree of containers and text blocks, and extract its main content.

Pages are rarely well formed, so the tree is built leniently, in one pass and without recursion.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import xxhash

# Tags and keywords grouped by role, based on the HTML standard and common class names.
RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("body main article section div center td form".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption".split()
    )
    | set(
        "figure footer header hgroup hr html legend li menu nav ol p pre summary table".split()
    )
    | set("tbody tfoot th thead tr ul".split())
)
IMPLIED_END_TAGS = {"a": ["a"], "li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"]}
IMPLIED_END_TAGS |= {"td": ["td", "th"], "th": ["td", "th"], "tr": ["td", "th", "tr"]}
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form label menu nav object select svg template"
    " video".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright dialog discussion disqus foot footer gdpr masthead menu menubar modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply respond"
    " search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)
HEADER_WORDS = {"header", "head"}
ARTICLE_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story"}
# Class names with these prefixes describe a state or a topic, not the element's role.
STATE_WORDS = {"has", "with", "without", "no", "is", "tag", "category"}

# The fraction of a container's score propagated to its parent, and the bonuses for article markup.
INHERITED_SHARE = 0.6
ARTICLE_TAG_BONUS, ARTICLE_WORD_BONUS = 2.0, 1.25
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8
# Maximum characters allowed between a title and its article, such as a date or an author.
BYLINE_CHARS = 120
# Longer attributes, such as an inline image in a style, would bloat the start tag cache.
MAX_CACHED_ATTRIBUTES = 512

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_RAW_TEXT_END_RE_BY_TAG = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I)
    for tag in RAW_TEXT_TAG_PATTERN.split("|")
}
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _unescape(text: str) -> str:
    """Decode character references, including those over Python's integer conversion digit limit.

    Eight significant digits already exceed the Unicode range, so the rest can safely be truncated.
    """
    return html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text


def _extend_key(key: int, step: str) -> int:
    return xxhash.xxh64_intdigest(step.encode(), key) >> 1


def path_key(path: str) -> int:
    """Return a 63-bit path hash, built incrementally so a deep page's keys take linear time."""
    return reduce(_extend_key, path.split("/") if path else [], 0)


@dataclass(frozen=True, slots=True)
class TagInfo:
    """Element properties parsed from a start tag. ``step`` is its generalised path segment."""

    step: str
    furniture: bool = False
    may_wrap_page: bool = False
    header: bool = False
    bonus: float = 1.0


def _parse_tag_info(tag: str, attribute_text: str) -> TagInfo:
    if tag in ("html", "body"):
        return TagInfo(tag)
    matches = _ATTRIBUTE_RE.findall(attribute_text)
    attributes = {name.lower(): "".join(value) for name, *value in reversed(matches)}
    names, words = defaultdict(set), set()
    for attribute in attributes.keys() & {"class", "id", "role", "itemprop"}:
        for name in attributes[attribute].split():
            parts = [word.lower() for word in _NAME_WORD_RE.findall(name)]
            if (
                parts
                and parts[0] not in STATE_WORDS
                and (tag not in HEADING_TAGS or attribute != "id")
            ):
                names[attribute].add("-".join(parts))
                words.update(parts)
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
    is_semantic = tag in ("article", "main")
    has_boilerplate_word = tag != "main" and not words.isdisjoint(BOILERPLATE_WORDS)
    has_article_word = not words.isdisjoint(ARTICLE_WORDS)
    return TagInfo(
        step=".".join([tag, *sorted(names["class"] or names["id"])]),
        furniture=is_hidden or tag in BOILERPLATE_TAGS or has_boilerplate_word,
        may_wrap_page=tag in CONTAINER_TAGS and not is_hidden,
        header=tag == "header"
        or tag in CONTAINER_TAGS
        and not words.isdisjoint(HEADER_WORDS),
        bonus=(
            ARTICLE_TAG_BONUS
            if is_semantic
            else ARTICLE_WORD_BONUS if has_article_word else 1.0
        ),
    )


_cached_tag_info = lru_cache(maxsize=4_096)(_parse_tag_info)


def _get_tag_info(tag: str, attribute_text: str) -> TagInfo:
    parse = (
        _cached_tag_info
        if len(attribute_text) <= MAX_CACHED_ATTRIBUTES
        else _parse_tag_info
    )
    return parse(tag, attribute_text)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its text statistics. Only ``all_prose`` includes boilerplate text."""

    tag: str
    kind: TagInfo
    parent: Element | None
    holds_title: bool = False
    holds_paragraphs: bool = False
    all_prose: int = 0
    dropped: bool = False
    in_header: bool = False
    chars: int = 0
    link_chars: int = 0
    heading_chars: int = 0
    links: int = 0
    weight: float = 0.0

    @property
    def score(self) -> float:
        return self.weight * self.kind.bonus

    @property
    def is_menu(self) -> bool:
        is_generic = (
            self.tag in ("ul", "ol")
            or self.tag in CONTAINER_TAGS
            and self.kind.bonus == 1
        )
        is_link_dense = (
            self.links >= MENU_LINKS and self.link_chars > MENU_LINK_SHARE * self.chars
        )
        return is_generic and is_link_dense

    @property
    def is_site_header(self) -> bool:
        """Whether this is a header not associated with an article by its name or position."""
        in_article = (
            self.parent.holds_paragraphs or self.kind.bonus * self.parent.kind.bonus > 1
        )
        return self.in_header and not self.parent.in_header and not in_article


@dataclass(slots=True)
class TextRun:
    """Text between two tags, with the index of the block that it belongs to."""

    text: str
    block: int
    element: Element
    in_link: bool
    in_heading: bool


class Page:
    """A parsed page whose containers are scored by how much prose they contain."""

    def __init__(self, source: str):
        self._elements = [Element("", TagInfo(""), None)]
        self._runs: list[TextRun] = []
        self._parse(source)
        self._drop_furniture()
        self._score()

    def _parse(self, source: str) -> None:
        stack = self._elements[:1]
        depths = defaultdict(list)
        block_id = 0
        pos = 0

        def pop_to_depth(depth: int) -> None:
            while len(stack) > depth:
                tag = stack.pop().tag
                depths["h1" if tag in HEADING_TAGS else tag].pop()
                if tag in BLOCK_TAGS:
                    depths[""].pop()

        while pos < len(source):
            markup = _MARKUP_RE.search(source, pos)
            start, end = markup.span() if markup else (len(source), len(source))
            if start > pos:
                flags = bool(depths["a"]), bool(depths["h1"])
                self._runs.append(
                    TextRun(source[pos:start], block_id, stack[-1], *flags)
                )
            pos = end
            if not markup or not markup[2]:
                continue
            closing, tag, attributes = markup[1], markup[2].lower(), markup[3]
            tag_group = "h1" if tag in HEADING_TAGS else tag
            is_block = tag in BLOCK_TAGS
            block_id += is_block
            if tag == "br":
                self._runs.append(
                    TextRun(" ", block_id, stack[-1], False, bool(depths["h1"]))
                )
            elif closing:
                # An inline end tag does not close block elements that were opened inside it.
                can_close = (
                    is_block
                    or tag in BOILERPLATE_TAGS
                    or depths[""][-1:] < depths[tag][-1:]
                )
                if depths[tag_group] and can_close and tag not in ("html", "body"):
                    pop_to_depth(depths[tag_group][-1])
            elif tag in _RAW_TEXT_END_RE_BY_TAG:
                if not attributes.endswith("/"):
                    pos = _RAW_TEXT_END_RE_BY_TAG[tag].search(source, pos).start()
            elif tag != "head":
                if is_block and depths["p"]:
                    pop_to_depth(depths["p"][-1])
                for implied_tag in IMPLIED_END_TAGS.get(tag, ()):
                    if (
                        depths[implied_tag]
                        and depths[implied_tag][-1:] >= depths[""][-1:]
                    ):
                        pop_to_depth(depths[implied_tag][-1])
                if tag not in VOID_TAGS and (
                    is_block or tag == "a" or not attributes.endswith("/")
                ):
                    depths[tag_group].append(len(stack))
                    if is_block:
                        depths[""].append(len(stack))
                    # In a code block, a class such as "comment" is only syntax highlighting.
                    is_highlight = tag == "span" and (depths["pre"] or depths["code"])
                    stack.append(
                        Element(
                            tag,
                            _get_tag_info(tag, "" if is_highlight else attributes),
                            stack[-1],
                        )
                    )
                    self._elements.append(stack[-1])

    def _drop_furniture(self) -> None:
        """Remove boilerplate and all header text except headings.

        A container with a title and most of the prose is kept as a page wrapper, whatever its name.
        """
        root, *descendants = self._elements
        for run in self._runs:
            if not run.in_link and not run.in_heading:
                run.element.all_prose += len(run.text.strip())
        for element in reversed(descendants):
            element.parent.all_prose += element.all_prose
            element.parent.holds_title |= element.holds_title or element.tag in (
                "h1",
                "main",
            )
        for element in descendants:
            tag_info, parent = element.kind, element.parent
            has_main_content = (
                element.holds_title and 2 * element.all_prose > root.all_prose
            )
            is_page_wrapper = tag_info.may_wrap_page and has_main_content
            element.dropped = (
                parent.dropped or tag_info.furniture and not is_page_wrapper
            )
            element.in_header = (
                parent.in_header or tag_info.header and not is_page_wrapper
            )
        self._runs = [
            run
            for run in self._runs
            if not run.element.dropped and (run.in_heading or not run.element.in_header)
        ]

    def _score(self) -> None:
        for run in self._runs:
            element = run.element
            n_chars = len(run.text.strip())
            element.chars += n_chars
            element.heading_chars += n_chars * run.in_heading
            element.link_chars += n_chars * run.in_link
            element.weight += n_chars * (not run.in_link and not element.in_header)
        descendants = self._elements[1:]
        for element in reversed(descendants):
            if not element.chars:
                continue
            parent = element.parent
            element.dropped = element.is_menu or element.is_site_header
            if not element.dropped:
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.heading_chars += element.heading_chars
                parent.links += element.links + (element.tag == "a")
                parent.holds_paragraphs |= element.tag == "p" and parent.tag != "body"
                decay = INHERITED_SHARE if element.tag in CONTAINER_TAGS else 1
                parent.weight += element.weight * decay
        for element in descendants:
            element.dropped |= element.parent.dropped

    def _containers(self) -> list[Element]:
        """Return the root and the remaining containers that have prose, in document order."""
        root, *descendants = self._elements
        return [
            root,
            *(
                e
                for e in descendants
                if e.weight and e.tag in CONTAINER_TAGS and not e.dropped
            ),
        ]

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, expanded to include its headings."""
        best = ancestor = max(
            reversed(self._containers()), key=lambda element: element.score
        )
        if not best.weight:
            return None
        while not best.holds_title and (ancestor := ancestor.parent):
            extra_chars = (
                ancestor.chars
                - ancestor.heading_chars
                - best.chars
                + best.heading_chars
            )
            is_intro = ancestor.holds_paragraphs or extra_chars <= BYLINE_CHARS
            if extra_chars and not (
                ancestor.holds_title and is_intro and ancestor.tag != "body"
            ):
                break
            if ancestor.chars > best.chars and ancestor.tag in CONTAINER_TAGS:
                best = ancestor
        steps = []
        while best.parent:
            steps += [best.kind.step] if best.tag in CONTAINER_TAGS else []
            best = best.parent
        return "/".join(reversed(steps))

    def path_keys(self) -> list[int]:
        """Return the ``path_key`` of every path that text can be extracted from."""
        root, *descendants = self._elements
        keys = {root: path_key("")}
        for element in descendants:
            if element.parent in keys and element.weight and not element.dropped:
                key = keys[element.parent]
                is_container = element.tag in CONTAINER_TAGS
                keys[element] = (
                    _extend_key(key, element.kind.step) if is_container else key
                )
        return sorted(set(keys.values()))

    def _at(self, path: str) -> list[Element]:
        """Find containers matching a path. Unnamed ones are ambiguous, so keep only the best."""
        steps = path.split("/") if path else []
        root = self._elements[0]
        matched_steps = {root: 0}
        matches = [] if steps else [root]
        for element in self._elements[1:]:
            n_matched = matched_steps.get(element.parent, len(steps))
            if n_matched == len(steps) or element.dropped or not element.weight:
                continue
            if element.tag not in CONTAINER_TAGS:
                matched_steps[element] = n_matched
            elif element.kind.step == steps[n_matched]:
                matched_steps[element] = n_matched + 1
                matches += [element] if n_matched + 1 == len(steps) else []
        if matches and steps and steps[-1] in ("div", "td"):
            return [max(matches, key=lambda element: element.score)]
        return matches

    def _paths_to_try(self, paths: Sequence[str]) -> Iterator[str]:
        yield from paths
        if (fallback_path := self.best_path()) is not None:
            yield fallback_path

    def extract(self, paths: Sequence[str]) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the first matching path, falling back to ``best_path``."""
        for path in self._paths_to_try(paths):
            if selected := set(self._at(path)):
                break
        else:
            return "", None
        for element in self._elements:
            if element.parent in selected and not element.dropped:
                selected.add(element)
        blocks = defaultdict(list)
        for run in self._runs:
            if run.element in selected:
                blocks[run.block].append(_unescape(run.text))
        texts = (" ".join("".join(runs).split()) for runs in blocks.values())
        return "\n\n".join(filter(None, texts)), path
