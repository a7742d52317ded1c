"""Split an HTML page into one line of text per block element, and classify each line's zone from the markup."""

import re
from collections import Counter
from html import unescape

# Page zones. FURNITURE is boilerplate. HEADING_GROUP is an article header, in which only the headings count as article
# text. WRAPPER looks like boilerplate but may enclose the whole page, e.g. a form or a "sidebar-right" layout.
FURNITURE, UNMARKED, MAIN, ARTICLE, PROSE, HEADING_GROUP, WRAPPER = range(7)

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)([^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Eight digits are enough to tell whether a character reference is valid, and Python refuses to parse integers with
# thousands of digits.
_NUMERIC_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MAIN_ROLE = re.compile(r"""\srole\s*=\s*["']?main\b""", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML elements grouped by their role in text layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html main "
    "menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)

# Keywords in a class, id or role. Boilerplate words include layout words, which can also name a whole-page layout.
# Modifier words mean the name describes the element's context (e.g. "has-sidebar"). Article words mark the article.
_LAYOUT_WORDS = frozenset(
    "footer header menu nav navbar navigation sidebar widget".split()
)
_BOILERPLATE_WORDS = _LAYOUT_WORDS | set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog masthead modal newsletter notice pagination popup promo related replies reply "
    "share social sponsor sponsored subscribe toolbar".split()
)
_MODIFIER_WORDS = frozenset(
    "category closed disabled enabled has layout no open tag with without".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())


def extract_text_lines(html: str) -> tuple[list[str], list[int]]:
    """Return a page's non-empty text blocks in order, with entities decoded and whitespace collapsed, and their zones.

    Runs in linear time, even on deeply nested or malformed HTML. Link-only lines outside an article are boilerplate.
    So is an article inside a wrapper, unless it holds most of the page's content and the page has no other article.
    """
    lines = []
    zones = []
    wrapped_indices = set()
    fragments = []
    non_link_fragments = []
    tag_stack = [""]
    zone_stack = [UNMARKED]
    tag_depths = Counter()
    zone_depths = [0] * (WRAPPER + 1)

    def flush_line(zone: int) -> None:
        if line := " ".join("".join(fragments).split()):
            maybe_nav = (
                zone in (UNMARKED, MAIN)
                and len(non_link_fragments) < len(fragments)
                and tag_stack[-1] != "h1"
            )
            if zone_depths[WRAPPER] and not zone_depths[MAIN]:
                wrapped_indices.add(len(lines))
            lines.append(line)
            zones.append(
                FURNITURE
                if maybe_nav and not any(map(str.isalnum, "".join(non_link_fragments)))
                else zone
            )
        fragments.clear()
        non_link_fragments.clear()

    def pop_tag() -> str:
        if fragments and (
            tag_stack[-1] in _BLOCK_TAGS or zone_stack[-1] != zone_stack[-2]
        ):
            flush_line(zone_stack[-1])
        zone_depths[zone_stack.pop()] -= 1
        tag_depths[tag_stack[-1]] -= 1
        return tag_stack.pop()

    parts = [
        *_MARKUP.split(_NUMERIC_REFERENCE.sub(r"&#\1", html)),
        None,
        None,
        None,
        None,
    ]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if text:
            fragments.append(unescape(text))
            if not tag_depths["a"]:
                non_link_fragments.append(fragments[-1])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            fragments.append(" ")
            non_link_fragments.append(" ")
        elif fragments and tag in _BLOCK_TAGS:
            flush_line(zone_stack[-1])
        if closing:
            while tag_depths[tag] and pop_tag() != tag:
                pass
            continue
        while (tag in _BLOCK_TAGS and tag_depths["p"]) or tag_stack[
            -1
        ] in _CLOSED_BY_SIBLING.get(tag, ()):
            pop_tag()
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            # Ignore attributes in code blocks, where classes such as "comment" are for syntax highlighting.
            zone = _classify_zone(
                tag,
                "" if tag_depths["pre"] or tag_depths["code"] else attributes,
                zone_stack[-1],
            )
            if fragments and zone != zone_stack[-1]:
                flush_line(zone_stack[-1])
            tag_stack.append(tag)
            zone_stack.append(zone)
            tag_depths[tag] += 1
            zone_depths[zone] += 1
    flush_line(zone_stack[-1])
    return lines, _finalize_zones(lines, zones, wrapped_indices)


def _finalize_zones(
    lines: list[str], zones: list[int], wrapped_indices: set[int]
) -> list[int]:
    """Map parser-only zones to boilerplate, and classify all lines inside wrappers as one group."""
    zones = [FURNITURE if zone in (HEADING_GROUP, WRAPPER) else zone for zone in zones]
    inside = {i for i in wrapped_indices if zones[i] != FURNITURE}
    outside = [
        i for i, zone in enumerate(zones) if zone != FURNITURE and i not in inside
    ]
    is_mostly_wrapped = sum(len(lines[i]) for i in inside) > sum(
        len(lines[i]) for i in outside
    )
    if is_mostly_wrapped and all(zones[i] == UNMARKED for i in outside):
        return zones
    return [FURNITURE if i in inside else zone for i, zone in enumerate(zones)]


def _classify_zone(tag: str, attributes: str, parent_zone: int) -> int:
    """Return the zone of an element opened inside ``parent_zone``."""
    if tag == "main" or _MAIN_ROLE.search(attributes):
        return MAIN if parent_zone in (FURNITURE, UNMARKED, WRAPPER) else parent_zone
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    # Ignore the id of an article heading, which is a slug of its text (e.g. "related-work").
    attribute_names = (
        ("class", "role")
        if tag in _HEADING_TAGS and parent_zone != UNMARKED
        else ("class", "id", "role", "itemprop")
    )
    words = (
        _extract_attribute_words(attributes, attribute_names) if attributes else set()
    )
    if "hidden" in words:
        return FURNITURE
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return _classify_boilerplate_zone(tag, words, parent_zone)
    if parent_zone == HEADING_GROUP:
        return PROSE if tag in _HEADING_TAGS else parent_zone
    if tag == "article":
        return ARTICLE
    return PROSE if parent_zone == ARTICLE and tag in _TEXT_BLOCK_TAGS else parent_zone


def _classify_boilerplate_zone(tag: str, words: set[str], parent_zone: int) -> int:
    """Return the zone of an element whose tag or attribute words indicate boilerplate."""
    markers = ({tag} & _BOILERPLATE_TAGS) | (words & _BOILERPLATE_WORDS)
    is_outside_content = parent_zone in (UNMARKED, WRAPPER)
    if markers == {"header"} and (not is_outside_content or words & _ARTICLE_WORDS):
        return HEADING_GROUP
    maybe_wrapper = (tag == "form" or tag not in _BOILERPLATE_TAGS) and markers - {
        "form"
    } <= _LAYOUT_WORDS
    return WRAPPER if maybe_wrapper and is_outside_content else FURNITURE


def _extract_attribute_words(
    attributes: str, attribute_names: tuple[str, ...]
) -> set[str]:
    """Return the words in the values of ``attribute_names``, plus ``hidden`` if the element is not displayed."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            words.add("hidden")
        elif name in attribute_names:
            for token in value.split():
                if _MODIFIER_WORDS.isdisjoint(
                    parts := set(map(str.lower, _NAME_PART.findall(token)))
                ):
                    words |= parts if len(parts) == 1 else parts - {"hidden"}
    return words
