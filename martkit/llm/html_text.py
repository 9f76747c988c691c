"""Extract the main text of web pages with two passes of block rules.

A page is cut into blocks of text at its block-level tags. Mark-up only rules out what it names as
something else than the article: menus, forms, adverts, comments and the like, and where a page marks its
article, what stands outside. A form, or an element named like boilerplate, that encloses most of the
page's content is part of the layout and rules out nothing.

The first pass judges each remaining block on its own by link density, length and the density of stop
words; short ones stay undecided. Stop words don't count where the page's language has none here. The
second pass gives undecided blocks the label of their nearest decided neighbours. Mark-up is read in one
pass forward, so broken pages take no longer than others.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.files import read_table

#: Common function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Danish, Norwegian, Swedish,
#: Polish, Czech, Romanian, Hungarian, Finnish, Turkish, Indonesian, Russian, Ukrainian and Greek.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it its not of on or our she
    so that the their they this to was we were what which who will with you your
    aber als am auch auf aus bei das dem den der des die du ein eine einem einen einer er es für hat
    ich im ist mit nach nicht oder sich sie sind über um und von vor war wie wir zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou où
    par pas plus pour qui que sa se ses son sont sur un une vous
    al como con del el ella en entre era es esta este fue la las lo los más mi muy no o para pero por
    que se sin sobre son su sus también un una y ya
    ai alla anche che chi ci con da dal dalla dei del della delle di e gli ha hanno ho il in io lo ma nel nella non per
    più questo questa si sono tra una uno
    ao aos as com da das do dos ela ele em essa esse foi isso já mais mas na nas no nos não os ou pela pelo por são
    seu sua também um uma
    aan bij dat de die deze dit door een en er geen haar heb heeft het hij ik is maar met naar niet nog ook op te tot
    uit van voor was wat we werd wij ze zich zijn
    af att av de den der det ett för fra från har hun han ikke inte jag jeg kan med men og och om på sig som til till
    var vi ved är
    ale być była było był co czy dla do gdy i ich jak jako jest już ma na nie o od po pod przez przy się są tak tego
    ten to tym w we z za ze że
    aby ale byl byla bylo je jeho jsem jsme jsou k která které který na nebo o pro při s se si tak v ve z že
    al ale au ca care ce cu de din este fi fost în la mai nu o pe pentru prin sau se sunt și un unei unui
    a az azt csak de egy ez ezt hogy is már még meg mint nem s van volt és
    ei että hän ja joka jos kuin kun mutta myös niin oli olivat on ovat se sen tai
    ama bir bu çok da daha de en gibi için ile kadar ne o olan olarak sonra ve
    adalah akan dan dari dengan di dia ini itu juga ke oleh pada tidak untuk yang
    а без был была были было в во все для до его ее если же за и из или их к как когда мы на не но о он она они от по
    при с со так также то у что чтобы это я
    але був була було в він вона вони від для до з за зі й і його та також у це що як
    από για δεν είναι η θα και κατά με να ο οι που σε στη στην στο στον τα την της τη το του τους των τον ως
    """.split()
)
#: Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript textarea iframe svg object".split())
#: Elements that hold no part of an article. Forms are judged by what they enclose.
ASIDE = frozenset("nav footer aside button select dialog menu label fieldset".split())
#: Elements that do not end the block they stand in.
INLINE = frozenset(
    """
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr
    """.split()
)
#: Elements that never close, or whose closing tag pages may leave out; they hold no further blocks.
LEAVES = frozenset("br hr p li dt dd tr td th option input meta link base col area source track embed".split())
#: Words of a class, id or role that mark boilerplate.
ASIDE_HINTS = re.compile(
    r"(?i)(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|respond|share|sharing|sidebar"
    r"|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])"
)
#: Boilerplate that can well be longer than the article.
COMMENT_HINTS = re.compile(r"(?i)(?:^|[\s_-])(?:comments?|disqus|related|respond)(?=$|[\s_-])")
MARKUP = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
#: What ends a tag, or starts a quoted value in which ">" does not end it.
TAG_STOP = re.compile(r">|=\s*([\"'])")
NAMES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
WORD = re.compile(r"\w+")
#: Letters of scripts beyond Latin, Greek and Cyrillic, whose languages have no stop words here.
FAR_LETTERS = re.compile(r"[^\W\d_\u0000-\u052f\u1e00-\u1fff]")

SHORT_CHARS = 70
MAX_LINK_DENSITY = 0.3
#: The same within a marked article, where paragraphs can be full of references.
MAX_ARTICLE_LINK_DENSITY = 0.6
MIN_STOP_DENSITY = 0.2
#: An element with more than this share of the page's content encloses it.
ENCLOSING_SHARE = 0.7


class Block(NamedTuple):
    """A piece of running text; ``place`` is "article", "aside" or "" where the mark-up doesn't tell."""

    text: str
    link_chars: int
    place: str
    heading: bool


class Element(NamedTuple):
    """An element that holds blocks; ``around`` is the index of the one it stands in.

    ``aside`` says how sure it is that the element is boilerplate: "always", "comments" or "maybe" (a form
    or a name), or "" where nothing says so.
    """

    name: str
    around: int
    aside: str


def aside_by_name(attributes: str) -> str:
    """What the class, id and role of an element say, as in ``Element.aside``."""
    names = ["".join(m) for m in NAMES.findall(attributes)] if attributes else []
    if not any(ASIDE_HINTS.search(name) for name in names):
        return ""
    return "comments" if any(COMMENT_HINTS.search(name) for name in names) else "maybe"


def element_places(elements: list[Element], chars: list[int]) -> list[str]:
    """The ``Block.place`` of text in each element; ``chars`` counts the text that stands directly in it."""
    inside, marked = chars.copy(), [0] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        name, around, aside = elements[i]
        if name in ("article", "main"):
            marked[i] = inside[i]
        if aside not in ("always", "comments"):
            inside[around] += inside[i]
            marked[around] += marked[i]
    # Where the page marks its article, an element has to enclose that, not just much text.
    content = marked if marked[0] else inside
    places = [""]
    for i, (name, around, aside) in enumerate(elements[1:], 1):
        place = places[around]
        encloses = aside == "maybe" and content[i] > ENCLOSING_SHARE * content[0]
        if place == "aside" or aside and not encloses or name == "header" and place != "article":
            places.append("aside")
        else:
            places.append("article" if name in ("article", "main") else place)
    return places


def settled_places(elements: list[Element], chars: list[int]) -> list[str]:
    """``element_places``, without trust in names and forms that would leave no text of the page."""
    places = element_places(elements, chars)
    for doubtful in ("maybe", "comments"):
        if any(count and place != "aside" for count, place in zip(chars, places)):
            break
        elements = [element._replace(aside="") if element.aside == doubtful else element for element in elements]
        places = element_places(elements, chars)
    return places


def tag_end(html: str, position: int) -> int:
    """Where the ">" of a tag is whose name ends at ``position``; the end of the page if the tag is cut off.

    A quote that nothing closes is taken as part of the tag, not as the start of a value. Only the last
    quote of a page can be like that, so all tags together are read once.
    """
    while stop := TAG_STOP.search(html, position):
        if not stop[1]:
            return stop.start()
        closing = html.find(stop[1], stop.end())
        position = stop.end() if closing < 0 else closing + 1
    return len(html)


def page_blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in their order."""
    elements = [Element("", 0, "")]
    chars = [0]
    open_elements = [0]  # indexes of the elements around the current text
    open_names = Counter()
    found: list[tuple[Block, int]] = []
    pieces: list[str] = []
    link_chars, in_link, leaf_aside, heading = 0, False, False, False
    position = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((Block(text, link_chars, "aside" if leaf_aside else "", heading), open_elements[-1]))
            chars[open_elements[-1]] += 0 if leaf_aside else max(0, len(text) - link_chars)

    while True:
        tag = MARKUP.search(html, position)
        run = html[position : tag.start() if tag else len(html)]
        pieces.append(run)
        link_chars += len(run) if in_link else 0
        if not tag:
            break
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            end = html.find("-->" if tag[0] == "<!--" else ">", tag.end())
            position = len(html) if end < 0 else end + (3 if tag[0] == "<!--" else 1)
            continue
        end = tag_end(html, tag.end())
        attributes, position = html[tag.end() : end], end + 1
        if name in SILENT and not closing:
            if not attributes.endswith("/"):
                last = re.compile(rf"(?i)</{re.escape(name)}(?=[\s/>])").search(html, position)
                position = tag_end(html, last.end()) + 1 if last else len(html)
            continue
        if name == "a":
            in_link = not closing
        if name in INLINE:
            continue
        end_block()
        pieces, link_chars = [], 0
        # The names of the whole page tell how it is laid out.
        aside = "" if name in ("html", "body") else aside_by_name(attributes)
        if name in LEAVES:
            leaf_aside, heading = bool(aside) and not closing, False
            continue
        leaf_aside, heading = False, re.fullmatch("h[1-6]", name) is not None and not closing
        if closing:
            # Stray closing tags are ignored; a closing tag also ends what was left open inside.
            while open_names[name]:
                last_name = elements[open_elements.pop()].name
                open_names[last_name] -= 1
                if last_name == name:
                    break
            continue
        if name in ASIDE:
            aside = "always"
        elif name == "form":
            aside = aside or "maybe"
        elements.append(Element(name, open_elements[-1], aside))
        chars.append(0)
        open_elements.append(len(elements) - 1)
        open_names[name] += 1
    end_block()
    places = settled_places(elements, chars)
    blocks = [block if block.place else block._replace(place=places[i]) for block, i in found]
    if has_article(blocks):
        blocks = [block if block.place else block._replace(place="aside") for block in blocks]
    return blocks


def has_article(blocks: list[Block]) -> bool:
    return any(block.place == "article" for block in blocks)


def first_labels(blocks: list[Block]) -> list[bool | None]:
    """Whether each block is content, judged on its own; None where that can't be told.

    Within a marked article, short links and long blocks with few stop words (tables, code, names) are
    left to their neighbours.
    """
    marked = has_article(blocks)
    max_links = MAX_ARTICLE_LINK_DENSITY if marked else MAX_LINK_DENSITY
    labels: list[bool | None] = []
    sparse = []  # long blocks with few stop words
    for i, block in enumerate(blocks):
        short = len(block.text) < SHORT_CHARS or block.heading
        if block.place == "aside" or block.link_chars > max_links * len(block.text) and not (marked and short):
            labels.append(False)
        elif short:
            labels.append(None)
        else:
            words = WORD.findall(block.text.lower())
            labels.append(sum(word in STOP_WORDS for word in words) >= MIN_STOP_DENSITY * max(1, len(words)))
            if not labels[-1]:
                sparse.append(i)
    # A page with more text without stop words than with them is in a language that has none here; the rest can be a
    # notice in another language.
    known = sum(len(block.text) for block, label in zip(blocks, labels) if label) >= sum(len(blocks[i].text) for i in sparse)
    for i in sparse:
        text = blocks[i].text
        labels[i] = not known or 2 * len(FAR_LETTERS.findall(text)) > len(text) or (None if marked else False)
    return labels


def settled_labels(labels: list[bool | None], blocks: list[Block]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided neighbour, the earlier one if both are as near.

    A heading belongs to what follows it. Blocks that the mark-up sets aside say nothing about their
    neighbours. Where nothing is decided, or nothing of a marked article is found to be content,
    everything undecided is content.
    """
    decided = [i for i, block in enumerate(blocks) if labels[i] is not None and block.place != "aside"]
    if has_article(blocks) and True not in labels:
        decided = []
    settled, passed = [], 0
    for i, label in enumerate(labels):
        while passed < len(decided) and decided[passed] < i:
            passed += 1
        before, after = decided[passed - 1 : passed] if passed else [], decided[passed : passed + 1]
        if label is not None:
            settled.append(label)
        elif after and (not before or blocks[i].heading or after[0] - i < i - before[0]):
            settled.append(bool(labels[after[0]]))
        else:
            settled.append(bool(labels[before[0]]) if before else True)
    return settled


def main_text(html: str | None) -> str:
    """The content blocks of a page joined by spaces; empty for NULL, empty and text-free pages."""
    blocks = page_blocks(html or "")
    kept = settled_labels(first_labels(blocks), blocks)
    return " ".join(block.text for block, content in zip(blocks, kept) if content)


def extract_text(html: Column) -> Column:
    """``main_text`` of each page; rows are independent, so any partitioning works."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))
