"""Main text of web pages by a maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score positive and tags negative,
each tag by how much more often it lies outside the article than inside on
labelled pages.  One linear scan finds the contiguous region with the highest
score; its text is the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 500

#: Elements whose content is no text of the page.
HIDDEN = "script style noscript template head iframe object svg select textarea button".split()
#: Elements around the article, and words in class, id or role that mark such parts, as forms do.
ASIDE = "nav footer aside menu dialog".split()
ASIDE_WORDS = (
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "disqus footer gdpr menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe widget"
).split()
#: Elements that start and end a block of text.
BLOCKS = (
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr li main menu nav ol p pre section summary table tr ul"
).split()
#: What a word counts for each mark around it when the part that holds the article is sought.
MARKED = 0.2
#: Elements that an opening tag ends where their own end tag is left out, and those that keep them open.
_ENDS = {
    **{name: ({"p"}, {"table", "td", "th", "button", "object"}) for name in BLOCKS if name not in ("body", "li", "dd", "dt", "summary", "tr")},
    "li": ({"li", "p"}, {"ul", "ol", "menu", "table", "td", "th"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt", "p"}, {"dl", "table", "td", "th"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table", "tr"})),
    **dict.fromkeys(("tr", "tbody", "tfoot"), ({"tr"}, {"table"})),
}
VOID = "area base br col embed hr img input link meta param source track wbr".split()

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def page_tokens(page: str) -> list[tuple[str | None, str, bool, bool]]:
    """``tag, text, aside, labelled``: a tag (``/p`` at its end) or else a stretch of text.

    ``aside`` marks what lies in hidden elements or in parts around an article, and
    ``labelled`` what lies in an ``article`` or ``main`` element.  Themes also put such
    marks on wrappers of the whole page, so those around the part with the most words
    do not count; each mark lowers what words weigh there, unless an article begins inside.
    """
    tokens, marks, weights = [], [()], [0.0]
    # Name, whether dropped, number of the marked part, whether labelled, whether labelled since the last mark.
    open_tags: list[tuple[str, bool, int, bool, bool]] = [("", False, 0, False, False)]

    def add_text(text: str) -> None:
        _, dropped, part, labelled, article = open_tags[-1]
        tokens.append((None, text, dropped, part, labelled))
        if not dropped:
            depth = len(marks[part])
            weights[part] += len(text.split()) * MARKED ** (min(depth, 1) - 1 if article else depth)

    at = 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            add_text(page[at : match.start()])
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if match["end"]:
            depth = next((k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k][0] == name), 0)
            tokens.append(("/" + name, "", *open_tags[depth or -1][1:4]))
            if depth and not (name not in BLOCKS and any(tag in BLOCKS for tag, *_ in open_tags[depth:])):
                del open_tags[depth:]
            continue
        _end_implied(open_tags, name)
        _, dropped, part, labelled, article = open_tags[-1]
        if name in ("article", "main"):
            article = article or not labelled
            labelled = True
        dropped = dropped or name in HIDDEN or name in ASIDE or name == "header" and not labelled
        if not dropped and name not in ("html", "body", "article", "main"):
            words = {w for m in _MARKS.finditer(match["rest"]) for w in re.split(r"[^a-z]+", "".join(filter(None, m.groups())).lower())}
            found = words.intersection(ASIDE_WORDS) | {name}.intersection(["form"])
            if found:
                marks.append((*marks[part], frozenset(found)))
                weights.append(0.0)
                part, article = len(marks) - 1, False
        tokens.append((name, "", dropped, part, labelled))
        if name not in VOID and not match["rest"].endswith("/"):
            open_tags.append((name, dropped, part, labelled, article))
    if at < len(page):
        add_text(page[at:])
    # Builders wrap each paragraph alike, so parts with the same marks stand or fall together.
    chosen = marks[weights.index(max(weights))]
    aside = [chosen[: len(m)] != m for m in marks]
    return [(tag, text, dropped or aside[part], labelled) for tag, text, dropped, part, labelled in tokens]


def _end_implied(open_tags: list[tuple], name: str) -> None:
    """Close the elements that end where ``name`` opens."""
    ended, keepers = _ENDS.get(name, ((), ()))
    for k in range(len(open_tags) - 1, 0, -1):
        if open_tags[k][0] in keepers:
            break
        if open_tags[k][0] in ended:
            del open_tags[k:]
            if name not in ("li", "dd", "dt"):
                break


def tag_weights(pages: list[str]) -> dict[str | None, float]:
    """Scores of tags (negative) and of a word (under None, positive) from labelled pages.

    Parts marked as lying around an article neither count here nor score later.
    A tag costs the logarithm of how much likelier it is outside the article; a word
    earns what balances the costliest tag over an article of usual length.
    """
    inside, outside, words = Counter(), Counter(), []
    for page in pages:
        count = 0
        for tag, text, aside, labelled in page_tokens(page):
            if aside:
                continue
            if tag is None:
                count += len(text.split()) if labelled else 0
            else:
                (inside if labelled and tag.strip("/") not in ("article", "main") else outside)[tag] += 1
        if count:
            words.append(count)
    weights: dict[str | None, float] = {tag: -max(0.01, math.log((outside[tag] + 1) / (inside[tag] + 1))) for tag in {*inside, *outside}}
    usual = sorted(words)[len(words) // 2] if words else 100
    weights[None] = max(0.05, -min(weights.values(), default=-1.0) / usual)
    return weights


def extract(page: str | None, weights: dict[str | None, float]) -> str:
    """The blocks of the best region, one per line."""
    tokens = page_tokens(page or "")
    best = score = 0.0
    start = first = last = 0
    for k, (tag, text, aside, _) in enumerate(tokens):
        if tag is None:
            score += 0 if aside else weights[None] * len(text.split())
        else:
            score += 0 if aside else weights.get(tag, -0.1)
        if score <= 0:
            score, start = 0.0, k + 1
        elif score > best:
            best, first, last = score, start, k + 1
    blocks, parts = [], []
    for tag, text, aside, _ in tokens[first:last]:
        if tag is None:
            if not aside:
                parts.append(html.unescape(text))
        elif tag.strip("/") in BLOCKS:
            blocks.append(parts)
            parts = []
        elif tag in ("br", "td", "th"):
            parts.append(" ")
    lines = (" ".join("".join(b).split()) for b in [*blocks, parts])
    return "\n".join(line for line in lines if line)


def main_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", url_col: str = "url", labelled_pages: int = LABELLED_PAGES) -> DataFrame:
    """``id, url, text`` for every page.

    The weights come from at most ``labelled_pages`` pages that mark their article
    with an ``article`` or ``main`` element.  Null and empty pages, and pages without
    words, give an empty text.  Repeated rows and null ids are kept as they are.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    marked = source.where(F.col("html").rlike("(?i)<(article|main)\\b")).select("html", F.xxhash64("html").alias("h"))
    weights = tag_weights([row["html"] for row in marked.orderBy("h").limit(labelled_pages).collect()])

    def texts(batches):
        for batch in batches:
            found = pa.array([extract(page, weights) for page in batch.column(2).to_pylist()], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), found], names=["id", "url", "text"])

    types = {f.name: f.dataType.simpleString() for f in source.schema}
    return source.mapInArrow(texts, f"id {types['id']}, url {types['url']}, text string")
