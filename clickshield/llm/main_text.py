"""The main text of web pages, by a tree-structured model over the page's blocks.

Block elements form a tree.  Each has a hidden state: it is a frame around the main
text, belongs to that text, or to something else, and may be the outermost such
block.  The state depends on the parent's; the block's tag, the words of its class, id and role, its text length and its share of link
text depend on the state.  Sum-product messages, first from the leaves up and
then from the root down, give each block's probability of being content with all
other blocks' evidence.

The model is counted from labelled pages.  ``sample_pages`` makes some: common
page layouts whose blocks are marked as content or not.

Null and empty pages, and pages without content, have an empty text.  Unclosed
and misplaced tags are read as browsers do in the common cases.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import mul, truediv

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br link meta base source track area col embed param "
             "math mi mo mn ms mtext mrow mfrac msup msub msubsup msqrt mroot mstyle mover munder munderover mtable mtr mtd mspace "
             "mpadded mphantom semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style template noscript svg iframe object select textarea title annotation".split())
#: Blocks that can't be inside a drawing or a list of choices, so one of these has been left open.
OUTSIDE = set("article aside blockquote dl footer h1 h2 h3 h4 h5 h6 header li main nav ol p pre section table ul".split())
#: Silent elements that may hold any block, also within a drawing.
HOLDERS = set("foreignobject template noscript object".split())
#: Elements that end an open element of the same group when they begin.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}


class BlockTree(HTMLParser):
    """The blocks of a page: parents come before their children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.marks = [-1], ["page"], [[]]
        self.labels: list[str | None] = [None]
        self.letters, self.linked = [0], [0]
        self.runs: list[tuple[int, str]] = []
        self.open, self.held, self.silent, self.links = [0], [], [], 0
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        if text := " ".join("".join(self.held).split()):
            self.runs.append((self.open[-1], text))
        self.held = []

    def handle_starttag(self, tag, attrs):
        if tag in OUTSIDE:
            for depth in range(len(self.silent) - 1, -1, -1):
                if self.silent[depth] in HOLDERS:
                    break
                if self.silent[depth] in ("svg", "select"):
                    del self.silent[depth:]
                    break
        if self.silent or tag in SILENT:
            if tag not in VOID:
                self.silent.append(tag)
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.held.append(" ")
            return
        self._end_run()
        ends = ENDS.get(tag, set())
        while len(self.open) > 1 and self.names[self.open[-1]] in ends | {"p"}:
            self.open.pop()
        if tag in VOID:
            return
        values = {name: value or "" for name, value in attrs}
        self.parents.append(self.open[-1])
        self.names.append(tag)
        self.marks.append(sorted(set(re.findall(r"[a-z]+", " ".join(values.get(k, "") for k in ("class", "id", "role")).lower()))))
        self.labels.append(values.get("data-label"))
        self.letters.append(0)
        self.linked.append(0)
        self.open.append(len(self.names) - 1)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif tag not in SILENT:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.silent:
            if tag in self.silent:
                del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag):]
                return
            if tag in INLINE or tag not in [self.names[block] for block in self.open]:
                return
            self.silent = []  # left open within an element that ends here
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.names[self.open[depth]] == tag:
                self._end_run()
                del self.open[depth:]
                self.links = 0
                break

    def handle_data(self, data):
        if not self.silent:
            self.held.append(data)
            size = len(data.strip())
            self.letters[self.open[-1]] += size
            self.linked[self.open[-1]] += size if self.links else 0

    def evidence(self) -> list[list[str]]:
        """What the model sees of each block; one that looks like the block before it in the same parent adds nothing."""
        seen, last = [], {}
        for block, tag in enumerate(self.names):
            letters, linked = self.letters[block], self.linked[block]
            size = "none" if not letters else "short" if letters < 30 else "long"
            links = "links" if linked > letters / 2 else "text"
            if tag in ("div", "section") and not self.marks[block]:
                tag = "plain " + tag  # says less than one with a class
            own = [f"tag {tag}", f"{size} {links}", *(f"mark {word}" for word in self.marks[block])]
            parent = self.parents[block]
            seen.append([] if last.get(parent) == own else own)
            last[parent] = own
        return seen


#: Around the main text; its outermost block; within it; the outermost block of something else; within that.
FRAME, STORY, PART, EXTRA, INNER = STATES = range(5)


@dataclass
class BlockModel:
    """``follows[parent][state]``, and the log chance of each piece of evidence in each state."""

    follows: list[list[float]]
    chances: dict[str, list[float]]

    def marginals(self, tree: BlockTree) -> list[float]:
        """Each block's probability of being content."""
        follows, count, evidence = self.follows, len(tree.parents), tree.evidence()
        below = [[1.0, 0.0, 0.0, 0.0, 0.0]]  # evidence of the block and all under it; the page itself is a frame
        for block in range(1, count):
            seen = [self.chances[name] for name in evidence[block] if name in self.chances]
            logs = [sum(chance[state] for chance in seen) for state in STATES]
            top = max(logs)
            below.append([math.exp(max(log - top, -30.0)) for log in logs])
        sent = [[1.0] * 5] * count
        for block in range(count - 1, 0, -1):
            own = below[block]
            sent[block] = message = [sum(map(mul, row, own)) for row in follows]
            top = max(message)
            parent = below[tree.parents[block]]
            for state in STATES:
                # The floor keeps pages with very many blocks from running out of numbers.
                parent[state] = parent[state] * message[state] / top + 1e-200 * (tree.parents[block] > 0)
            size = max(parent)
            parent[:] = [value / size for value in parent]
        states = [[1.0, 0.0, 0.0, 0.0, 0.0]] * count
        for block in range(1, count):
            # The parent's belief without what this block told it.
            rest = list(map(truediv, states[tree.parents[block]], sent[block]))
            belief = [sum(rest[parent] * follows[parent][state] for parent in STATES) * below[block][state] for state in STATES]
            total = sum(belief)
            states[block] = [value / total for value in belief]
        return [state[STORY] + state[PART] for state in states]

    def text(self, html: str | None) -> str:
        """The page's content blocks in order, one on each line."""
        tree = BlockTree(html or "")
        content = self.marginals(tree)
        return "\n".join(text for block, text in tree.runs if content[block] >= 0.5)


def learn_blocks(pages: list[str]) -> BlockModel:
    """Count the model from pages whose elements say ``data-label="content"`` or ``"other"``; others follow their parent."""
    follows = [[0.01] * 5 for _ in STATES]
    seen = [Counter() for _ in STATES]
    for page in pages:
        tree = BlockTree(page)
        frames = {0}
        for block, label in enumerate(tree.labels):
            while label == "content" and block:
                block = tree.parents[block]
                frames.add(block)
        states = [FRAME]
        for block in range(1, len(tree.parents)):
            label, parent = tree.labels[block], states[tree.parents[block]]
            if label == "content":
                states.append(STORY)
            elif parent in (STORY, PART):
                states.append(EXTRA if label == "other" else PART)
            else:
                states.append(FRAME if block in frames else EXTRA if parent == FRAME else INNER)
        for parent, state, own in list(zip(tree.parents, states, tree.evidence()))[1:]:
            follows[states[parent]][state] += 1
            seen[state].update(own)
    totals = [sum(counts.values()) + 1 for counts in seen]
    names = sorted(set().union(*seen))
    chances = {name: [math.log((counts[name] + 0.5) / total) for counts, total in zip(seen, totals)] for name in names}
    return BlockModel([[value / sum(row) for value in row] for row in follows], chances)


def sample_pages() -> list[str]:
    """Labelled pages in common layouts; their texts are made up."""
    line = "Some words that stand for a sentence of the story, as long as most of them are."
    link, long_link = '<a href="/">Some page</a>', f'<a href="/">{line}</a>'
    whole = (f"<h1>A title</h1><p>{line}</p><h2>More</h2><p>{line} {line}</p><p>Yes.</p><p>Short one.</p><ul><li>{line}</li><li>One</li></ul>"
             f"<blockquote><p>{line}</p></blockquote><figure><figcaption>A view</figcaption></figure><pre>x = 1</pre>"
             f"<table><tr><th>Year</th><td>12</td></tr></table><p>{line}</p><h3>Last</h3><p>The end.</p><div><p>{line}</p></div>")
    linked = (f"<h1>A title</h1><p>{line} {link}</p><p>{link}</p><ul><li>{link}</li><li>{line} {link}</li><li>{long_link}</li></ul>"
              f"<h2>{link}</h2><ol><li>{link}</li><li>{link}</li></ol><p>{long_link}</p><table><tr><td>{link}</td></tr></table>")
    stories = [whole, linked, f"<h1>A title</h1><p>{line}</p>", f"<h2>A title</h2><p>{line}</p><p>{line}</p><ul><li>{link}</li></ul>",
               f"<p>{line}</p><p>{link}</p>", whole + linked, f"<h1>A title</h1>{line}<p>Short one.</p>"]
    wrappers = ["<article {}>", "<main {}>", '<div class="content" {}>', '<div class="post entry" {}>', '<div id="article-body" {}>',
                '<section class="story text" {}>', '<div role="main" {}>', "<div {}>", '<article class="post content" {}>', "<div {}>", "<section {}>"]
    inside = [f'<div class="ad">{line}</div>', f'<div class="share social"><ul><li>{link}</li><li>{link}</li></ul></div>',
              f'<div class="comments"><h3>Comments</h3><div class="comment"><p>{line}</p></div><div class="comment"><p>No.</p></div></div>',
              f'<section id="comments"><ol><li class="comment reply"><p>{line}</p></li></ol></section>',
              f'<form class="newsletter subscribe"><p>{line}</p><button>Send</button></form>',
              f'<aside class="related"><h3>See also</h3><ul><li>{link}</li></ul></aside>',
              f'<div class="advert sponsored promo banner"><p>{line}</p></div>']
    around = [f"<nav><ul><li>{link}</li><li>{link}</li><li>{link}</li></ul></nav>",
              f'<header class="header top"><h1>A site</h1><p>{line}</p></header>',
              f'<div class="menu navigation breadcrumb"><ul><li>{link}</li><li>{link}</li></ul></div>',
              f'<aside class="sidebar widget"><h2>Popular</h2><p>{line}</p><ul><li>{link}</li></ul></aside>',
              f'<div class="cookie notice consent popup"><p>{line}</p><button>Fine</button></div>',
              f'<div class="ad">{line}</div>', f'<div id="sidebar"><div><p>{line}</p></div></div>', *inside]
    ends = [f"<footer>{line}</footer>", f'<footer class="footer"><p>{line}</p><ul><li>{link}</li></ul></footer>',
            f'<div id="footer" class="copyright legal"><p>{line}</p></div>']
    pages = []
    for at in range(len(wrappers) * len(stories)):
        wrapper, story = wrappers[at % len(wrappers)], stories[at % len(stories)]
        extra = "".join(part.replace(">", ' data-label="other">', 1) for part in inside[at % 2::2]) if at % 3 == 0 else ""
        others = "".join(around[(at + step) % len(around)] for step in range(0, len(around), 2))
        start, end = wrapper.format('data-label="content"'), f"</{re.findall('[a-z]+', wrapper)[0]}>"
        page = f"{around[at % 3]}{others}{start}{story}{extra}{end}{ends[at % 3]}"
        pages.append(f"<html><body>{f'<div class="page wrapper">{page}</div>' if at % 2 else page}</body></html>")
    return pages


def extract_text(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """The pages with ``text`` added; ``model`` is learned from ``sample_pages`` by default."""
    learned = model or learn_blocks(sample_pages())

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([learned.text(page) for page in html], dtype=object)

    return pages.withColumn("text", text("html"))
