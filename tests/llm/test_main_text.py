"""Main text of pages in layouts that the model wasn't learned from; all texts are made up for the test."""

import itertools
import math

import pytest

from clickshield.llm import main_text

LINE = "Rain fell on the old town all night, and the river rose by a metre before dawn."
LINK = '<li><a href="/r">Read the report</a></li>'
NAV = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
SIDE = '<aside class="sidebar"><p>Popular stories of this week that many people read.</p></aside>'
FOOT = "<footer><p>All rights reserved by the people who made this site.</p></footer>"


@pytest.fixture(scope="module")
def model():
    return main_text.learn_blocks(main_text.sample_pages())


@pytest.mark.parametrize("start", ["<div>", '<div class="content">', "<article>", "<main>", '<div id="story">', "<section>"])
def test_short_and_linked_articles_are_whole(model, start):
    end = f"</{start[1:-1].split()[0]}>"
    for paragraphs, links, title, around in itertools.product((1, 2, 3, 10), (0, 1, 5), (0, 1), ("{}", "<div>{}</div>")):
        story = "<h1>Flood</h1>" * title + f"<p>{LINE}</p>" * paragraphs + (f"<ul>{LINK * links}</ul>" if links else "")
        page = f"<html><body>{around.format(NAV + start + story + end + SIDE + FOOT)}</body></html>"
        assert model.text(page).split("\n") == ["Flood"] * title + [LINE] * paragraphs + ["Read the report"] * links


@pytest.mark.parametrize("story,lines", [
    (f"<p>{LINE}</p><svg><g><path d='x'/><text>no</text><p>{LINE}</p><p>Yes.</p>", [LINE, LINE, "Yes."]),
    (f"<p>{LINE}</p><div><object><param name=a>no</div><p>{LINE}</p>", [LINE, LINE]),
    (f"<p>{LINE}</p><select><option>no<option>no<p>{LINE}</p>", [LINE, LINE]),
    (f"<p>{LINE} <math><mi>x</mi><mo>=</mo><mn>1</mn></math> so.</p>", [f"{LINE} x=1 so."]),
    (f"<noscript><div><p>no</p></div></noscript><svg><title>no</title><foreignObject><p>no</p></foreignObject></svg><p>{LINE}</p>", [LINE]),
])
def test_silent_elements_end_with_their_parent(model, story, lines):
    assert model.text(f"<html><body>{NAV}<article>{story}</article>{FOOT}</body></html>").split("\n") == lines


def test_probabilities_equal_the_sum_over_all_states(model):
    tree = main_text.BlockTree(f"<div>{NAV[:50]}</ul></nav><div><p>{LINE}</p></div></div>")
    seen, count = tree.evidence(), len(tree.parents)
    total, content = 0.0, [0.0] * count
    for states in itertools.product(main_text.STATES, repeat=count - 1):
        states = (main_text.FRAME, *states)
        weight = math.prod(model.follows[states[tree.parents[b]]][states[b]] for b in range(1, count)) * math.exp(sum(
            model.chances[name][states[b]] for b in range(1, count) for name in seen[b] if name in model.chances))
        total += weight
        for block, state in enumerate(states):
            content[block] += weight * (state in (main_text.STORY, main_text.PART))
    assert model.marginals(tree) == pytest.approx([value / total for value in content], abs=1e-9)


def test_pages_without_an_article_have_no_text(model):
    assert model.text(None) == model.text("") == model.text(f"<html><body>{NAV}{SIDE}{FOOT}</body></html>") == ""
    assert model.text("<div>" * 5000 + f"<p>{LINE}</p>" * 5000).count("\n") in (0, 4999)
