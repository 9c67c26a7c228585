"""Toxicity of long documents."""

import pandas as pd

from clickshield.llm import toxicity


def test_length_alone_makes_no_document_toxic():
    # Made up for the test: "zorgle" stands for an insult, "garden" for a word that toxic documents hold a little more often.
    rows = [(1, [[0]])] * 20 + [(1, [[0], [1]])] * 10 + [(0, [[1]])] * 40 + [(0, [])] * 130
    sentences = pd.DataFrame(rows, columns=["toxic", "found"])
    model = toxicity.fit(sentences, ["<zorgle>", "<garden>"])
    clean = "The garden is green. A bird sings. We walk home. "
    assert model.score(clean * 5000, {})[0] < 0.5
    score, offending = model.score(clean * 5000 + "You zorgle.", {})
    assert score >= 0.5 and offending == ["You zorgle."]
