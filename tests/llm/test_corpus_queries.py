"""Each corpus query against a plain single-machine version, over a whole small table folder."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from clickshield.llm import queries


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def documents(folder):
    return pq.read_table(os.path.join(folder, "documents.parquet")).to_pylist()


def test_curve_shards_hold_every_row_once_with_counts_one_apart(spark, folder, documents):
    rows = queries.curve_shards(spark, folder).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (d["doc_id"], len(d["text"].encode()) + 1, zlib.crc32(d["text"].encode())) for d in documents)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark, folder, documents):
    prints = {d["doc_id"]: plain_fingerprint(d["text"]) for d in documents}
    root = {doc: doc for doc in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert got == {doc: (f"{value:016x}", find(doc)) for doc, value in prints.items()}


def test_benchmark_hits_match_a_search_for_each_window(spark, folder, documents):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    windows = defaultdict(set)
    for item in pq.read_table(os.path.join(folder, "benchmark.parquet")).to_pylist():
        own = words(item["text"])
        for at in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[at:at + 10])].add(str(item["item_id"]))
    lengths = {len(w) for w in windows}
    expected = {}
    for d in documents:
        own, hit, items = words(d["text"]), set(), set()
        for at in range(len(own)):
            for n in lengths:
                if found := windows.get(tuple(own[at:at + n])):
                    hit.update(range(at, at + n))
                    items |= found
        expected[d["doc_id"]] = (len(own), len(hit), len(items),
                                 hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert any(row[4] for row in expected.values())
    assert {r[0]: tuple(r[1:6]) for r in queries.benchmark_hits(spark, folder).collect()} == expected


def test_nearest_vectors_match_sorting_all_scores(spark, folder):
    rows = pq.read_table(os.path.join(folder, "embeddings.parquet")).to_pylist()
    matrix = np.floor(np.array([r["embedding"] for r in rows], np.float64) * 1024).astype(np.int64)
    ids = [r["vec_id"] for r in rows]
    expected = set()
    for at, query in enumerate(ids):
        if query % 100 == 0:
            scores = (matrix @ matrix[at]).tolist()
            best = sorted((-s, i) for s, i in zip(scores, ids) if i != query)[:10]
            expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == expected


def test_token_sequences_are_the_tokenizers_own_ids(spark, folder, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = {}, 0
    for d in sorted(documents, key=lambda d: d["doc_id"]):
        ids = [*tokenizer.encode(d["text"], add_special_tokens=False).ids, 0]
        expected[d["doc_id"]] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in queries.token_sequences(spark, folder).collect()} == expected


def test_source_mix_is_near_its_targets(spark, folder, documents):
    sizes, sources = {}, Counter()
    for d in documents:
        sizes[d["doc_id"]] = len(re.findall(r"[^\x20\x09-\x0D]+", d["text"]))
        sources[d["source"]] += sizes[d["doc_id"]]
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sources))}
    targets, total = {}, sum(sources.values())
    free, left = set(sources), total
    while True:  # share, cap, share the excess again
        level = left / sum(weights[s] for s in free)
        capped = {s for s in free if level * weights[s] > 3 * sources[s]}
        if not capped:
            break
        targets |= {s: 3.0 * sources[s] for s in capped}
        left -= sum(3 * sources[s] for s in capped)
        free -= capped
    targets |= {s: level * weights[s] for s in free}
    rows = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r.size for r in rows} == sizes
    taken = Counter()
    for r in rows:
        assert r.source_size == sources[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken in {r.size * n for n in range(4)}
        taken[r.source] += r.taken
    largest = max(sizes.values())
    assert all(abs(taken[s] - targets[s]) <= largest for s in sources)
    again = queries.source_mix(spark, folder).repartition(3).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}


def test_repeated_passages_match_a_table_of_all_windows(spark, folder, documents):
    words = {d["doc_id"]: re.findall(r"[^\x20\x09-\x0D]+", d["text"]) for d in documents}
    windows = Counter(tuple(own[at:at + 35]) for own in words.values() for at in range(len(own) - 34))
    expected = {}
    for doc, own in words.items():
        gone = {i for at in range(len(own) - 34) if windows[tuple(own[at:at + 35])] > 1 for i in range(at, at + 35)}
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        expected[doc] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert any(0 < row[1] < row[0] for row in expected.values())
    assert {r[0]: tuple(r[1:]) for r in queries.repeated_passages(spark, folder).collect()} == expected


def test_page_texts_are_the_articles(spark, folder):
    import html

    pages = {p["page_id"]: p["html"] for p in pq.read_table(os.path.join(folder, "pages.parquet")).to_pylist()}
    for row in queries.page_texts(spark, folder).collect():
        article = re.search("<article>(.*?)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split()) for part in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(row.text)


def test_document_languages_on_held_out_documents(spark, folder, documents):
    langs = {d["doc_id"]: d["lang"] for d in documents}
    rows = queries.document_languages(spark, folder).collect()
    assert len(rows) == len(documents)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.9 * len(held)


def test_document_toxicity_on_held_out_labels(spark, medium):
    labels = {r["doc_id"]: r["toxic"] for r in pq.read_table(os.path.join(medium, "labels.parquet")).to_pylist()}
    rows = queries.document_toxicity(spark, medium).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    toxic, clean = [s for s, y in held if y], [s for s, y in held if not y]
    better = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert better >= 0.85 * len(toxic) * len(clean)
