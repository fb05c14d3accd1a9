"""Corpus operators against brute force, exact round trips and separable labels, on small tables with odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from sonara.llm import ngram_join
from sonara.llm.decontamination import contained_items
from sonara.llm.disclosure import disclosing_spans, find_entities, hide_spans
from sonara.llm.html_text import page_text, render
from sonara.llm.line_spread import without_spread_lines
from sonara.llm.mixing import mix_sources, systematic_copies
from sonara.llm.neighbours import audited_recall, linked_vectors
from sonara.llm.ngram_join import similar_texts
from sonara.llm.quality import fit_grades, grade_documents
from sonara.llm.toxicity import fit_tagger, score_toxicity
from sonara.llm.warc import member, members_of, normalise_archives, page_records, read_archives, write_monolithic

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, words: int) -> str:
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(words))


def table(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(k, t, "en", sources[k % len(sources)], len(t or "")) for k, t in enumerate(texts)], DOCS)


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_similar_texts_equal_brute_force(spark):
    draw = random.Random(1)
    texts = [None, "", " \n", "one", "One", "one two"]
    for size in (4, 5, 7, 9, 12, 30, 80, 300):
        for _ in range(6):
            words = prose(draw, size).split()
            texts.append(" ".join(words))
            for changes in (0, 1, 1, 2, 5):
                copy = list(words)
                for _ in range(changes):
                    copy[draw.choice((0, -1, draw.randrange(size)))] = f"new{draw.randrange(999)}"
                texts.append(" ".join(copy) + draw.choice(("", " tail")))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(range(len(texts)), links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(table(spark, texts), words=3, percent=80).collect()}
    assert len(links) > 50
    assert got == {i: (len(sets[i]), want[i]) for i in want}


def test_similar_texts_are_found_across_the_branches_of_a_family(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BRANCH", 5)
    test_similar_texts_equal_brute_force(spark)


def test_a_large_group_of_similar_texts_gives_fewer_links_than_texts():
    common = np.arange(1000, dtype=np.uint64)
    sets = [np.append(common, np.uint64(5000 + i)) for i in range(200)]
    group = pd.DataFrame({"family": 0, "own": range(200), "open": True, "branch": 0, "grams": [s.tobytes() for s in sets]})
    links = ngram_join._within_branches(90)((0, 0, 0), group)
    assert len(links) == 199
    assert len(set(smallest_reachable(range(200), links.itertuples(index=False, name=None)).values())) == 1


def test_linked_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((60, 16))
    vectors = [c + draw.standard_normal(16) * 0.25 for c in centres for _ in range(5)]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(len(rows)), np.argwhere(near).tolist())
    table = spark.createDataFrame(rows + [(1000 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table).collect()}
    assert got == {i: (int(near[i].sum()), want[i], want[i] == i) for i in want} | {1000 + k: (0, 1000 + k, True) for k in range(5)}


def links_by_brute_force(vectors):
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(len(vectors)), np.argwhere(near).tolist())
    return {i: (int(near[i].sum()), want[i]) for i in want}


@pytest.mark.parametrize("noise", [0, 1e-3])
def test_sets_of_copies_larger_than_a_neighbour_list_are_linked(spark, noise):
    draw = np.random.default_rng(7)
    axes = np.eye(16)
    centres = [axes[0], 0.92 * axes[0] + (1 - 0.92**2) ** 0.5 * axes[1], axes[5]]
    vectors = [c + noise * draw.standard_normal(16) for c in centres for _ in range(40)] + list(draw.standard_normal((50, 16)))
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = links_by_brute_force(vectors)
    assert want[79] == (79, 0)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_audit_sees_missed_pairs_beside_a_large_group(spark):
    draw = np.random.default_rng(8)
    group = np.eye(64)[0] + 1e-3 * draw.standard_normal((300, 64))
    pairs = np.repeat(draw.standard_normal((40, 64)), 2, axis=0) + 1e-3 * draw.standard_normal((80, 64))
    units = np.concatenate([group, pairs])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = [(k, bytearray(u.tobytes()), 0 if k < 300 else k) for k, u in enumerate(units)]
    assert audited_recall(spark.createDataFrame(rows, "id long, unit binary, side long"), 0.9) == pytest.approx(300 / 380)


def test_benchmark_items_are_found_inside_long_documents(spark):
    draw = random.Random(3)
    items = [prose(draw, n) for n in (3, 8, 20, 60)] + [None, ""]
    long = prose(draw, 4000)
    docs = [None, "", long, f"{long} {items[2]} {long}", items[0], f"x {items[3].upper()}", " ".join(items[3].split()[:40])]
    listed = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(table(spark, docs), listed).collect()} == {(3, 2), (4, 0), (5, 3)}
    assert contained_items(table(spark, docs).limit(0), listed).count() == 0


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(4)
    texts = [None, ""] + [prose(draw, draw.randrange(1, 60)) for _ in range(3000)]
    docs = table(spark, texts, sources=("a", "a", "a", "b", None))
    rows = systematic_copies(docs).collect()
    total = sum(len((t or "").split()) for t in texts)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.03)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    assert max(r.copies for r in rows) <= 3
    assert mix_sources(docs).count() == sum(r.copies for r in rows)


def test_spread_lines_stay_once(spark):
    docs = [f"own {k}\nshared by all\n\nlast {k}" for k in range(8)] + [None, ""]
    rows = {r.doc_id: r for r in without_spread_lines(table(spark, docs, sources=tuple("abcdefgh"))).collect()}
    assert rows[0].text == docs[0]
    assert all(rows[k].text == f"own {k}\n\nlast {k}" and rows[k].n_removed == 1 for k in range(1, 8))
    assert (rows[8].text, rows[9].text) == (None, "")
    few = without_spread_lines(table(spark, docs, sources=tuple("abcd")))
    assert few.where("n_removed > 0").count() == 0


def test_long_lines_need_fewer_sites(spark):
    draw = random.Random(9)
    for words, needed in ((16, 5), (17, 4), (34, 3), (50, 3), (51, 2), (300, 2)):
        line = prose(draw, words)
        for sites in (needed - 1, needed):
            docs = table(spark, [f"own {k}\n{line}" for k in range(10)], sources=tuple("abcde"[:sites]))
            removed = without_spread_lines(docs).where("n_removed = 1").count()
            assert removed == (9 if sites == needed else 0), (words, sites)


def test_archives_round_trip(spark, tmp_path):
    pages = ["<p>é\r\n\x00</p>" * 40, "<p>é\r\n\x00</p>" * 40, None, "", "short", "short", "x" * 300_000]
    table = spark.createDataFrame([(k, f"http://a/{k}", p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    write_monolithic(page_records(table), f"{tmp_path}/whole")
    index = normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/members")
    entries = index.collect()
    assert len(entries) == len(pages)
    for entry in entries:
        (archive,) = (tmp_path / "members" / "archives" / f"archive={entry.archive}").glob("part-*")
        record = gzip.decompress(archive.read_bytes()[entry.offset : entry.offset + entry.length])
        assert f"WARC-Record-ID: {entry.record_id}\r\n".encode() in record
    got = {int(r.page): r for r in read_archives(spark, f"{tmp_path}/members").collect()}
    for k, page in enumerate(pages):
        data = (page or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {1: "0"}


def test_members_of_any_ending_are_found():
    """A member of 16 MB and more gets an empty member behind it, which belongs to the same record."""
    records = [b"a" * 70_000, b"b" * (1 << 24), b"c"]
    packed = [member(r) for r in records]
    found = list(members_of(b"".join(packed)))
    assert [data for *_, data in found] == records and [n for _, n, _ in found] == [len(p) for p in packed]
    assert all(p[-1] == 0 for p in packed)
    with pytest.raises(ValueError):
        list(members_of(packed[0][:-9]))


def test_entities_and_the_terms_that_reveal_them(spark):
    text = "mail a.b@c.example or +44 20 7946 0958, host 10.0.0.1 not 10.0.0.999, card 4111 1111 1111 1111"
    assert [text[a:b] for _, a, b in find_entities(text)] == ["a.b@c.example", "10.0.0.1", "4111 1111 1111 1111", "+44 20 7946 0958"]
    draw = random.Random(5)
    docs = [f"{prose(draw, 12)} zanzibar x@y.example {prose(draw, 12)}" for _ in range(6)] + [prose(draw, 30) for _ in range(60)] + [None, ""]
    rows = {r.doc_id: [s.asDict() for s in r.spans] for r in disclosing_spans(table(spark, docs)).collect()}
    assert [docs[0][s["start"] : s["end"]] for s in rows[0]] == ["x@y.example", "zanzibar"]
    assert re.search("zanzibar|@", hide_spans(docs[0], rows[0])) is None
    assert all(not rows[k] for k in range(6, len(docs)))


def test_terms_reveal_an_entity_seen_once_from_anywhere_in_its_text(spark):
    common = "the river runs past quiet stone houses and green fields "
    docs = [f"Zanzibar {common * 3} x@y.example {common * 3} zanzibar"] + [common * 2] * 60
    rows = {r.doc_id: [s.asDict() for s in r.spans] for r in disclosing_spans(table(spark, docs)).collect()}
    assert [docs[0][s["start"] : s["end"]] for s in rows[0]] == ["x@y.example", "Zanzibar", "zanzibar"]
    assert not any(rows[k] for k in range(1, 61))


def test_pages_render_visible_text(spark):
    page = "<head><title>t</title></head><p>One<p>Two<script>no</script><ul><li>a<li>b</ul><p style='display:none'>hidden</p>"
    text = render(page)
    assert text.split() == ["One", "Two", "-", "a", "-", "b"]
    assert "One\n\nTwo" in text
    pages = spark.createDataFrame([(1, "u", None), (2, "u", ""), (3, "u", "<b")], "page_id long, url string, html string")
    assert [r.text for r in page_text(pages).orderBy("page_id").collect()][:2] == ["", ""]


@pytest.mark.parametrize("page, text", [
    ("<head><title>T</title><h1>Hi</h1><p>text", "Hi\n\ntext"),
    ("<html><head>\n<meta charset=utf-8><style>p {}</style>\nplain <b>words</b>", "plain words"),
    ("<head><html><head><title>T</title><body>text", "text"),
])
def test_head_ends_without_its_end_tag(page, text):
    assert render(page) == text


@pytest.mark.parametrize("page, text", [
    ("<table><tr>Total:<td>5</td></tr></table>", "Total:\n\n5"),
    ("<p>Sum</p><table>\n<tbody>\n<tr><td>1</td>of <b>all</b> rows<td>2</td></tr></tbody></table>end", "Sum\n\nof all rows\n\n1  2\n\nend"),
    ("<table><tr><td><table><tr>inner<td>5</table></td><td>6</td></tr></table>", "inner 5  6"),
    ("<table><tr><td>1<tr><div>note</div><td>2</table>", "note\n\n1\n2"),
    ("<tr>no table", "no table"),
])
def test_text_between_cells_stands_before_the_table(page, text):
    assert render(page) == text


def test_classifiers_separate_texts_they_have_not_seen(spark):
    import pandas as pd

    draw = random.Random(6)
    common = ["river", "stone", "cloud", "paper", "green", "walks", "seven", "table", "quiet", "north"]

    def text(bad: bool) -> str:
        words = draw.choices(common, k=40)
        return " ".join(words[:20] + ["vexgrub"] * bad + words[20:])

    sample = pd.DataFrame([(text(k % 2 == 1), k % 2) for k in range(400)], columns=["text", "grade"])
    docs = table(spark, [text(k % 2 == 1) for k in range(40)] + [None, "", "river " * 50_000])
    scored = {r.doc_id: r for r in score_toxicity(docs, fit_tagger(sample)).collect()}
    assert all((scored[k].toxicity >= 0.3) == (k % 2 == 1) for k in range(40))
    assert scored[40].toxicity == scored[41].toxicity == 0 and scored[42].toxicity < 0.3
    assert len(scored[1].toxic_spans) == 1
    graded = {r.doc_id: r.expected_grade for r in grade_documents(docs, fit_grades(sample, 2)).collect()}
    assert min(graded[k] for k in range(1, 40, 2)) > max(graded[k] for k in range(0, 40, 2))
