"""Corpus operators on small made-up texts, against brute force where that is possible."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from marketlane.llm import near_copies
from marketlane.llm.benchmark_overlap import find_benchmark_text
from marketlane.llm.components import connected_components
from marketlane.llm.near_copies import near_copy_groups, near_in_edits
from marketlane.llm.near_vectors import link_near_vectors
from marketlane.llm.repeated_passages import remove_repeated_passages
from marketlane.llm.storage import saved

DOCS = "doc_id long, text string, n_words string"


def _made_up(seed, count, vocabulary=400):
    """Texts of random words, made up for the test, with copies and shared passages."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(vocabulary)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(20, 200))) for _ in range(count)]
    passage = " ".join(rng.choices(words, k=70))
    for i in range(0, count, 5):
        texts[i] = texts[i] + "\n" + passage + "\t" + texts[i][:90]
    odd = [(900, None), (901, ""), (902, " \n "), (903, "one"), (None, texts[0]), (904, texts[3]), (3, texts[3]), (3, texts[3])]
    return [(i, t) for i, t in enumerate(texts)] + odd + [(905, "x" * 100_000 + " " + " ".join(words) * 20)]


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "kept apart") for row in rows], DOCS)


def test_components_of_a_chain_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40), (50, None)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(21), 0), 30: 30, 31: 30}


def test_repeated_passages_match_brute_force(spark):
    rows = _made_up(1, 60)
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (i, _), w in zip(rows, words, strict=True):
        for p in range(len(w) - 49 if i is not None else 0):
            key = tuple(w[p : p + 50])
            first[key] = min(first.get(key, i), i)
    expected = []
    for (i, _), w in zip(rows, words, strict=True):
        gone = set()
        for p in range(len(w) - 49 if i is not None else 0):
            if first[tuple(w[p : p + 50])] < i:
                gone.update(range(p, p + 50))
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    result = remove_repeated_passages(_frame(spark, rows)).collect()
    got = [(r.doc_id, r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in result]
    assert sorted(got, key=str) == sorted(expected, key=str)
    whole = [(r.doc_id, r.text) for r in result if not r.n_removed]
    assert set(whole) <= set(rows) and any("\n" in (text or "") for _, text in whole)
    assert sum(r[2] > 0 for r in got) > 5
    assert remove_repeated_passages(_frame(spark, rows).limit(0)).count() == 0


def test_white_space_outside_removed_passages_stays(spark):
    passage = "\n".join(f"w{i}  é" for i in range(30))
    rows = [(1, f"\tdef f():\n\n    return  1\n{passage}\n"), (2, f" a\n\n{passage}\n\n\tb  c\n"), (3, f"{passage}\t"), (4, f"x\n{passage}")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(_frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: " a\n\n\n\n\tb  c\n", 3: "\t", 4: "x\n"}


@pytest.mark.parametrize("block_bytes", [4_000_000, 900])
def test_benchmark_overlap_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("marketlane.llm.benchmark_overlap.BLOCK_BYTES", block_bytes)
    rows = _made_up(2, 40)
    items = [(1, rows[4][1][10:200].upper()), (2, "w1-w2"), (3, None), (4, "..."), (None, rows[5][1]), (5, rows[7][1]), (5, rows[7][1])]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        w = split(text) if item is not None else []
        for p in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[p : p + 10]), set()).add(str(item))
    expected = []
    for i, text in rows:
        w, hit, found = split(text), set(), set()
        for size in {len(key) for key in windows}:
            for p in range(len(w) - size + 1):
                if tuple(w[p : p + size]) in windows:
                    hit.update(range(p, p + size))
                    found |= windows[tuple(w[p : p + size])]
        expected.append((i, len(w), len(hit), sorted(found)))
    result = find_benchmark_text(_frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) for r in result.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_benchmark_text_at_both_ends_of_neighbouring_documents(spark):
    item = " ".join(f"w{i}" for i in range(10))
    rows = [(1, item), (2, item), (3, f"{item} other words {item}"), (4, f"{item} more")]
    result = find_benchmark_text(_frame(spark, rows).coalesce(1), spark.createDataFrame([(1, item)], "item_id long, text string"))
    got = {r.doc_id: [(h.start, h.end) for h in r.hits] for r in result.collect()}
    assert got == {1: [(0, 10)], 2: [(0, 10)], 3: [(0, 10), (12, 22)], 4: [(0, 10)]}


def test_items_that_share_a_template(spark):
    template = " ".join(f"t{i}" for i in range(14))
    items = spark.range(20_000).selectExpr("id as item_id", f"concat('{template} ', id) as text")
    docs = spark.range(200).selectExpr("id as doc_id", f"concat('{template} end', id) as text")
    found = find_benchmark_text(docs, items).selectExpr("n_words", "hits", "size(items) as n", "items[0] as low", "items[19999] as high")
    assert [tuple(r) for r in found.distinct().collect()] == [(15, [(0, 14)], 20_000, "0", "9999")]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_alignment_matches_edit_distance():
    rng = random.Random(3)
    pairs = []
    for _ in range(300):
        a = [rng.randrange(5) for _ in range(rng.randrange(1, 60))]
        b = [x for x in a if rng.random() > 0.1] + [rng.randrange(5) for _ in range(rng.randrange(4))]
        pairs.append((a, b or [1]))
    near = near_in_edits(*[[np.array(p[i], np.uint32) for p in pairs] for i in (0, 1)], 0.8)
    assert near.tolist() == [_edits(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9) for a, b in pairs]
    assert 0 < near.sum() < len(pairs)


def test_near_copies_form_groups_and_others_stay(spark):
    rng = random.Random(4)
    rows = [(i, text) for i, text in _made_up(5, 40, 5000) if i is None or i not in (3, 904, 905)]
    base = [f"v{rng.randrange(9999)}" for _ in range(300)]
    for i in range(100, 130):
        copy = list(base)
        copy[rng.randrange(300)] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(200, rows[1][1].upper()), (201, "")]
    got = {r.doc_id: (r.group_id, r.kept) for r in near_copy_groups(_frame(spark, rows)).collect()}
    assert len(got) == len({i for i, _ in rows})
    expected = {i: (i, True) for i, _ in rows} | {i: (100, i == 100) for i in range(100, 130)} | {200: (1, False)}
    assert got == expected
    assert near_copy_groups(_frame(spark, rows).limit(0)).count() == 0


def test_copies_with_many_edits_are_found(spark):
    """Of texts with a tenth to a fifth of their words edited, short ones included, nearly all are found."""
    rng = random.Random(12)
    rows = []
    for i in range(400):
        size, share = rng.choice([20, 60, 300]), rng.choice([0.1, 0.15, 0.19])
        text = [f"v{rng.randrange(99_999)}" for _ in range(size)]
        copy = list(text)
        for at in rng.sample(range(size), int(size * share)):
            copy[at] = rng.choice(["", "new", f"{copy[at]} new", "other"])
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(copy))]
    groups = {r.doc_id: r.group_id for r in near_copy_groups(_frame(spark, rows)).collect()}
    edited = sum(groups[2 * i + 1] == 2 * i for i in range(400))
    assert edited >= 0.95 * 400
    assert all(groups[2 * i] == 2 * i for i in range(400))


def _templates():
    """Form letters, made up for the test: most words are the same in all, and each has one near-copy."""
    rng = random.Random(8)
    frame = [f"v{rng.randrange(99_999)}" for _ in range(140)]
    rows = []
    for i in range(60):
        own = " ".join(f"w{rng.randrange(99_999)}" for _ in range(60))
        rows += [(2 * i, " ".join([*frame, own])), (2 * i + 1, " ".join([*frame, own, "regards"]))]
    return rows


def test_near_copies_between_the_ends_of_a_frequent_sketch_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SKETCHES", 1)
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 10)
    groups = {r.doc_id: r.group_id for r in near_copy_groups(_frame(spark, _templates())).collect()}
    assert groups == {i: i - i % 2 for i in range(120)}


def test_texts_with_a_long_common_passage_are_not_paired_up(spark, monkeypatch):
    """Made up for the test: too much of each text is its own for a link, but most words are the same in all."""
    frame = [f"v{i}" for i in range(155)]
    rows = [(i, " ".join([*frame, *(f"w{i}x{j}" for j in range(45))])) for i in range(80)]
    written = []

    def count_rows(df):
        rows = saved(df)
        written.append(rows.count() if rows.columns == ["a", "b"] else 0)
        return rows

    monkeypatch.setattr(near_copies, "SKETCHES", 1)
    monkeypatch.setattr(near_copies, "saved", count_rows)
    groups = {r.doc_id: r.group_id for r in near_copy_groups(_frame(spark, rows)).collect()}
    assert groups == {i: i for i in range(80)}
    assert 0 < max(written) <= 2 * 80


def test_texts_sent_for_comparison_grow_with_a_large_group_of_near_copies(spark, monkeypatch):
    """Made up for the test: near-copies of one letter, and a few texts that share most of it but do not link."""
    frame = [f"v{i}" for i in range(155)]
    others = [(i, " ".join([*frame, *(f"w{i}x{j}" for j in range(45))])) for i in range(12)]
    sent = []

    def count_rows(df):
        rows = saved(df)
        if "cell" in rows.columns:
            sent.append(rows.count())
        return rows

    monkeypatch.setattr(near_copies, "SKETCHES", 1)
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(near_copies, "saved", count_rows)
    for size in (60, 120):
        copies = [(100 + i, " ".join([*frame, *(f"u{j}" for j in range(44)), f"own{i}"])) for i in range(size)]
        groups = {r.doc_id: r.group_id for r in near_copy_groups(_frame(spark, others + copies)).collect()}
        assert groups == {i: i for i in range(12)} | dict.fromkeys(range(100, 100 + size), 100)
    assert 60 < sent[0] and sent[1] <= 2 * sent[0]


def test_texts_with_their_own_wording_are_not_sent_for_comparison(spark, monkeypatch):
    """Made up for the test: letters with the same opening, and most words their own."""
    opening = [f"v{i}" for i in range(90)]
    rows = [(i, " ".join([*opening, *(f"w{i}x{j}" for j in range(110))])) for i in range(60)]
    sent = []

    def count_rows(df):
        rows = saved(df)
        if "cell" in rows.columns:
            sent.append(rows.count())
        return rows

    monkeypatch.setattr(near_copies, "saved", count_rows)
    groups = {r.doc_id: r.group_id for r in near_copy_groups(_frame(spark, rows)).collect()}
    assert groups == {i: i for i in range(60)}
    assert sent == [0]


def test_each_two_texts_of_different_groups_meet_in_one_place(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 10)
    group = {i: 0 if i < 45 else i - i % 2 for i in range(70)}
    placed = spark.createDataFrame([(7, i, g) for i, g in group.items()], "sketch long, member long, component long")
    places = {}
    for row in near_copies._cells(placed).collect():
        places.setdefault(row.cell, {})[row.member] = row.block
    met = Counter()
    for blocks in places.values():
        single = len(set(blocks.values())) == 1
        met.update((a, b) for a in blocks for b in blocks if a < b and group[a] != group[b] and (single or blocks[a] != blocks[b]))
    assert met == {(a, b): 1 for a in group for b in group if a < b and group[a] != group[b]}


def test_the_pipeline_keeps_one_of_each_near_copy(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SKETCHES", 1)
    kept = corpus_pipeline.drop_near_copies(spark, _frame(spark, _templates()), "")
    assert sorted(row.doc_id for row in kept.collect()) == list(range(0, 120, 2))


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("marketlane.llm.near_vectors.BLOCK_ROWS", 40)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.1, np.repeat(base[:1], 50, axis=0) * 2])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [None] * 16), (504, [1.0, 2.0]), (505, []), (None, [1.0] * 16)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(near))
    for _ in range(len(near)):
        group = np.where(near, group, len(near)).min(axis=1)
    expected = {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(near))}
    assert got == expected | {i: (0, i) for i, _ in odd}


def test_vector_links_do_not_depend_on_the_number_of_cells(spark, monkeypatch):
    monkeypatch.setattr("marketlane.llm.near_vectors.CELL_ROWS", 30)
    monkeypatch.setattr("marketlane.llm.near_vectors.FIT_ROWS", 60)
    rng = np.random.default_rng(8)
    base, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 700, 64)))
    vectors = np.concatenate([base, base + other * 0.46])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in link_near_vectors(table, exact=True).collect()}
    assert expected.sum() > 1000
    assert got == dict(enumerate(expected.tolist()))
    # Without that promise some pairs may be missed, but none is made up or counted twice.
    quick = {r.vec_id: r.n_links for r in link_near_vectors(table).collect()}
    assert all(quick[i] <= got[i] for i in got)
    assert sum(quick.values()) >= 0.98 * expected.sum()


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    from marketlane.llm.byte_pairs import Vocabulary, decode, encode

    words = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=words.tokens, special_tokens={})
    texts = [None, "", "  a \n\n b\t", "it's I'LL we'd", "日本語 😀😀 ٣٤ ½　x  y\x85", "ab" * 300, "<|endoftext|>", "Grüße à tous " * 50]
    # Single words that are longer than what is folded at once.
    rng = random.Random(7)
    texts += ["x" * 9000, "-" * 3001, "日本語" * 600, "".join(rng.choices("aeinrst", k=4000)), "ció" * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in decode(encode(docs, words), words).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
