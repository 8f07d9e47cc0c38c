"""Near-duplicate documents against brute force over made-up texts."""

from __future__ import annotations

import random

import pytest

from landreg.llm import near_text as nt


def shingles(text):
    out, words = [], []
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in lowered + " ":
        if c in " \t\n\v\f\r":
            if words and words[-1]:
                words.append("")
        else:
            if not words:
                words.append("")
            words[-1] += c
    out = [w for w in words if w]
    if not out:
        return set()
    return {tuple(out[i : i + 5]) for i in range(max(1, len(out) - 4))}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


def made_up_texts():
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "One  TWO"), (5, "É é words"), (6, "é é words")]
    for base in range(12):
        text = draw.choices(words, k=draw.choice([6, 40, 150, 900]))
        for _ in range(12):
            other = list(text)
            for _ in range(draw.choice([0, 1, 1, 2, 4, 8])):
                other[draw.randrange(len(other))] = draw.choice(words)
            rows.append((len(rows), " ".join(other)))
    return rows


@pytest.mark.parametrize("cell", [nt.CELL_SHINGLES, 1500])
def test_equals_brute_force(spark, monkeypatch, cell):
    """Also with cells so small that every larger group needs several of them."""
    monkeypatch.setattr(nt, "CELL_SHINGLES", cell)
    monkeypatch.setattr(nt, "SHARED_PER_CELL", 1)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = {tuple(r) for r in nt.near_duplicate_groups(docs).collect()}
    assert got == brute_force(rows)
    stay = {r.doc_id for r in nt.drop_near_duplicates(docs).collect()}
    assert stay == {i for i, _, _, kept in got if kept}


def test_long_chains_of_loosely_similar_texts(spark, monkeypatch):
    """Each text shares two thirds of its shingles with the next, so all are candidates of one group and few are linked."""
    monkeypatch.setattr(nt, "CELL_SHINGLES", 1000)
    monkeypatch.setattr(nt, "SHARED_PER_CELL", 1)
    confirm, sent = nt._confirm, []

    def counted(docs, firsts, cells):
        sent[-1] += cells.count()
        return confirm(docs, firsts, cells)

    monkeypatch.setattr(nt, "_confirm", counted)
    for n in (100, 400):
        sent.append(0)
        rows = [(i, " ".join(f"w{w}" for w in range(20 * i, 20 * i + 104))) for i in range(n)]
        rows += [(n + i, rows[i][1] + " more") for i in range(0, n, 10)]
        got = {tuple(r) for r in nt.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == {(i, 100 + (i >= n), i - n if i >= n else i, i < n) for i, _ in rows}
    assert sent[1] <= 5 * sent[0]


def test_odd_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (3, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in nt.near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(None, 3, None, True), (1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 0, 3, True)], key=str)
    assert sorted(str(r.doc_id) for r in nt.drop_near_duplicates(docs).collect()) == ["1", "3", "None"]
    assert nt.near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_texts_may_share_an_id(spark):
    words = [f"w{i}" for i in range(60)]
    long, near = " ".join(words), " ".join([*words[:-1], "other"])
    rows = [(1, "a b c d e f g"), (1, long), (1, "h i j k l m n"), (1, "h i j k l m n"), (2, near), (2, "a b c d e f g"), (2, "o p q r s t u"), (3, long), (3, near), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stay = nt.drop_near_duplicates(docs).collect()
    texts = [r.text for r in stay]
    assert sorted(t for t in texts if t not in (None, long, near)) == ["a b c d e f g", "h i j k l m n", "o p q r s t u"]
    assert texts.count(None) == 1 and texts.count(long) + texts.count(near) == 1
    both = docs.where(docs.text.isin(long, near)).selectExpr("1L as doc_id", "text")
    assert nt.drop_near_duplicates(both).count() == 1


def test_sketches_estimate_similarity():
    draw = random.Random(1)
    for overlap in (0.75, 0.8, 0.95):
        for _ in range(30):
            n = 1000
            common = int(2 * n * overlap / (1 + overlap))
            ids = [draw.getrandbits(63) for _ in range(2 * n - common)]
            a, b = (nt.odd_sketch(nt.minhash(nt.np.array(x, dtype="uint64"))) for x in (ids[:n], ids[n - common :]))
            assert nt.np.bitwise_count(a ^ b).sum() <= nt.sketch_limit(overlap)
