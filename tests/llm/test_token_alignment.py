"""Aligned tokens against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

from landreg.llm import token_alignment
from landreg.llm.queries import aligned_tokens

FILES = token_alignment.tokenizer_file("byte_bpe_50k.json"), token_alignment.tokenizer_file("piece_bpe_32k.model")


def plain_tokens(texts):
    """Per text two lists of (id, start, end), from the vocabularies' own libraries."""
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])

    def placed(tokens):
        out, at = [], 0
        for i, size in tokens:
            out.append((i, at, at + size))
            at += size
        return out

    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if p[:3] == "<0x" and p[-1] == ">" else p.replace("▁", " ").encode()) for i, p in b]
        fits = text and b"".join(t for _, t in a) == whole and b"".join(t for _, t in b) == whole
        yield (placed((i, len(t)) for i, t in a), placed((i, len(t)) for i, t in b)) if fits else ([], [])


def plain_alignment(texts):
    tokens = list(plain_tokens(texts))
    links = [[(a, b) for a, s, e in first for b, s2, e2 in second if s < e2 and s2 < e] for first, second in tokens]
    docs = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    for (first, second), found in zip(tokens, links):
        cuts = sorted({e for *_, e in first} & {e for *_, e in second})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (first, second)) for start, end in zip([0, *cuts], cuts)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if first else ""
        yield len(first), len(second), len(cuts), len(found), digest, sum(docs[p] == best[p[0]] for p in found), sum(docs[p] for p in found)


def test_alignment_equals_a_plain_walk(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 60)
    texts = [
        None, "", " ", "a", "The houses on the hill were sold.", "The houses on the hill were sold.", "  two  spaces\n\n\tand tabs ",
        "<|endoftext|> is text, and so is <0x41> and <s>", "naïve façade 😀👍🏽 東京 ١٢٣", "a▁b", "\x00\x01 é", "x" * 500, "7" * 300, " " * 90,
        "unbelievably antidisestablishmentarian " * 6, "Straße, Grundstück; 3.141592653589793!", "the the the the", "﻿mark ​ zero",
    ]
    rows = [(i if i != 5 else 4, text, "x", 1) for i, text in enumerate(texts)] + [(None, "the", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, docs int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = aligned_tokens(spark, scratch, *FILES)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    expected = [(i, *found) for (i, *_), found in zip(rows, plain_alignment([t for _, t, *_ in rows]))]
    assert sorted(map(tuple, got.select("doc_id", *columns).collect()), key=str) == sorted(expected, key=str)
    assert sum(n == 0 for _, n, *_ in expected) == 3


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert aligned_tokens(spark, scratch, *FILES).count() == 0
