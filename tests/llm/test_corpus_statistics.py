"""Token alignment, whitening and repeated passages against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from panelcast.llm.alignment import align_tokens
from panelcast.llm.fm_index import FMIndex
from panelcast.llm.repeats import WINDOW, without_repeats
from panelcast.llm.whitening import whiten

ALIGNED = "n_a n_b n_groups n_links n_best count_sum groups_sha256".split()


# --- repeated passages ----------------------------------------------------------------------------------------------

def removed_by_hand(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc in sorted(texts):
        words = (texts[doc] or "").encode().split()
        late = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            if window in seen:
                late.update(range(i, i + WINDOW))
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in late]
        out[doc] = len(words), len(late), b" ".join(kept).decode()
    return out


def repeating_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    word = lambda: rng.choice("ab") + rng.choice("cdefgh") + rng.choice("ijkl")
    shared = [[word() for _ in range(rng.randint(15, 60))] for _ in range(6)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "a b", 4: "la " * 50, 5: "x y " * 30, 6: "La " * 50}
    for doc in range(7, 90):
        words = [word() for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            words[len(words) // 2:len(words) // 2] = rng.choice(shared)
        texts[doc] = rng.choice([" ", "\n", " \t "]).join(words)
    texts[200], texts[201] = texts[50], texts[51] + " more"
    return texts


@pytest.mark.parametrize("hot_places", [10_000, 2])
def test_repeated_passages_equal_brute_force(spark, hot_places):
    texts = repeating_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in without_repeats(docs, hot_places=hot_places).collect()}
    assert got == removed_by_hand(texts)
    assert sum(removed for _, removed, _ in got.values()) > 500


def test_repeats_of_rows_without_ids_and_of_equal_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, 1), (1, text, 1), (1, text, 1), (2, "short", 1)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 30), (1, 30), (2, 0)]
    alone = without_repeats(spark.createDataFrame(rows[1:3], "doc_id long, text string, start int")).collect()
    assert [r.n_removed for r in alone] == [0, 0]
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_index_counts_every_run_of_words():
    text = np.random.default_rng(2).integers(1, 40, 3000)
    text[-10:] = 0
    depth = 4
    counts = Counter(tuple(text[i:i + n]) for n in range(1, depth + 1) for i in range(len(text) - n + 1))
    ends = np.arange(depth - 1, len(text) - 10)
    length, row = FMIndex(text, depth).matching_statistics(text, ends, depth)
    for end, n, _ in zip(ends, length, row):
        assert n == max([k for k in range(1, depth + 1) if counts[tuple(text[end - k + 1:end + 1])] > 1], default=0)
    whole = {r: tuple(text[e - depth + 1:e + 1]) for e, n, r in zip(ends, length, row) if n == depth}
    assert len(set(whole.values())) == len(whole)


# --- whitening ------------------------------------------------------------------------------------------------------

def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 24)) * np.linspace(0.1, 1, 24)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [float("nan")] * 24), (1002, [None] * 24), (1003, [float("inf")] * 24), (1004, []), (1005, [1.0])]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), components=6).toPandas()
    assert set(got.vec_id) == set(range(400)) and len(got) == 400 * 6 and got.n.eq(400).all()
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 400)
    values, basis = values[::-1], basis[:, ::-1]
    scores = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(scores), np.abs(centred @ basis[:, :6] / np.sqrt(values[:6])), atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), values[:6] / values.sum(), rtol=1e-10)
    assert got.identity_error.max() < 1e-10
    deviation = ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist() == deviation.tolist()


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema)).collect() == []
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [3.0, 2.0]), (None, [5.0, 2.0])], schema)).collect()
    assert len(flat) == 3 and {r.component for r in flat} == {1}


# --- token alignment ------------------------------------------------------------------------------------------------

def aligned_by_hand(texts: list[str | None], folder: str) -> list[tuple]:
    """Whole texts encoded by the libraries, and every pair of tokens compared."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = tokenizers.decoders.ByteLevel()
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows, links = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sizes = [[len(first.id_to_token(i)) for i in a], [len(piece(i)) for i in b]]
        if plain.decode([first.id_to_token(i) for i in a]) != " " + (text or "") or b"".join(map(piece, b)) != f" {text or ''}".encode():
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        a_end, b_end = np.cumsum(sizes[0]), np.cumsum(sizes[1])
        both = sorted(set(a_end) & set(b_end))
        within = lambda ids, ends, low, high: ",".join(str(i) for i, e in zip(ids, ends) if low < e <= high)
        groups = [within(a, a_end, s, e) + "|" + within(b, b_end, s, e) for s, e in zip([0, *both], both)]
        own = [(i, j) for i, e, n in zip(a, a_end, sizes[0]) for j, f, m in zip(b, b_end, sizes[1]) if max(e - n, f - m) < min(e, f)]
        rows.append((len(a), len(b), len(groups), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    count = Counter(pair for own in links for pair in set(own))
    best: dict[int, int] = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(*row[:4], sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own), row[4]) for row, own in zip(rows, links)]


def test_alignment_equals_brute_force(spark):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(4)
    parts = [*" \n\t  abc'.,!é中文😀1\x00\xa0ßﬁ", "<|endoftext|>", "</s>", " the", "aaaa", "'re", "THE", " naïve", "\n\n", " end.\nNext", "▁"]
    texts = [None, "", " ", "  ", "a", "a" * 3000, *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400))]
    docs = spark.createDataFrame([(None if i == 7 else i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, place int")
    got = align_tokens(docs.repartition(4), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect()
    assert sorted(tuple(r[c] for c in ALIGNED) for r in got) == sorted(aligned_by_hand(texts, folder))
    empty = align_tokens(docs.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert empty.collect() == [] and empty.columns == ["doc_id", *ALIGNED]
