"""Text operators against brute force, exact round trips and the tokenizer library, on small made-up rows."""

from __future__ import annotations

import gzip
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.decontamination import COPY_AT, Items, align, copied_passages, without_benchmark
from panelcast.llm.deobfuscation import Restorer, trigram_costs, word_counts
from panelcast.llm.hashing import PUNCTUATION, hash_words
from panelcast.llm.jaccard import similar_documents
from panelcast.llm.neighbours import fit_index, search
from panelcast.llm.packing import WordTokenizer, pack_lengths, packed_pieces
from panelcast.llm.quotes import link_quotations
from panelcast.llm.token_counts import Counter, count_tokens
from panelcast.llm.toxicity import train
from panelcast.llm.url_model import RULES, judge_urls
from panelcast.llm.warc import read_records, write_archives

WORDS = "the of and to in is it for on that with as was at by an be this from or are not all new more".split()


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def odd_texts(n: int) -> list[str]:
    rng = random.Random(3)
    parts = [*" \n\t  abc'.,!é中文😀1\x00\x1c\xa0ß", "<|endoftext|>", " the", "aaaa", "'re", "THE"]
    return ["", "a" * 5000, *("".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n))]


def test_token_counts_and_ids_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    folder, texts = os.environ["TOKENIZER_DIR"], odd_texts(3000)
    library = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert count_tokens(texts, Counter(f"{folder}/byte_bpe_50k.json")) == expected
    words = WordTokenizer(f"{folder}/word_bpe_49k.json")
    assert words(texts) == words.encode(texts)


def test_packing_places_every_token_once(spark):
    texts = [None, "", "a", sentence(1, 3000), *(sentence(i, 10 * i) for i in range(2, 60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packed_pieces(docs).toPandas()
    words = WordTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    for doc, ids in enumerate(words([t or "" for t in texts])):
        ids += b"\1\0\0\0"
        own = pieces[pieces.doc_id == doc].sort_values("start")
        assert own.length.sum() == len(ids) // 4 == own.doc_tokens.iloc[0]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()][:-1]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[4 * s:4 * (s + n)]) for s, n in zip(own.start, own.length)]
    for _, row in pieces.sort_values("offset").groupby("sequence_id"):
        assert row.offset.tolist() == [0, *row.length.cumsum().tolist()][:-1] and row.length.sum() <= 2048
    assert packed_pieces(docs.limit(0)).count() == 0
    assert sorted(i for w in pack_lengths([1500] * 5, 2048) for i in w) == list(range(5))


def passages(count: int) -> list[str]:
    """Long texts of mixed length that share passages with several others, and edited copies of some."""
    rng, texts = random.Random(4), []
    for i in range(count):
        parts = [sentence(100 + rng.randrange(8), 60) for _ in range(rng.randint(0, 4))] + [sentence(1000 + i, rng.randint(60, 400))]
        rng.shuffle(parts)
        words = " ".join(parts).split()
        texts.append(" ".join(words))
        for edits in range(0, 8 * (i % 3), 4):
            copy = list(words)
            for at in rng.sample(range(len(copy)), edits + 1):
                copy[at] = f"edit{i}x{at}"
            texts.append(" ".join(copy[:len(copy) - rng.randint(0, len(copy) // 8)]))
    return texts


def test_similar_documents_match_brute_force(spark):
    texts = [None, "", "  ", "one", "ONE", "one two", *[sentence(1, 60)] * 3]
    for i in range(1, 40):
        words = sentence(i % 5 + 1, 60).split()
        words[i] = f"edit{i}"
        texts.append(" ".join(words))
    texts += passages(40)
    got = {r.doc_id: r for r in similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_edited_benchmark_copies_are_found(spark):
    item = sentence(7, 30).split()
    edited = item[:9] + ["changed"] + item[10:19] + item[20:]
    docs = [(1, sentence(8, 50) + " " + " ".join(item)), (2, " ".join(edited) + " " + sentence(9, 40)), (3, sentence(10, 200)), (4, None), (5, "")]
    got = copied_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 5), (2, 5)} and max(r.score for r in got) == 1.0


def test_benchmark_copies_match_brute_force(spark):
    # Copies corrupted for the test: every nth word replaced, left out, or followed by another.
    items = [sentence(40 + n, n) for n in (8, 9, 15, 30, 60)]
    docs = [sentence(60, 300), items[3]]
    for item in items:
        for n in (2, 3, 4, 5):
            words = item.split()
            for copy in ([w if k % n else f"new{k}" for k, w in enumerate(words, 1)], [w for k, w in enumerate(words, 1) if k % n],
                         [x for k, w in enumerate(words, 1) for x in ([w] if k % n else [w, f"new{k}"])]):
                docs.append(" ".join([sentence(n, 40), *copy, sentence(n + 9, 40)]))
    hashes = lambda text: hash_words([text.encode()], PUNCTUATION)[0]
    scores = {(d, i): align(hashes(item), hashes(doc)) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    got = copied_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in got} == {k: s for k, s in scores.items() if s >= COPY_AT}


def test_items_with_common_words_are_found_by_their_rare_pairs(spark):
    # Every item opens alike; copies corrupted for the test keep the opening and lose other words.
    items = [f"what is the name of the {sentence(200 + i, 5 + i)}" for i in range(30)]
    docs = [" ".join(w if k < 7 or k % n else f"new{k}" for k, w in enumerate(item.split())) for item in items for n in (2, 3, 4, 90)]
    hashes = lambda text: hash_words([text.encode()], PUNCTUATION)[0]
    scores = {(d, i): align(hashes(item), hashes(doc)) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    got = copied_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert Items.build(list(enumerate(items)), COPY_AT).unseeded.max() > 0
    assert {(r.doc_id, r.item_id): r.score for r in got} == {k: s for k, s in scores.items() if s >= COPY_AT}


def test_short_items_cost_no_document_its_place(spark, save_documents):
    item = sentence(12, 20)
    folder = save_documents([(1, "Lima is a town"), (2, f"so {item} it is"), (3, None), (None, "Lima")])
    spark.createDataFrame([(1, "Lima"), (2, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = without_benchmark(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "Lima"), (1, "Lima is a town"), (3, None)]


def test_short_benchmark_items_are_found_exactly(spark):
    docs = [(1, "So: what is the capital of Peru?"), (2, "what is a capital of peru"), (3, "What is the"), (4, "capital of Peru"), (5, "Lima")]
    items = [(1, "What is the capital of Peru?"), (2, "lima"), (3, "?!")]
    got = copied_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 1.0), (5, 2, 1.0)}


def test_disguised_words_are_restored(spark):
    # Mild insults, disguised for the test.
    plain = spark.createDataFrame([("you idiot stupid loser moron clown pathetic " * 50,), (None,)], "text string")
    restore = Restorer(trigram_costs(word_counts(plain))).restore
    for disguised, word in {"1d10t": "idiot", "stuuupid": "stupid", "l0ser": "loser", "m.o.r.o.n": "moron", "p4thet1c": "pathetic"}.items():
        assert restore(disguised) == word


def test_disguises_of_any_length_are_restored(spark):
    # Insults, disguised for the test.
    plain = spark.createDataFrame([("you are an idiot and a stupid shit asshole beast loser " * 50,)], "text string")
    restorer = Restorer(trigram_costs(word_counts(plain)))
    for disguised, words in {"stu" + 20 * "u" + "pid": "stupid", "5h17": "shit", "455h0l3": "asshole", "83@57": "beast",
                             "y o u i d i o t": "you idiot", " ".join("youareanidiotandstupidloser" * 9): "you are an idiot and stupid loser",
                             "you.are.an.1d10t.and.stup1d.l0ser": "you are an idiot and stupid loser"}.items():
        assert set(words.split()) <= restorer.words(disguised), disguised
    for number in ("1,000.50", "$100", "2020-03-16", "10:30", "455", "50%"):
        assert restorer.restore(number) == number.strip("%")


def test_doubled_letters_and_wide_gaps_are_restored(spark):
    # Insults and a mask, disguised for the test.
    plain = spark.createDataFrame([("you are an idiot and a stupid loser " * 50,)], "text string")
    restorer = Restorer(trigram_costs(word_counts(plain)))
    assert {"stupid", "stuupid"} <= restorer.words("stuupid")
    for gap in ("  ", "\t", " \n "):
        assert "idiot" in restorer.words(gap.join("idiot"))
    assert restorer.words("a" + "*" * 100_000 + "b")


@pytest.mark.parametrize("toxic", [0, 1])
def test_labels_of_one_kind_reject_nothing(spark, toxic):
    texts = [None, "", *(sentence(i, 20) for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = train(docs, docs.select("doc_id", F.lit(toxic).alias("toxic")))
    assert all(r.score <= 0.5 for r in docs.select(model.score(F.col("text")).alias("score")).collect())


def test_neighbours_from_many_lists_reach_the_recall(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((40, 16))[rng.integers(0, 40, 6000)] + 0.5 * rng.standard_normal((6000, 16))).astype("float32")
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    assert len(fit_index(rows, 20).centroids) > 10
    got = search(rows, F.col("vec_id") % 100 == 0).toPandas()
    best = {q: set(np.argsort(-np.where(np.arange(6000) == q, -np.inf, x @ x[q]))[:20].tolist()) for q in range(0, 6000, 100)}
    assert got.groupby("query_id").size().eq(20).all()
    assert sum(v in best[q] for q, v in zip(got.query_id, got.vec_id)) >= 0.9 * 20 * len(best)
    assert search(rows.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(2).standard_normal((300, 16)).astype("float32")
    x[5] = x[6] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got = search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5).collect()
    for q in range(0, 300, 20):
        score = (x.astype(float) * x[q].astype(float)).sum(1)
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_quoted_replies_give_back_their_threads(spark):
    # Messages made up for the test.
    rows = [(1, "user", "How do I bake bread?"), (2, "user", "Another start"), (3, "bot", "With flour.\n> How do I bake bread?"),
            (4, "user", "Thanks!\n> With flour.\n>> How do I bake bread?"), (5, None, None)]
    got = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}
    assert {i: (r.thread_id, r.parent_id, r.depth) for i, r in got.items()} == {
        1: (1, None, 0), 2: (2, None, 0), 3: (1, 1, 1), 4: (1, 3, 2), 5: (5, None, 0)}
    assert got[4].body == "Thanks!" and got[4].levels == 2


def test_quotes_link_by_the_first_level_with_a_known_writer(spark):
    # Messages made up for the test: 3 follows an empty reply, 4 a reply that is missing, 5 repeats a row.
    rows = [(1, "user", "How do I bake bread?"), (2, "bot", "> How do I bake bread?"), (3, "user", "Hello?\n> \n>> How do I bake bread?"),
            (4, "user", "Why?\n> Because it is so.\n>> Hello?"), (5, "bot", "Yes.\n> Why?"), (5, "bot", "Yes.\n> Why?"), (None, "bot", "x")]
    schema = "message_id long, role string, text string"
    got = link_quotations(spark.createDataFrame(rows, schema)).collect()
    assert [(r.message_id, r.parent_id, r.thread_id, r.depth) for r in got] == [
        (1, None, 1, 0), (2, 1, 1, 1), (3, 1, 1, 1), (4, 3, 1, 2), (5, 4, 1, 3)]
    assert link_quotations(spark.createDataFrame([], schema)).count() == 0


def test_long_and_short_threads_are_followed_to_their_start(spark):
    # Messages made up for the test: one thread of 40 replies, and 20 of a message with one reply.
    rows = [(i, "user", f"long {i}" + (f"\n> long {i - 1}" if i else "")) for i in range(41)]
    for i in range(100, 140, 2):
        rows += [(i, "user", f"short {i}"), (i + 1, "bot", f"short {i + 1}\n> short {i}")]
    got = link_quotations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert {r.message_id: (r.thread_id, r.depth) for r in got} == {
        i: (0, i) if i < 100 else (i - i % 2, i % 2) for i, *_ in rows} and len(got) == len(rows)


def test_url_rules_and_odd_urls(spark):
    urls = ["https://WWW.Example.net/en/1?x", "http://a.net", "http://example.com/de/x", "http://b.org/fr/#t", "xnet/", None, "http://notnet/"]
    got = {r.url: r for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), RULES).collect()}
    assert [got[u].rule for u in urls] == ["example.net/en/", None, "example.com/de/", "org/fr/", None, None, None]
    assert (got[urls[0]].host, got[urls[0]].path) == ("www.example.net", "/en/1")
    assert (got[None].host, got[None].path) == ("", "") and all(r.verdict in ("allow", "block") for r in got.values())


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (3, None, None), (4, "c", ""), (5, "d", "é\r\n\r\nWARC/1.1")]
    folder = str(tmp_path / "warc")
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in read_records(index, folder).collect()}
    assert (got[1].record_type, got[1].refers_to, got[1].payload_bytes) == ("revisit", 2, 4)
    assert (got[3].record_type, got[3].refers_to) == ("revisit", 4)
    assert bytes(got[5].payload).decode() == pages[4][2] and bytes(got[2].payload) == b"same"
    assert [r.page_id for r in read_records(index.where("page_id = 5"), folder).collect()] == [5]


def test_archives_hold_valid_records_and_keep_repeated_ids_apart(spark, tmp_path):
    folder = str(tmp_path / "warc")
    pages = [(1, "http://a/", "x"), (1, "http://a/", "y"), (2, "http://b/", "x"), (3, "http://c/", "y"), (None, "http://d/", "x")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in read_records(index, folder).collect()) == [
        (1, "revisit", 2), (1, "revisit", 3), (2, "response", None), (3, "response", None)]
    records = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.warc.gz")).split(b"WARC/1.1\r\n")[1:]
    for record in records:
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Type"} <= fields.keys()
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
        assert rest[int(fields["Content-Length"]):] == b"\r\n\r\n" and rest.startswith(b"HTTP/1.1 200 OK\r\n")
    empty = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_records(empty, str(tmp_path / "none")).count() == 0
