"""The text operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests, credentials and personal data included.
"""

from __future__ import annotations

import os
import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from covergrid.llm import neighbours, personal_data, queries, secrets
from covergrid.llm.benchmark_leaks import benchmark_leaks, best_match, without_leaks
from covergrid.llm.language_model import fit_weights, score_texts
from covergrid.llm.neighbours import nearest_vectors
from covergrid.llm.pieces import PieceModel, decoded, encode_texts
from covergrid.llm.quality import score_quality
from covergrid.llm.shards import communication_matrix, shuffle_to_shards
from covergrid.llm import similar_texts as similar_texts_module
from covergrid.llm.similar_texts import similar_texts
from covergrid.llm.site_lines import remove_widespread_lines
from covergrid.llm.words import shingle_hashes

TEXTS = "doc_id long, text string, source string, shard string"
WORDS = [a + b for a in ("ba", "do", "ke", "li", "mu", "na") for b in ("ra", "st", "ton", "ve", "sh")]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_rows(extra: list[tuple]) -> list[tuple]:
    """Rows that every operator must stand: missing values, an empty and a repeated one."""
    return [(900, None, None, None), (901, "", "a", "x"), (None, "no id here", "b", None), (902, " \n ", "c", "y"), *extra,
            *extra[:1]]


def test_quality_separates_held_out_texts_and_scores_odd_ones(spark):
    rows = [(k, prose(60, k) if k % 3 else "@@ ## " * 40 + str(k), "s", "") for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(240)], "doc_id long, quality int")
    docs = spark.createDataFrame(odd_rows(rows), TEXTS)
    got = score_quality(docs, labels, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(rows) + 5 and all(0 <= r["score"] <= 1 for r in got)
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 3 > 0) for r in got if r["doc_id"] is not None and r["doc_id"] < 900)
    assert {r["score"] for r in score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel.load(path)
    letters = "ab the in er onstio  \né日1234567890zXYZ,.-"
    texts = ["", " ", "x" * 3000, " " * 90, "a\r\n\tb", *("".join(random.Random(k).choices(letters, k=k % 70)) for k in range(800))]
    ids = model.encode(texts)
    assert [i.tolist() for i in ids] == library.encode(texts)
    pieces = spark.createDataFrame([(k, i.tolist()) for k, i in enumerate(ids)] + [(len(ids), None)], "k int, ids array<int>")
    assert [r[0] for r in pieces.orderBy("k").select(decoded(model, F.col("ids"))).collect()] == [*texts, ""]
    broken = spark.createDataFrame([([model.byte_ids[0xC3], model.pieces["a"][0]],)], "ids array<int>")
    assert broken.select(decoded(model, F.col("ids"))).first()[0] == "\ufffda"
    docs = spark.createDataFrame(odd_rows([(1, "some text", "s", "")]), TEXTS)
    assert {tuple(r["piece_ids"]) for r in encode_texts(docs, path).where("doc_id = 1").collect()} == {
        tuple(library.encode("some text"))}


def plain_personal_data(text: str) -> list[tuple[int, int, int]]:
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))]
    found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return sorted(found)


def test_strict_personal_data_equals_plain_patterns(spark):
    parts = ["4111 1111 1111 1111", "+1 (555) 010-7788", "10.0.0.7", "300.1.1.1", "a.b@c.org", "@", ".", "1.2.3.4.5", " ", "x", "+", "7", "-"]
    texts = ["".join(random.Random(k).choices(parts, k=k % 14)) for k in range(3000)]
    for text in texts:
        assert personal_data.strict_spans(text) == plain_personal_data(text), text
    docs = spark.createDataFrame(odd_rows([(k, t, "s", "") for k, t in enumerate(texts[:200])]), TEXTS)
    got = {r["doc_id"]: [tuple(s) for s in r["known"]] for r in personal_data.find_personal_data(docs).collect()}
    assert got[900] == [] and all(got[k] == plain_personal_data(texts[k]) for k in range(200))
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_cards_next_to_each_other_are_proposed_in_runs_of_any_length():
    cards = ["4111 1111 1111 1111", "5500005555555559", "4012-8888-8888-1881"] * 4
    text = "paid " + " ".join(cards)
    assert personal_data.strict_spans(text) == []
    places = [5 + sum(len(c) + 1 for c in cards[:k]) for k in range(len(cards))]
    wanted = [(2, at, at + len(card)) for at, card in zip(places, cards)]
    proposed = personal_data.proposed_spans(text)
    assert set(wanted) <= set(proposed)
    assert personal_data.best_apart([(0.9, *s) for s in wanted[:2]] + [(0.95, 2, 15, 34)]) == wanted[:2]


def test_common_personal_data_without_strict_marks_is_added(spark):
    r = random.Random(3)
    digits = lambda n: "".join(r.choices("0123456789", k=n))
    card = lambda: next(c for c in iter(lambda: digits(16), "") if personal_data.passes_luhn(c))
    phone = lambda: f"{r.randrange(200, 999)} 555-{digits(4)}"
    texts = [f"{prose(9, k)} {card()} {prose(5, k)} call +1 {phone()} {prose(9, k)} a{k}@mail.example.org" for k in range(150)]
    texts += [f"{prose(9, k)} {digits(16)} {prose(9, k)} {digits(9)} end" for k in range(150)]
    national = [f"{prose(9, k)} call {phone()} or jo{k} (at) site (dot) example" for k in range(600)]
    pair = f"{prose(9, 1)} {card()} {card()} end"
    docs = spark.createDataFrame([(k, t, "s", "") for k, t in enumerate([pair, *national, *texts])], TEXTS)
    got = {x["doc_id"]: [tuple(s) for s in x["added"]] for x in personal_data.find_personal_data(docs).collect()}
    start = len(prose(9, 1)) + 1
    assert got[0] == [(2, start, start + 16), (2, start + 17, start + 33)]
    assert sum([s[0] for s in got[k]] == [0, 3] for k in range(1, 601)) >= 590


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_known_secrets_equal_plain_patterns_and_random_strings_are_added(spark):
    parts = ["token", "=", ": ", '"', "secret", "abcdefgh12", "AKIA", "ABCDEFGH1234", "0a1b2c3d" * 4, " ", "é😀", "Api_Key", "x"]
    texts = ["".join(random.Random(k).choices(parts, k=k % 12)) for k in range(600)]
    noise = "say q9Zr7Kx2LmVt4BwY8sHd1Nf6 now"
    docs = spark.createDataFrame(odd_rows([(k, t, "s", "") for k, t in enumerate([*texts, noise, "an" * 30])]), TEXTS)
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert all([s for s in got[k] if s[1] < 3] == plain_secrets(t) for k, t in enumerate(texts))
    assert got[600] == [(4, 3, 28)] and got[601] == [] and got[900] == []


def test_lines_on_many_sites_stay_in_one_document(spark):
    rows = [(k, f"own line {k}\n shared by all \nsame site only", f"site{k % 6}" if k < 12 else "site0", "") for k in range(30)]
    rows = [(k, t.replace("same site only", "rare") if k < 12 else t, s, x) for k, t, s, x in rows]
    docs = spark.createDataFrame(odd_rows(rows), TEXTS)
    got = remove_widespread_lines(docs, min_sites=5)
    assert got.columns == docs.columns and got.count() == docs.count()
    text = {r["doc_id"]: r["text"] for r in got.collect()}
    assert text[0] == rows[0][1] and text[900] is None and text[902] == " \n "
    assert text[1] == "own line 1" and text[20] == "own line 20\nsame site only"


def test_different_texts_with_one_id_lose_their_own_lines_only(spark):
    rows = [(k, f"shared by all\nown {k}", f"site{k}", "") for k in range(6)] + [(5, "keep this\nand this", "site0", "")]
    docs = spark.createDataFrame(rows, TEXTS).withColumnRenamed("shard", "a.b")
    got = remove_widespread_lines(docs, min_sites=5).where("doc_id = 5")
    assert got.columns == docs.columns and {r["text"] for r in got.collect()} == {"own 5", "keep this\nand this"}
    rare = remove_widespread_lines(docs, min_sites=7)
    assert sorted(r["text"] for r in rare.collect()) == sorted(r[1] for r in rows)
    assert remove_widespread_lines(docs.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force_on_small_tables(spark):
    r = np.random.default_rng(1)
    vectors = [*r.normal(size=(90, 8)).tolist(), *[[1.0] * 8] * 20]
    rows = [(k, v) for k, v in enumerate(vectors)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(x["query_id"], x["rank"]): x["vec_id"] for x in nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()}
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    for k in range(0, 110, 10):
        near = np.round(x @ x[k], 12)
        near[k] = -2
        assert [got[k, n] for n in range(1, 6)] == np.lexsort((np.arange(110), -near))[:5].tolist()
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_take_no_place_among_the_nearest(spark):
    vectors = np.random.default_rng(2).normal(size=(60, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    once, twice = (sorted(map(tuple, nearest_vectors(t, F.col("vec_id") % 10 == 0).collect())) for t in (table, table.union(table)))
    assert len(once) == 30 and once == twice


def test_no_task_of_the_neighbour_search_meets_all_queries(spark, monkeypatch):
    table = spark.createDataFrame(list(enumerate(np.random.default_rng(4).normal(size=(120, 8)).tolist())),
                                  "vec_id long, embedding array<double>")
    whole = sorted(map(tuple, nearest_vectors(table, F.lit(True)).collect()))
    plain = neighbours._rank

    def bounded(count):
        rank = plain(count)

        def checked(asked, filed):
            assert len(asked) <= 60 and len(filed) <= 60
            return rank(asked, filed)

        return checked

    monkeypatch.setattr(neighbours, "_rank", bounded)
    monkeypatch.setattr(neighbours, "PIECE_ROWS", 30)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 30, raising=False)
    assert sorted(map(tuple, nearest_vectors(table, F.lit(True)).collect())) == whole


def test_language_model_counts_exactly_and_prefers_seen_order(spark):
    docs = spark.createDataFrame(odd_rows([(k, "One two three four " * 5, "s", "") for k in range(40)]), TEXTS)
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") != 3).collect()}
    tokens = 40 * 21 + 3
    known = 5
    assert got[3]["train_tokens"] == tokens and got[3]["n_tokens"] == got[3]["n_known"] == 21
    expected = 20 * np.log10((200 + 1) / (tokens + known + 1)) + np.log10((40 + 3 + 1) / (tokens + known + 1))
    assert got[3]["base_score"] == pytest.approx(expected)
    assert got[3]["score"] > got[3]["base_score"] and got[900]["n_tokens"] == 1


def test_language_model_equals_a_plain_version_over_many_blocks(spark):
    rows = [(k, prose(5 + k % 37, k // 2), "s", "") for k in range(90)]
    docs = spark.createDataFrame(odd_rows(rows), TEXTS).repartition(3)
    texts = [(i, [*(t or "").lower().split(), "\n"]) for i, t, *_ in odd_rows(rows)]
    learned = [t for i, t in texts if i is not None and i % 5]
    pairs_of = lambda t: list(zip(["\n", *t], t))
    words, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in pairs_of(t))
    tokens, known = sum(words.values()), len(words)

    def shares(pair, word_counts, pair_counts):
        before = word_counts[pair[0]]
        return min(int(np.log2(before + 1)), 31), [pair_counts[pair] / max(before, 1), word_counts[pair[1]] / tokens, 1 / (known + 1)]

    histogram = np.zeros((32, 128, 128))
    for text in learned:
        own, own_pairs = Counter(text), Counter(pairs_of(text))
        for pair in pairs_of(text):
            bucket, parts = shares(pair, Counter({w: words[w] - own[w] for w in pair}), {pair: pairs[pair] - own_pairs[pair]})
            histogram[(bucket, *(int(np.clip(np.floor(10 * np.log10(s / parts[2])) + 20, 1, 127)) if s else 0 for s in parts[:2]))] += 1
    weights = fit_weights(histogram)
    want = sorted((i or 0, sum(np.log10(weights[b] @ s) for b, s in (shares(p, words, pairs) for p in pairs_of(t)))) for i, t in texts)
    got = sorted((r["doc_id"] or 0, r["score"]) for r in score_texts(docs, F.col("doc_id") % 5 != 0, 600, 200).collect())
    assert [i for i, _ in got] == [i for i, _ in want] and np.allclose([s for _, s in got], [s for _, s in want])
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_benchmark_items_are_found_with_edits(spark):
    assert best_match("abcd", "xxabxcdxx") == (1, 7)
    item = prose(40, 7)
    changed = item[:50] + "Q" + item[53:120] + "zz" + item[120:]
    docs = spark.createDataFrame(odd_rows([(1, "x " + item.upper(), "s", ""), (2, prose(60, 9), "s", ""),
                                           (3, prose(20, 8) + changed, "s", "")]), TEXTS)
    benchmark = spark.createDataFrame([(5, item), (6, None), (None, item), (7, "short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in benchmark_leaks(docs, benchmark).collect()}
    assert got == {(1, 5, 0), (3, 5, 5)}
    assert sorted(r["doc_id"] or 0 for r in without_leaks(docs, benchmark).collect()) == [0, 2, 900, 901, 902]
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_match_unchanged_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "so: What is 2+2? yes"), (2, "what is 2+3?"), (3, "somewhat is 2+2?"), (4, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "what is 2+2?"), (8, " ")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_leaks(docs, benchmark).collect()] == [(1, 7, 4, 16, 0)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_texts_equal_brute_force(spark, width, percent):
    rows, r = [], random.Random(5)
    for k in range(160):
        words = prose(r.choice([3, 12, 60, 400]), k // 4).split()
        for _ in range(r.choice([0, 1, 2, 6])):
            words[r.randrange(len(words))] = "new" + str(k)
        rows.append((k, " ".join(words), "s", ""))
    docs = spark.createDataFrame(odd_rows(rows), TEXTS)
    sets = {k: set(shingle_hashes(t, width).tolist()) for k, t, _, _ in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {x["doc_id"]: (x["size"], x["component"]) for x in similar_texts(docs, width, percent).collect()}
    assert all(got[k] == (len(sets[k]), group[k]) for k in sets)
    assert got[900] == (0, 900) and got[901] == (0, 901)


def test_piece_model_remembers_words_from_task_to_task():
    model = PieceModel.load(queries.piece_model_path())
    sent = pickle.dumps(model)
    first = pickle.loads(sent)
    ids = first.encode(["some words, \U0001f600 too"])[0].tolist()
    again = pickle.loads(sent)
    assert again is first and again.words and ids == model.encode(["some words, \U0001f600 too"])[0].tolist()


def test_texts_chained_by_quotes_are_taken_apart(spark, monkeypatch):
    monkeypatch.setattr(similar_texts_module, "EASY_COMPARISONS", 0)
    passages = [prose(40, 1000 + k) for k in range(61)]
    texts = [" ".join([passages[k], prose(60, k), passages[k + 1]]) for k in range(60)]  # each quotes the ones beside it
    rows = [(k, text) for k, text in enumerate(texts)] + [(100 + k, texts[k] + " more") for k in range(0, 60, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    nodes = [(k, 136, similar_texts_module._signed(similar_texts_module.set_code(shingle_hashes(text, 5))), 1) for k, text in rows]
    grouped = spark.createDataFrame(nodes, "doc_id long, size long, node long, area long")
    left = similar_texts_module._taken_apart(docs, grouped, 5, 80, 8).collect()
    areas = {}
    for row in left:
        areas.setdefault(row["area"], set()).add(row["doc_id"])
    assert sorted(map(sorted, areas.values())) == [[k, 100 + k] for k in range(0, 60, 3)]
    got = {row["doc_id"]: row["component"] for row in similar_texts(docs).collect()}
    assert got == {k: k % 100 for k, _ in rows}


def test_shards_are_even_gapless_and_keep_all_columns(spark):
    sent = communication_matrix([5, 0, 9, 3], 4, seed=1)
    assert sent.sum(axis=1).tolist() == [5, 0, 9, 3] and sorted(sent.sum(axis=0)) == [4, 4, 4, 5]
    docs = spark.createDataFrame(odd_rows([(k, str(k), "s", "") for k in range(500)]), TEXTS)
    got = shuffle_to_shards(docs, 8).collect()
    slots = {k: sorted(r["slot"] for r in got if r["shard"] == k) for k in range(8)}
    assert sum(map(len, slots.values())) == 505 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(s == list(range(len(s))) for s in slots.values())
    assert shuffle_to_shards(docs.limit(0), 8).count() == 0


def test_whole_documents_move_to_their_shards(spark, tmp_path):
    docs = spark.createDataFrame(odd_rows([(k, prose(9, k), "s", "") for k in range(300)]), TEXTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.training_shards(spark, str(tmp_path))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "crc32" in plan.split("Window")[0], "texts are read after the rows have moved"
    digest = docs.selectExpr("doc_id", "octet_length(coalesce(text, '')) + 1L", "crc32(cast(coalesce(text, '') as binary))")
    assert got.count() == docs.count() and digest.exceptAll(got.select("doc_id", "size", "text_crc32")).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(k, prose(60, k), "s", "") for k in range(20)]
    rows += [*rows, (None, rows[3][1], "s", ""), (None, prose(60, 50), "s", ""), (None, prose(60, 50), "s", ""), (70, None, "s", "")]
    docs = spark.createDataFrame(rows, TEXTS)
    got = corpus_pipeline.near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in got.collect()) == [-1, *range(20), 70]


def test_pipeline_keeps_a_column_named_like_its_own(spark):
    rows = [(k, prose(60, k), 7 * k, 1) for k in range(5)]
    docs = spark.createDataFrame([*rows, (9, rows[0][1], 99, 1)], "doc_id long, text string, row_number int, `a.b` int")
    got = corpus_pipeline.near_duplicates(spark, docs, "")
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == rows


def test_pipeline_rejects_bad_texts_without_an_id(spark, tmp_path):
    junk = lambda k: "".join(random.Random(k).choices("#$%&*@!~^|<>{}0123456789 ", k=400))
    rows = [(k, prose(80, k)) for k in range(60)] + [(100 + k, junk(k)) for k in range(60)]
    labels = [(k, int(k < 100)) for k, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([*rows, (None, junk(500)), (None, prose(80, 500))], "doc_id long, text string")
    kept = corpus_pipeline.quality(spark, docs, str(tmp_path)).collect()
    assert [row["text"] for row in kept if row["doc_id"] is None] == [prose(80, 500)]
    assert sorted(row["doc_id"] for row in kept if row["doc_id"] is not None) == list(range(60))
