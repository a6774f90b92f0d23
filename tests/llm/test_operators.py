"""Each operator against a brute-force version, a round trip or held-out rows.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
import unicodedata

import numpy as np
import pytest
import tiktoken
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from carelake.llm import (bpe, char_lm, chat, jobs, language, mixing, search, sharding, simhash, text, token_files,
                          toxicity, vectors)

TEXTS = [None, "", " ", "\n\n", "Don't stop, it's  fine!\n", "l'été ' s's 'll 3½ x", "same text here",
         "same text here", "z" * 5000, "word " * 3000, "日本語 テキスト 🙂🙂", "a b\x1cc"]
DOCS = "doc_id long, text string, n int, id string, page int"       # with clashing extra columns


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return jobs.vocabulary()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t'sdtmrevl1a!é　\x1c５", max_size=12))
def test_words_are_the_matches_of_the_split_pattern(text):
    import regex
    white = r"[\x09-\x0d\x20\x85\xa0  -     　]"
    pattern = bpe.PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"(?:(?!{white})[^\p{{L}}\p{{N}}])").replace(
        r"\S", rf"(?!{white})[\s\S]").replace(r"|\s+(", f"|{white}+(").replace(r"|\s+", f"|{white}+")
    assert [x.as_py().decode() for x in bpe.words(text)] == regex.findall(pattern, text)


def test_encoding_equals_tiktoken_and_decodes_back(spark, docs, ranks):
    whole = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(spark, bpe.encode(spark, docs, ranks), ranks).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.tokens == whole.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.encode(spark, docs.limit(0), ranks).count() == 0


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 12).tolist()) for i in range(400)] + [(900, None), (901, [1, None])]
    rows += [(500 + i, rows[7][1]) for i in range(15)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = search.top_k(spark, table, table.where("vec_id % 50 = 0")).collect()
    usable = {i: np.array(v) for i, v in rows if v and None not in v}
    for query in (i for i in usable if i % 50 == 0):
        scores = sorted((-int(v @ usable[query]), i) for i, v in usable.items() if i != query)[:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert mine == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_shards_are_balanced_gapless_and_stable(spark):
    rows = spark.range(2003).selectExpr("id as doc_id", "id % 3 as shard_key")
    before = {r.doc_id: r for r in sharding.assign(spark, rows, 7).collect()}
    by_shard: dict[int, list[int]] = {}
    for row in before.values():
        by_shard.setdefault(row.shard, []).append(row.slot)
    assert sorted(map(len, by_shard.values())) == [286] * 6 + [287]
    assert all(sorted(x) == list(range(len(x))) for x in by_shard.values())
    after = sharding.assign(spark, rows, 8).collect()
    moved = sum(before[r.doc_id].shard != r.shard for r in after)
    assert moved < 2003 * 0.5                              # a plain modulus moves about 7 of 8
    assert sharding.assign(spark, rows.limit(0), 7).count() == 0


def test_names_of_other_columns_do_not_change_the_shards(spark):
    rows = spark.range(500).selectExpr("id doc_id", "id % 7 a", "id % 5 b", "id % 3 c", "'x' d")
    want = sorted(map(tuple, sharding.assign(spark, rows, 4).collect()))
    for names in (("start", "before", "cell", "end"), ("arc", "n", "_hash", "a.b"),
                  ("_number", "spans", "_span", "_row")):
        got = sharding.assign(spark, rows.toDF("doc_id", *names), 4)
        assert got.columns == ["doc_id", *names, "shard", "slot"]
        assert sorted(map(tuple, got.collect())) == want
    replaced = sharding.assign(spark, rows.withColumnRenamed("a", "shard"), 4)
    assert replaced.columns == ["doc_id", "b", "c", "d", "shard", "slot"]


def test_settling_fills_the_next_shards_clockwise():
    assert sharding.settle([5, 0, 1], [0, 1, 2], [2, 2, 2]) == [
        (0, 0, 0, 0), (2, 0, 2, 0), (0, 2, 1, 0), (0, 4, 2, 1)]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 32))
    found = np.concatenate([centres + 0.12 * rng.standard_normal((60, 32)) for _ in range(8)])
    rows = [(i, x.tolist()) for i, x in enumerate(found)]
    rows += [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, []),
             (1004, (found[0] * 1e200).tolist())]
    result = {r.vec_id: r for r in vectors.near_duplicates(
        spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = found / np.linalg.norm(found, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    links = close.sum(1)
    links += close[0] | (np.arange(len(found)) == 0)       # the scaled copy of the first
    assert sum(result[i].n_links for i in range(len(found))) >= 0.99 * links.sum()
    assert all(result[i].n_links <= n for i, n in enumerate(links))
    assert result[1004].component_id == result[0].component_id
    assert all(result[i].n_links == 0 and result[i].kept for i in (1000, 1001, 1002, 1003))


def test_simhash_groups_equal_brute_force(spark, docs):
    words = "ab cd ef gh ij kl mn op qr st".split()
    rng = random.Random(3)
    base = [" ".join(rng.choice(words) for _ in range(300)) for _ in range(6)]
    texts = TEXTS + [t.replace("ab cd", "ab  XY", n) for t in base for n in range(5)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result = {r.doc_id: r for r in simhash.group(spark, table).collect()}

    def slow(text):
        found = (text or "").encode().lower().split()
        grams = [b" ".join(found[i:i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))

    prints = [slow(t) for t in texts]
    assert [result[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [result[i].component_id for i in range(len(texts))] == group


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**12])
def test_close_fingerprints_share_a_key(count):
    masks = simhash.block_keys(count, 3)
    rng = random.Random(4)
    for _ in range(200):
        flips = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not flips & mask for mask in masks)


def test_training_files_hold_every_token_once(spark, docs, ranks, tmp_path):
    rows = token_files.materialise(spark, docs, ranks, folder=f"file://{tmp_path}", files=3, length=64).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    encoder, seen = bpe.WordEncoder(ranks), []
    for row in rows:
        data = np.fromfile(row.path.removeprefix("file://"), "<u2", 64, offset=row.offset)
        seen += data[:row.n_tokens].tolist()
        assert (data[row.n_tokens:] == 50256).all()
    expected = [i for t in TEXTS for i in [*encoder.encoding.encode_ordinary(t or ""), 50256]]
    assert sorted(seen) == sorted(expected)
    assert {i for r in rows for i in r.ids} == set(range(len(TEXTS)))


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 65537])
def test_permutation_reaches_every_place_once(size):
    places = token_files.permute(np.arange(size), size, key=9)
    assert sorted(places.tolist()) == list(range(size))


def test_snapshots_of_longer_conversations_go(spark):
    turns = ["hello", None, "bye", "again"]
    logs = {1: turns[:1], 2: turns[:3], 3: turns, 4: turns, 5: ["hello", "other"], 6: ["bye"]}
    rows = [(c, i, "user", t) for c, found in logs.items() for i, t in enumerate(found)]
    rows += [(7, i, "user", "long") for i in range(0, 2500)] + [(8, i, "user", "long") for i in range(1800)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.render(chat.maximal(spark, table)).collect()
    assert {r.conv_id for r in found} == {3, 5, 6, 7}
    assert sorted((r.part, r.turns) for r in found if r.conv_id == 7) == [(0, 1000), (1, 1000), (2, 500)]
    assert next(r.text for r in found if r.conv_id == 6) == "<|user|>\nbye<|end|>"


def test_mixing_repeats_rare_domains_and_keeps_all(spark):
    plain, noisy = "the cat sat on a mat with some milk and left {}", "WOW!! {} $$$ BUY!! NOW!! 99%"
    rows = [(i, (noisy if i % 4 else plain).format(i)) for i in range(400)] + [(400, None), (401, "")]
    table = mixing.shaped(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400, 3)], "doc_id long, quality int")
    fitted = mixing.fit(spark, table, labels, {"0": 0.5, "1": 0.5}, least_rate=1.0)
    found = mixing.rates(table, fitted).collect()
    tokens = [sum(r._tokens * r.rate for r in found if r.doc_id < 400 and bool(r.doc_id % 4) == kind)
              for kind in (False, True)]
    assert abs(tokens[0] / sum(tokens) - 0.5) < 0.03 and all(r.copies >= 1 for r in found)
    assert mixing.mixed(table, fitted).columns == ["doc_id", "text"]


def test_disguised_words_are_restored_and_scored(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["an", "the", "or", "in", "re", "st"]) for _ in range(2))
    rows, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        text = [word() for _ in range(30)]
        if bad:
            text[5] = text[20] = "blockhead"
        rows.append((i, " ".join(text)))
        labels.append((i, int(bad)))
    odd = ["you bl0ckh3ad now", "you b l o c k h e a d now", "you bloooockhead now", "the or in", None, "",
           "you b l 0 ( k h 3 a d now", "you 8 1 0 ( k h 3 @ d now"]
    rows += [(1000 + i, t) for i, t in enumerate(odd)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(spark, table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r.predicted for r in toxicity.score(spark, table, model).collect()}
    assert [found[i] for i in range(600)] == [y for _, y in labels]
    assert [found[1000 + i] for i in range(8)] == [1, 1, 1, 0, 0, 0, 1, 1]


def test_languages_of_held_out_documents(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    known = language.fit(spark, table.where(~jobs.held_out()))
    found = language.identify(spark, table.where(jobs.held_out()), known).join(
        table.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert not any(r.rejected for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !!"), (4, "日本語のテキストです" * 20)],
                                "doc_id long, text string")
    rows = {r.doc_id: r for r in language.identify(spark, odd, known).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and all(r.rejected for r in rows.values())


def test_text_in_no_learned_language_is_rejected(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    known = language.fit(spark, table.where(~jobs.held_out()))
    clean = language.identify(spark, table.where(jobs.held_out()), known)
    assert clean.where("rejected").count() == 0
    # Made up for the test: letters at random, and languages that no document is labelled with.
    letters = random.Random(1).choices("abcdefghijklmnopqrstuvwxyz    ", k=400)
    foreign = ["Kissa istuu ikkunalla ja katselee, kuinka lumi sataa hiljaa pihan puiden päälle.",
               "Kot siedzi na oknie i patrzy, jak śnieg cicho pada na drzewa przed naszym domem.",
               "Kedi pencerede oturuyor ve bahçedeki ağaçların üzerine sessizce yağan karı izliyor.",
               "".join(letters), "".join(letters[:60])]
    rows = spark.createDataFrame(list(enumerate(foreign)), "doc_id long, text string")
    assert all(r.rejected for r in language.identify(spark, rows, known).collect())


def test_letter_models_keep_every_gram_apart(spark):
    # Made up for the test: a large vocabulary of ideographs beside a little English.
    rng = np.random.default_rng(1)
    rows = [("zh", "".join(map(chr, rng.integers(0x4E00, 0xA000, 100_000)))) for _ in range(12)]
    rows += [("en", "the cat sat on the mat and the dog sat on the cat")] * 3
    models = char_lm.fit(char_lm.count_grams(spark.createDataFrame(rows, "lang string, text string"),
                                             label="lang"))
    grams = char_lm.document_grams("the cat sat on the mat")
    # No Latin letter occurs among the ideographs, so each costs at least as much as a guess.
    letters = grams[grams % char_lm.ALPHABET > 0]
    assert models.costs("zh", letters).min() > 0.9 * np.log(char_lm.ALPHABET)
    assert models.costs("en", letters).mean() < 2


def test_models_in_a_stored_table_score_like_broadcast_ones(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(300).cache()
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))

    def results():
        return (sorted(language.identify(spark, table, language.fit(spark, table)).collect()),
                sorted(toxicity.score(spark, table, toxicity.fit(spark, table, labels)).collect()))

    sent = results()
    monkeypatch.setattr(char_lm, "BROADCAST_GRAMS", 0)
    for one, other in zip(sent, results()):
        assert [r[0] for r in one] == [r[0] for r in other]
        for a, b in zip(one, other):
            assert list(a) == pytest.approx(list(b)) if not isinstance(a[1], str) else (
                a[1] == b[1] and a[4] == b[4] and a[3] == pytest.approx(b[3]))


def test_stages_tell_rows_with_repeated_or_no_ids_apart(spark, tmp_path):
    # Made up for the test: copies under one id and under none, and ids shared by unlike texts.
    same, other = "the cat sat on the mat and slept all day " * 5, "rain fell over the harbour until noon " * 5
    toxic, foreign = "you blockhead go away you blockhead ", "日本語のテキストです" * 20
    rows = [(1, same), (1, same), (None, same), (None, same), (2, other), (2, foreign), (None, foreign),
            (3, toxic), (3, "boats left the quay before the storm " * 5), (None, toxic)]
    # The inputs' own row_key is the same everywhere and must not count.
    columns = "doc_id long, text string, lang string, row_key int"
    clean = [(100 + i, f"the sea was calm and the boats came home {i} times") for i in range(60)]
    bad = [(200 + i, f"you blockhead what a blockhead you are {i} times") for i in range(60)]
    spark.createDataFrame([(i, int(i >= 200)) for i, _ in clean + bad], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    lang = lambda text: None if text == foreign else "en"
    docs = spark.createDataFrame([(i, t, lang(t), 7) for i, t in rows + clean + bad], columns)

    def left(found):
        return sorted(((r.doc_id, r.text) for r in found.collect() if (r.doc_id or 0) < 100), key=str)

    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert left(kept) == sorted((x for x in rows if x[1] != toxic), key=str)
    kept = corpus_pipeline.drop_unknown_languages(spark, kept, str(tmp_path))
    assert left(kept) == sorted((x for x in rows if x[1] not in (toxic, foreign)), key=str)
    kept = corpus_pipeline.drop_near_duplicates(spark, kept, str(tmp_path))
    assert left(kept) == [(1, same), (2, other), rows[8]]
    assert {r.row_key for r in kept.collect()} == {7}


def test_snapshots_of_a_conversation_without_id_go(spark):
    # Made up for the test.
    talk = [("user", "hello"), ("assistant", "hi"), ("user", "bye")]
    rows = [(None, i, *x) for i, x in enumerate(talk)] + [(7, i, *x) for i, x in enumerate(talk[:2])]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert [r.conv_id for r in chat.maximal(spark, turns).collect()] == [None] * 3


def test_every_letter_has_its_own_number_and_splits_like_tiktoken(ranks):
    classes = text.char_classes()
    letters = np.flatnonzero(classes == text.LETTER)
    units = {tuple(text.letter_units(letters[i: i + 1]).tolist()) for i in range(len(letters))}
    assert len(units) == len(letters) and max(map(max, units)) < char_lm.ALPHABET
    whole = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.WordEncoder(ranks)
    # Letters and numbers that older character tables lack, and some of all others.
    newer = [p for p in np.flatnonzero(classes < 2).tolist() if unicodedata.category(chr(p)) == "Cn"][::7]
    for point in newer + random.Random(4).sample([*range(0xD800), *range(0xE000, 0x110000)], 2000):
        passage = f"x{chr(point)}'s {chr(point)} 1"
        assert [i for w in bpe.words(passage).to_pylist() for i in encoder.encode(w)] == whole.encode_ordinary(passage)


def test_a_million_characters_without_a_blank_are_restored_in_linear_time():
    def seconds(n):
        restorer = toxicity.Restorer(char_lm.CharModels({"": {}}))
        start = time.process_time()
        restorer.restore("a1b" * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 12 * max(seconds(10_000), 0.05)


def test_toxic_documents_are_found_in_every_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = jobs.toxicity_scores(spark, folder).where("held_out").join(
        spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").join(
        spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang"), "doc_id").toPandas()
    toxic, clean = found[found.toxic == 1], found[found.toxic == 0]
    assert toxic.predicted.mean() >= 0.85
    assert clean.predicted.mean() <= 0.01
