"""Text operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenantlens.llm.bpe_automaton import TOKENIZER_FILE as BYTE_FILE
from tenantlens.llm.bpe_automaton import automaton, encode_documents
from tenantlens.llm.components import connected_components
from tenantlens.llm.embedding_dups import near_duplicate_vectors
from tenantlens.llm.fingerprints import likeness, text_fingerprints, with_fingerprints
from tenantlens.llm.line_dedup import _hashed_lines, _lines, _wanted_lines, without_repeated_lines
from tenantlens.llm.packing import pack_documents, plan_sequences
from tenantlens.llm.pii import find_personal_data, mask_text, personal_data, without_personal_data
from tenantlens.llm.quality import fit as fit_quality
from tenantlens.llm.quality import quality_scores, text_features, train_ranking
from tenantlens.llm.shingle_join import near_duplicate_components, without_near_duplicates
from tenantlens.llm.token_coder import BLOCK_IDS, decode_ids, encode_ids
from tenantlens.llm.token_files import read_token_files, write_token_files
from tenantlens.llm.toxicity import fit, text_coordinates, toxicity_scores, train_ftrl, without_toxic
from tenantlens.llm.word_tokens import WordEncoder, tokenizer_path

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " \n\t ", "one", "Ünï çödé 日本語 😀 it's", "a" * 5000, "<|endoftext|> x", "don't  stop\n\n", "x y z " * 400]


@pytest.fixture(scope="module")
def words():
    pick = random.Random(4)
    return ["".join(pick.choice("abcdefghilmnoprstu") for _ in range(pick.randrange(2, 9))) for _ in range(3000)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids and texts, repeated rows, and a clashing extra column."""
    rows = [(k, text, "x") for k, text in enumerate(ODD_TEXTS)] + [(None, "text without an id", None), (3, "one", "x")]
    return spark.createDataFrame(rows, f"{DOCS}, words string")


def edited(text: str, changes: int, pick: random.Random, words: list[str]) -> str:
    own = text.split(" ")
    for _ in range(changes):
        own[pick.randrange(len(own))] = pick.choice(words)
    return " ".join(own)


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_long_chain_and_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 60)}


def test_shingle_join_equals_brute_force(spark, words):
    pick = random.Random(1)
    texts = [" ".join(pick.choice(words) for _ in range(pick.randrange(3, 120))) for _ in range(30)]
    texts += [edited(pick.choice(texts), pick.randrange(4), pick, words) for _ in range(60)] + [texts[0]] * 5 + ["", None, "Two words", "two\tWORDS"]
    rows = list(enumerate(texts))

    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[k: k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    sets = {k: shingles(text) for k, text in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = smallest_reachable(sets, links)
    assert len(links) > 40
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs).collect()}
    assert found == {k: (len(sets[k]), label[k]) for k in sets}
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == set(label.values())


def test_shingle_join_of_several_texts_under_one_id_equals_brute_force(spark, words):
    """Made-up edits of a few texts, dealt out so that most ids have two or three of them."""
    pick = random.Random(13)
    base = [" ".join(pick.choices(words, k=60)) for _ in range(25)]
    rows = [(pick.randrange(70), edited(pick.choice(base), pick.choice([0, 0, 1, 2, 3]), pick, words)) for _ in range(60)]
    rows += [(k % 70, " ".join(pick.choices(words, k=60))) for k in range(60)] + rows[:5]
    sets = [(k, {tuple(text.split()[j: j + 5]) for j in range(56)}) for k, text in rows]
    links = [(a, b) for (a, x), (b, y) in itertools.combinations(sets, 2) if a != b and 100 * len(x & y) >= 80 * len(x | y)]
    label = smallest_reachable({k for k, _ in rows}, links)
    found = near_duplicate_components(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows) and len(set(label.values())) > 10
    assert {(r.doc_id, r.component_id) for r in found} == set(label.items())


def test_line_dedup_removes_later_matches(spark):
    line = "the quick brown fox jumps over a lazy dog again"
    near = "the quick brown fox jumps over a lazy dog today again"
    rows = [(2, f"first own line of this text\n{near}\nshort one", "a"), (1, f"{line}\nshort one", "b"), (3, line.upper(), "c"), (4, None, "d"), (None, line, "e"), (5, "", "f")]
    found = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, f"{DOCS}, place string")).collect()}
    assert found == {1: f"{line}\nshort one", 2: "first own line of this text", 3: "", 4: None, None: line, 5: ""}


def test_lines_are_hashed_by_place_whatever_blanks_they_hold(spark):
    texts = ["one two\n\none\u2003two", "", "\n", "two\u00a0one\n"]
    found = _hashed_lines(_lines(spark.createDataFrame(list(enumerate(texts)), DOCS))).orderBy("doc_id", "place").collect()
    assert [(r.doc_id, r.place, len(r.words)) for r in found] == [
        (0, 0, 2), (0, 1, 0), (0, 2, 2), (1, 0, 0), (2, 0, 0), (2, 1, 0), (3, 0, 2), (3, 1, 0)]
    words = [word for r in found for word in r.words]
    assert words[:2] == words[2:4] == words[:3:-1]


def test_lines_are_deduplicated_without_python_workers(spark, words):
    rows = [(k, " ".join(words[k: k + 9])) for k in range(20)] * 2
    plan = without_repeated_lines(spark.createDataFrame(rows, DOCS).coalesce(1))._jdf.queryExecution().toString()
    assert "Join" in plan and not any(kind in plan for kind in ("InArrow", "InPandas", "EvalPython"))


def test_wanted_lines_are_found_among_many(spark, words):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("One\ttwo one\nnumber "), "id").alias("text"))
    wanted = docs.where("doc_id % 7 = 0").select(F.struct("doc_id", F.lit(1).alias("place")).alias("at"))
    found = _wanted_lines(docs, wanted.unionByName(spark.range(1).select(F.struct(F.col("id").alias("doc_id"), F.lit(0).alias("place")).alias("at")))).collect()
    assert sorted((r["at"].doc_id, r["at"].place, r.words) for r in found) == sorted([(0, 0, ["one", "two"])] + [(k, 1, ["number", str(k)]) for k in range(0, 3000, 7)])


def test_line_dedup_of_short_and_odd_lines_equals_brute_force(spark, words):
    pick = random.Random(11)
    gaps = [" ", "  ", "\t", "\u00a0", "\u3000", "\r"]
    lines = [[pick.choice(words[:12]) for _ in range(pick.randrange(7))] for _ in range(250)] + [words[:2] * 40, words[:2] * 45]
    rows = [(k, "\n".join(pick.choice(gaps).join(line) for line in lines[k: k + 3])) for k in range(0, len(lines), 3)]
    seen, expected = [], {}
    for k, text in rows:
        kept = []
        for line in text.split("\n"):
            own = set(line.split())
            if not own or all(5 * len(own & other) < 4 * len(own | other) for other in seen):
                kept.append(line)
            seen.append(own)
        expected[k] = "\n".join(kept)
    assert {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()} == expected


def test_toxicity_learns_words_and_keeps_columns(spark, words):
    pick = random.Random(2)
    rows = [(k, " ".join(pick.choices(words, k=40) + ["vilewort"] * (k % 3 == 0))) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + [(None, None), (600, "")], DOCS)
    model = fit(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, model).collect()}
    held_out = range(300, 600)
    assert np.mean([(scores[k] >= 0.5) == (k % 3 == 0) for k in held_out]) > 0.97
    assert scores[600] < 0.5 and scores[None] < 0.5
    assert without_toxic(docs, model).columns == ["doc_id", "text"]
    assert train_ftrl([], np.zeros(0))[2] < 0 and [len(c) for c in text_coordinates(pa.array([None, "a b"]))] == [0, 3]


def test_quality_ranks_repetition_lower(words):
    pick = random.Random(3)
    good = [" ".join(pick.choices(words, k=60)) + "." for _ in range(200)]
    poor = [" ".join([w] * 30 + [v] * 30) for w, v in (pick.sample(words, 2) for _ in range(200))]
    features, labels = text_features(pa.array(good + poor)), np.repeat([1, 0], 200)
    train = np.arange(400) % 2 == 0
    scores = train_ranking(features[train], labels[train]).scores(features[~train])
    assert np.mean((scores >= 0.7) == labels[~train]) > 0.97
    assert np.isfinite(train_ranking(features[:0], labels[:0]).scores(text_features(pa.array([None, ""])))).all()


def test_quality_border_counts_every_labelled_text(spark, words):
    pick = random.Random(4)
    docs = spark.createDataFrame([(k, " ".join(pick.choices(words, k=pick.randint(20, 60)))) for k in range(9000)], DOCS)
    labels = spark.createDataFrame([(k, int(k % 20 > 0)) for k in range(9000)], "doc_id long, quality int")
    scores = [r.score for r in quality_scores(docs, fit_quality(docs, labels)).collect()]
    assert abs(np.mean(np.array(scores) < 0.7) - 0.05) < 0.002


def test_vector_links_equal_brute_force(spark):
    make = np.random.default_rng(5)
    base = make.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:30] + make.normal(size=(30, 16)) * 0.1, base[:5], base[:5] * 2])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None, 1.0]), (904, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = smallest_reachable(range(len(vectors)), np.argwhere(near).tolist())
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    links = sum(found[k].n_links for k in label)
    assert 0.9 * (near.sum() - len(vectors)) <= links <= near.sum() - len(vectors)
    assert np.mean([found[k].component_id == label[k] for k in label]) > 0.95
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 905))


def test_vectors_in_repeated_rows_and_under_one_id(spark):
    near = [1.0, 0.1, 0.0]
    rows = [(1, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, near), (2, near), (2, [0.0, 0.0, 1.0]), (3, [-0.0, 0.0, 2.0]), (4, near), (None, near), (5, [0.0, 1.0, 0.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in found) == [
        (0, 0, None), (1, 2, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1), (2, 2, 1), (3, 1, 1), (4, 2, 1), (5, 0, 5)]


def test_automaton_equals_library(spark, words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE)
    library, own = Tokenizer.from_file(path), automaton(path)
    pick = random.Random(6)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(pick.choice("aAbe \n'st1.,é") for _ in range(60)) for _ in range(300)] + words[:300]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == text
    assert encode_documents(spark.createDataFrame([(1, None)], DOCS), path).first().n_tokens == 0


def test_word_encoder_equals_library():
    library, own = Tokenizer.from_file(tokenizer_path()), WordEncoder(tokenizer_path())
    pick = random.Random(7)
    texts = ODD_TEXTS + ["".join(pick.choice("aAbÉe \n'st1²!.,\x1c\x85") for _ in range(60)) for _ in range(300)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode_all(texts)] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_is_complete_and_gapless(spark, odd_docs):
    assert pack_documents(odd_docs.limit(0), tokenizer_path(), 64).count() == 0
    rows = pack_documents(odd_docs, tokenizer_path(), 64).collect()
    assert len({(r.doc_id, r.piece) for r in rows}) >= odd_docs.select("doc_id").distinct().count()
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for row in group:
            assert row.offset == end
            end += row.length
        assert end <= 64


def test_plan_holds_every_piece_near_the_bound():
    counts = np.bincount(np.random.default_rng(8).integers(1, 129, 20_000), minlength=129)
    plan = plan_sequences(counts)
    held = np.zeros(129, int)
    for times, content in plan:
        assert sum(length * n for length, n in content.items()) <= 128
        for length, n in content.items():
            held[length] += times * n
    assert (held == counts).all()
    assert sum(times for times, _ in plan) <= 1.01 * (counts @ np.arange(129)) / 128 + 1


@pytest.mark.parametrize("ids", [[], [5], [0] * 3000, list(range(2 * BLOCK_IDS + 1)), np.random.default_rng(9).integers(0, 65536, 5000),
                                 np.random.default_rng(9).integers(0, 2**32, 5000), [2**32 - 1] * 10 + [0]])
def test_coded_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert (decode_ids(encode_ids(ids)) == ids).all()


@pytest.mark.parametrize("place", [40, -40])
def test_damage_is_noticed(place):
    data = bytearray(encode_ids(np.arange(1000)))
    data[place] ^= 1  # deliberately corrupted
    with pytest.raises(ValueError):
        decode_ids(bytes(data))


def test_coded_ids_of_texts_are_smaller_than_deflated_ones(spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    ids = np.frombuffer(b"".join(WordEncoder(tokenizer_path()).encode_all(texts)), "<u4")
    data = encode_ids(ids)
    assert (decode_ids(data) == ids).all()
    assert len(data) < 0.9 * len(zlib.compress(ids.astype("<u2").tobytes(), 9))


def test_token_files_keep_order_and_ids(spark, odd_docs, scratch):
    write_token_files(odd_docs.where("doc_id is not null"), tokenizer_path(), f"{scratch}/tokens")
    rows = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    expected = {k: ids + b"\x01\0\0\0" for k, ids in enumerate(WordEncoder(tokenizer_path()).encode_all(ODD_TEXTS))}
    start = 0
    for row in rows:
        assert row.start == start and zlib.crc32(row.ids) == zlib.crc32(expected[row.doc_id])
        start += len(row.ids) // 4


def test_personal_data_in_known_and_other_forms(spark, odd_docs):
    text = "Mail ann.lee@mail.example.com or call +1 (555) 555-0100, card 4111 1111 1111 1111, host 10.0.0.7, not 300.1.1.1; (555) 555-0101"
    base, found = find_personal_data([text])[0]
    assert [text[a:b] for _, a, b in base] == ["ann.lee@mail.example.com", "10.0.0.7", "4111 1111 1111 1111", "+1 (555) 555-0100"]
    assert set(base) < set(found) and "(555) 555-0101" in [text[a:b] for _, a, b in found]
    assert mask_text(text, found).startswith("Mail <email> or call <phone>, card <card>, host <ip>, not 300.1.1.1; <phone>")
    assert personal_data(odd_docs).count() == odd_docs.count()
    assert without_personal_data(odd_docs).columns == odd_docs.columns


@pytest.mark.parametrize("text", [
    "ann@mail.example.com (555) 555-0101", "(555) 555-0101 ann@mail.example.com", "10.0.0.7 (555) 555-0101 (4111 1111 1111 1111)",
    "<ann@mail.example.com> 555-555-0101 bob@mail.example.com", "ann@mail.example.com/555-555-0101"])
def test_personal_data_beside_pattern_matches(text):
    base, found = find_personal_data([text])[0]
    assert [text[a:b].strip("()") for kind, a, b in found if kind == 3] in (["555) 555-0101"], ["555-555-0101"])
    assert set(base) < set(found) and all(a[2] <= b[1] for a, b in itertools.pairwise(sorted(found, key=lambda s: s[1])))


@pytest.mark.parametrize("address", ["ann (at) mail (dot) com", "bob.lee [at] example [dot] org", "ann (at) mail (dot) example (dot) com", "ann@mail (dot) com"])
def test_addresses_with_written_dots(address):
    text = f"Write to {address} before noon"
    assert mask_text(text, find_personal_data([text])[0][1]) == "Write to <email> before noon"


def test_fingerprints_follow_edits(spark, words):
    pick = random.Random(10)
    a, b = (" ".join(pick.choices(words, k=500)) for _ in range(2))
    rows = spark.createDataFrame([(1, a, a), (2, a, a[: len(a) * 2 // 3] + b[: len(b) // 3]), (3, a, b), (4, "", None)], "k int, x string, y string")
    near = {r.k: r.near for r in with_fingerprints(rows, {"x": "fx", "y": "fy"}).withColumn("near", likeness(F.col("fx"), F.col("fy"))).collect()}
    assert near[1] == 1 and near[2] > 0.5 and near[3] < 0.2 and near[4] == 1
    assert len(set(text_fingerprints(pa.array(["", None])))) == 1


def test_fingerprints_cover_texts_that_repeat_themselves(spark, words):
    pick = random.Random(12)
    lines = (" ".join(pick.choices(words, k=6)) + "\n" for _ in itertools.count())
    # A line with a chunk end at the block size of the whole text, so that every repetition ends a chunk.
    a = next(text for text in (line * 400 for line in lines) if len(next(text_fingerprints(pa.array([text]))).split(":")[1]) > 100)
    b = a[: len(a) // 2] + " ".join(pick.choices(words, k=3000))[: len(a) // 2]
    rows = with_fingerprints(spark.createDataFrame([(a, b)], "x string, y string"), {"x": "fx", "y": "fy"})
    assert 0.3 < rows.select(likeness(F.col("fx"), F.col("fy"))).first()[0] < 0.7


def test_line_dedup_of_a_large_group_of_near_copies_equals_brute_force(spark, words):
    """Made-up edits of one line, some of them similar to other edits only, and column names that the operator uses itself."""
    pick = random.Random(12)
    base = " ".join(words[:30])
    lines = [edited(base, pick.choice([0, 0, 1, 2, 3, 4, 5]), pick, words) for _ in range(300)] + [" ".join(pick.sample(words, 12)) for _ in range(60)]
    pick.shuffle(lines)
    sets, kept = [set(line.split()) for line in lines], []
    for k, own in enumerate(sets):
        kept.append(all(5 * len(own & other) < 4 * len(own | other) for other in sets[:k]))
    docs = spark.createDataFrame([(k, line, k, k) for k, line in enumerate(lines)], f"{DOCS}, gone_id long, places long")
    found = without_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == {k: line * kept[k] for k, line in enumerate(lines)}
