"""Corpus operators on small invented texts, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from runnel.llm import license_scan, mixing, packing, toxicity
from runnel.llm.components import components
from runnel.llm.edit_fingerprint import compare_edits, fingerprint, likeness, similar_texts
from runnel.llm.elias_fano import EliasFano
from runnel.llm.encoding import encoder, vocabulary_path
from runnel.llm.near_duplicates import VALUES, near_duplicates, small_nodes, without_near_duplicates
from runnel.llm.quality_classifier import scored_quality
from runnel.llm.quality_rules import judged
from runnel.llm.text_statistics import text_statistics
from runnel.llm.token_count import token_counter, token_counts
from runnel.llm.token_files import read_token_file, write_token_file
from runnel.session import scratch_path

BYTES, WORDS = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, score string"


def invented(seed: int, n: int) -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdeilnorstu", k=dice.randint(2, 9))) for _ in range(n)).capitalize() + "."


#: Null and empty texts, white space of all kinds, a special string, a long text, repeated rows.
ODD = [None, "", " ", "a  b", "\n\tx \n", "one two", "Ünï 日本 🙂 don't", "<|endoftext|> x", invented(1, 30_000), invented(2, 80), invented(2, 80)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", "en", "s", "x")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_statistics_count_repeats():
    text = "a b c\nx y\na b c\n\nx y\n $5 a b c"
    s = text_statistics(text)
    assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines) == (14, 15, 1, 2)
    words = text.split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert s.n_repeat_words == len(covered)
    assert text_statistics(None).n_words == 0 and text_statistics("a\xa0b").n_words == 1


def test_quality_rules_reject_what_is_unlike_the_rest(spark, docs, empty):
    rows = [(i, invented(i, 120), "en", "s", "") for i in range(300)]
    rows += [(1000, " ".join(f"{w}***" for w in invented(7, 120).split()), "en", "s", ""), (1001, invented(8, 20), "en", "s", "")]
    out = {r["doc_id"]: r for r in judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(out[i]["kept"] for i in range(300)) >= 297
    assert not out[1000]["kept"] and not out[1000]["base_failed"] and out[1001]["base_failed"]
    assert judged(docs).count() == docs.count() and judged(empty).count() == 0


def test_licences():
    for name, notice in license_scan.NOTICES:
        assert [m[0] for m in license_scan.licences(f"Before\n{notice} After.")] == [name]
    mit = license_scan.NOTICES[0][1].replace("conditions: The", "conditions:\n\nCopyright 2020 A. Person. The")
    assert [m[0] for m in license_scan.licences(mit.replace("\n", "\n  ").upper())] == ["MIT"]
    assert license_scan.licences(None) == license_scan.licences("The licence of poets.") == []


def test_licences_by_tag_name_and_holder():
    bsd = next(notice for name, notice in license_scan.NOTICES if name == "BSD-3-Clause")
    for text, names in (
        (bsd.replace("the copyright holder nor", "Example Inc. nor"), ["BSD-3-Clause"]),
        ("# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR MIT\nimport x", ["GPL-2.0-only", "MIT"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("Released under the GNU Affero General Public License v3.0.", ["AGPL-3.0"]),
    ):
        assert [m[0] for m in license_scan.licences(text)] == names


def test_near_duplicates_match_a_comparison_of_all_pairs(spark, docs, empty):
    dice, rows = random.Random(3), []
    for i in range(300):
        words = (rows[dice.randrange(len(rows))] if rows and dice.random() < 0.6 else invented(i, 60)).split()
        for _ in range(dice.randint(0, 3)):
            words[dice.randrange(len(words))] = "changed"
        rows.append(" ".join(words))
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in (t.lower().split() for t in rows)]
    group = list(range(300))
    for i in range(300):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    table = spark.createDataFrame([(i, t, "en", "s", "") for i, t in enumerate(rows)], SCHEMA)
    for limits in ({}, {"node_limit": 8, "group_limit": 10, "trees": 20}):
        out = {r["doc_id"]: r for r in near_duplicates(table, **limits).collect()}
        assert [out[i]["component_id"] for i in range(300)] == group
        assert all(out[i]["n_shingles"] == len(sets[i]) for i in range(300))
    odd = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert [odd[i]["component_id"] for i in range(11)] == [*range(10), 9]
    assert [odd[i]["n_shingles"] for i in (0, 1, 2, 5)] == [0, 0, 0, 1] and odd[None]["kept"]
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 11 and near_duplicates(empty).count() == 0


def test_large_groups_keep_links_between_copies_of_copies(spark):
    base, dice, rows = invented(11, 200).split(), random.Random(12), []
    for _ in range(60):  # each first copy is linked to the text, each second one only to the first
        first = list(base)
        for k in (at := dice.sample(range(2, 198, 4), 10))[:5]:
            first[k] = f"first{dice.random()}"
        second = list(first)
        for k in at[5:]:
            second[k] = f"second{dice.random()}"
        rows += [" ".join(first), " ".join(second)]
    table = spark.createDataFrame([(i, t, "en", "s", "") for i, t in enumerate([" ".join(base), *rows])], SCHEMA)
    out = near_duplicates(table, node_limit=8, group_limit=20).collect()
    assert len(out) == 121 and {r["component_id"] for r in out} == {0}


def test_nodes_that_stay_large_are_still_compared(spark):
    sets = spark.createDataFrame([(i, bytes(4 * VALUES)) for i in range(40)], "id bigint, values binary")  # all alike
    nodes = {}
    for r in small_nodes(sets, trees=1, limit=8, similarity=0.85, levels=0).collect():
        nodes.setdefault(r["node"], set()).add(r["id"])
    assert len(nodes) > 10 and max(map(len, nodes.values())) < 25
    assert all(any({i, j} <= ids for ids in nodes.values()) for i in range(40) for j in range(i))


def test_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 50), (7, 7), (70, 61), (61, 60)], "a bigint, b bigint")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 50 for k in (50, 60, 61, 70)}


def test_edited_texts_stay_alike(docs, empty):
    rows = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    want = []
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, third = text or "", len(text or "") // 3
        edited = text[: len(text) - third] + (after or "")[:third]
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    out = compare_edits(docs).collect()
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["n_chars"], r["edited_sha256"])) for r in out)
    assert compare_edits(empty).count() == 0
    text = invented(4, 500)
    assert likeness(fingerprint(text), fingerprint(text[:100] + "x" + text[100:])) > 0.8
    assert likeness(fingerprint(text), fingerprint(invented(5, 500))) < 0.4
    groups = {r["doc_id"]: r["group_id"] for r in similar_texts(docs).collect()}
    assert groups[9] == groups[10] == 9 and groups[8] == 8


def test_token_counts_and_ids_are_the_librarys(docs, empty):
    for path in (BYTES, WORDS):
        encode, dice = encoder(path), random.Random(1)
        parts = ["a", "The", " ", "  ", "\n", "é", "é", "'s", "12", "²", "İ", "日本", ".", "!!", "<|endoftext|>", "\x1c", "\x85", "\xa0", "Σ", "\r\n"]
        for text in ["".join(dice.choices(parts, k=dice.randint(0, 12))) for _ in range(1500)] + [t or "" for t in ODD]:
            assert encode.encode(text) == encode.stretch(text)
    for r in token_counts(docs, BYTES).join(docs, "doc_id").collect():
        ids = encoder(BYTES).tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (len(ids), len((r["text"] or "").encode()), len(ids) > 512)
    assert token_counts(docs, BYTES).count() == docs.count() and token_counts(empty, BYTES).count() == 0


def test_lines_of_one_word_each():
    lines = "\n".join(invented(6, 5000).split())
    for text in (f"A list:\n {lines}", f"A list: {lines}\n\n42 {lines}é!\n"):
        for path in (BYTES, WORDS):
            ids = encoder(path).tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder(path).encode(text), encoder(path).dtype).tolist() == ids
        assert token_counter(BYTES).total(text) == len(encoder(BYTES).tokenizer.encode(text, add_special_tokens=False).ids)


def test_elias_fano_round_trip():
    for values in ([], [0], [0, 0, 5], [7] * 9, np.cumsum(np.random.default_rng(1).integers(0, 900, 5000)).tolist()):
        coded = EliasFano.encode(np.array(values))
        assert coded.decode().tolist() == values
        assert [coded.select(k) for k in range(0, len(values), 97)] == values[::97]
    assert len(coded.low) + len(coded.high) < 5000 * 12 / 8
    with pytest.raises(ValueError, match="ascend"):
        EliasFano.encode(np.array([3, 2]))


def test_token_file_round_trip(spark, docs, empty):
    path = scratch_path(spark, "tokens")
    write_token_file(docs, path, BYTES, block_ids=50)
    start, library = 0, encoder(BYTES).tokenizer
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    got = sorted(read_token_file(spark, path).collect(), key=lambda r: r["start"])
    for (doc_id, text), r in zip(rows, got, strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    path = scratch_path(spark, "tokens")
    write_token_file(empty, path, BYTES)
    assert read_token_file(spark, path).count() == 0


def test_exchange_empties_sequences():
    assert packing.exchange([6, 3, 4], [[0, 1], [2]], 10) == [[0, 2], [1]]  # 4 for 3
    assert packing.exchange([6, 4, 3, 3], [[0, 1], [2, 3]], 12) == [[0, 2, 3], [1]]  # 3 and 3 for 4
    assert packing.exchange([4, 4, 2], [[0, 1], [2]], 10) == [[0, 1, 2]]
    dice = random.Random(2)
    lengths = [dice.randint(1, 60) for _ in range(400)]
    packed = packing.exchange(lengths, [[i] for i in range(400)], 100)
    assert sorted(i for p in packed for i in p) == [*range(400)]
    assert all(sum(lengths[i] for i in p) <= 100 for p in packed) and len(packed) <= 1.05 * sum(lengths) / 100 + 1


def test_packing_keeps_every_token(docs, empty):
    rows = packing.pack(docs, WORDS, length=64, at_once=100).collect()
    places: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for p in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(p)])
        assert [o for o, _ in sorted(p)] == ends[:-1].tolist() and ends[-1] <= 64
    total = sum(len(encoder(WORDS).encode(r["text"] or "")) // 2 + 1 for r in docs.collect())
    assert sum(r["length"] for r in rows) == total and len(places) <= -(-total // 64) + 8
    assert packing.pack(empty, WORDS).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, invented(i, 5 + i % 40), "en", "abcd"[min(3, i % 7)] if i % 11 else None, "") for i in range(3000)]
    out = mixing.mix(spark.createDataFrame(rows, SCHEMA)).toPandas()
    by = out.groupby(out["source"].fillna("~")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    weights, left = dict(zip(sorted(by.index), [5, 2, 1, 5, 2], strict=True)), 1.5 * by["size"].sum()
    want: dict[str, float] = {}
    while over := [s for s in by.index if s not in want and weights[s] * left / sum(w for k, w in weights.items() if k not in want) > 2 * by["size"][s]]:
        want |= {s: 2.0 * by["size"][s] for s in over}
        left = 1.5 * by["size"].sum() - sum(want.values())
    rest = sum(w for k, w in weights.items() if k not in want)
    want |= {s: weights[s] * left / rest for s in by.index if s not in want}
    assert all(by["target"][s] == pytest.approx(want[s]) and abs(by["taken"][s] - want[s]) <= 25 for s in by.index)
    assert (out["taken"] <= 2 * out["size"]).all() and all(0 <= p <= 1 for ps in out["positions"] for p in ps)
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mix_comes_in_the_order_of_the_run(spark, docs):
    places = [r["positions"] for r in mixing.mix(docs).collect()]
    first = [p[0] if p else 2.0 for p in places]
    assert first == sorted(first) and len(set(first)) > 2


def test_mix_places_each_row_without_an_id(spark):
    rows = [(None, invented(i, 5 + i % 40), "en", "abc"[i % 3], "") for i in range(300)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = [r["text"] for r in mixing.mixed_documents(table).collect()]
    taken = mixing.mix(table).selectExpr("sum(size(positions))").first()[0]
    assert len(mixed) == taken > 200 and set(mixed) <= {r[1] for r in rows}


def test_short_and_foreign_toxic_texts(spark):
    rows, labels = [], []
    for i in range(600):
        words = invented(i, 4 if i % 2 else 80).split()
        if i % 3 == 0:
            words[1::5] = ["дурзак" if i % 4 else "zwaxxik"] * len(words[1::5])  # invented insults
        elif i % 3 == 1:
            words[1::5] = ["добрый"] * len(words[1::5])
        rows.append((i, " ".join(words), "en", "s", ""))
        labels.append((i, 1, int(i % 3 == 0)))
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, SCHEMA), known)
    assert min(map(model.score, ("You zwaxxik", "дурзак", rows[0][1]))) > 0.5 > max(map(model.score, ("добрый", rows[1][1], "", None)))


def test_few_decorated_toxic_words_in_long_texts(spark):
    rows, labels = [], []
    for i in range(600):
        words = invented(i, 400).split()
        if i % 3 == 0:  # invented insults, some of them shouted
            words[20], words[200], words[390] = ("ZWAXXIK!!", "zwaxxik,", "vujjok***") if i % 2 else ("vujjok", "(Zwaxxik)", "vujjok###")
        rows.append((i, " ".join(words), "en", "s", ""))
        labels.append((i, 1, int(i % 3 == 0)))
    table, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    held = toxicity.scored_toxicity(table, known).where("held_out").toPandas()
    assert (held["predicted"] == (held["doc_id"] % 3 == 0)).mean() > 0.97
    model = toxicity.fit_toxicity(table, known)
    once, often = model.inputs("vujjok " * 3), model.inputs("vujjok " * 200_000)  # more than one block
    assert np.allclose(once[2:], often[2:]) and np.isclose(once[0], often[0]) and once[2] > 5


def test_learned_scores_on_held_out_documents(spark, docs, empty):
    rows, labels = [], []
    for i in range(600):
        words = invented(i, 80).split()
        good, toxic = i % 4 > 0, i % 3 == 0
        for k in range(0, 80, 10) if toxic else ():
            words[k] = "zwaxxik"  # an invented insult
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), "en", "s", ""))
        labels.append((i, int(good), int(toxic)))
    table, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    for scored, place in ((scored_quality, 1), (toxicity.scored_toxicity, 2)):
        out = scored(table, known).toPandas()
        held = out[out["held_out"]]
        assert 80 < len(held) < 160 and (held["predicted"] == [labels[i][place] for i in held["doc_id"]]).mean() > 0.97
        assert out["score"].between(0, 1).all()
        assert scored(docs, known).count() == docs.count() and scored(empty, known).count() == 0
        assert scored(docs, known.limit(0)).count() == docs.count()


def test_grams_do_not_depend_on_blocks():
    text = "  One,  two\n\nthree " * 50
    assert np.concatenate([*toxicity.grams(text, 7)]).tolist() == np.concatenate([*toxicity.grams(text)]).tolist()
