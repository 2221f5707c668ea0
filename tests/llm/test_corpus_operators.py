"""The corpus operators against brute force, on small rows built here: copies, odd and missing values."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dunning.llm import binary_fuse, kneser_ney, mixing, suffix_buckets
from dunning.llm.exact_duplicates import exact_duplicates
from dunning.llm.near_duplicates import near_duplicates
from dunning.llm.packing import best_fit, packed_sequences
from dunning.llm.repeated_lines import SENTENCE_END, without_repeated_lines
from dunning.llm.repeated_passages import MOST_RUNS, compare_runs, open_runs, runs, without_repeated_passages
from dunning.llm.repetition import judge
from dunning.llm.shingles import shingle_set
from dunning.llm.tokens import WordEncoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, target string, shard int, kept string"


def _rows():
    """Invented texts: 60 of random words, copies and near copies of some, and odd ones."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "ce", "di", "Fo", "gu", "é") for b in ("lan", "mer", "nos", "tu.", "x")]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 150))).replace("x ", "x\n") for _ in range(60)]
    texts += [texts[3].upper(), texts[3].lower(), texts[7], texts[7] + " one more", " ".join(texts[9].split()[1:]), texts[11] * 40]
    texts += [None, "", " \n\t", "\n\n\n", "a", "0 1 <|endoftext|>", texts[12] + "\n" + texts[13]]
    return [(i, t, "fr" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}", 1, "x", 2, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").encode().lower(), []).append(i)
    got = _by_id(exact_duplicates(docs, F.col("doc_id") > 40))
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i]) == (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest())


def test_near_copies(docs, rows):
    sets = {i: set(shingle_set((t or "").encode(), 5).tolist()) for i, t, *_ in rows}
    root = {i: i for i in sets}
    for _ in sets:  # spread the least id over links until nothing changes
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = _by_id(near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("most_runs", [MOST_RUNS, 1])
def test_repeated_passages(docs, rows, most_runs):
    seen, got = set(), _by_id(without_repeated_passages(docs, most_runs))
    for i, text, *_ in rows:
        text = (text or "").encode()
        windows = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = bytearray(len(text))
        for k, window in enumerate(windows):
            if window in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(windows)
        assert bytes(got[i]["kept"]) == bytes(c for c, g in zip(text, gone) if not g)
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (sum(gone), len(bytes(gone).replace(b"\0", b" ").split()))


def test_runs_around_a_common_passage_are_dealt_to_several_groups():
    passage = bytes(range(65, 125))
    texts = pd.DataFrame({"doc_id": range(200), "text": [b"%050d" % (i * 7919) + passage for i in range(200)]})
    found = [runs(t) for t in texts["text"]]
    keys = pd.DataFrame([(np.concatenate([f[0] for f in found]).tobytes(), np.concatenate([f[1] for f in found]).tobytes(),
                          np.repeat(np.arange(200), [len(f[0]) for f in found]).tobytes())], columns=["anchors", "contents", "ids"])
    marks = compare_runs(20)(keys)
    crowded = dict(np.frombuffer(b"".join(marks["crowded"].dropna()), np.int64).reshape(-1, 2).tolist())
    wanted = marks.dropna(subset="doc_id").set_index("doc_id")["open"]
    texts["open"] = [[wanted.get(i, b"")] for i in texts["doc_id"]]
    groups = pd.concat(open_runs(crowded)(iter([texts]))).groupby(["anchor", "part"])["doc_id"].nunique()
    assert crowded and groups.max() < 60


def test_runs_that_share_a_short_phrase_only_are_not_compared():
    filler = [hashlib.sha512(b"%d" % i).hexdigest().encode() for i in range(200)]
    found = [runs(f[:60] + b" as a matter of fact" + f[60:]) for f in filler]
    keys = pd.DataFrame([(np.concatenate([f[0] for f in found]).tobytes(), np.concatenate([f[1] for f in found]).tobytes(),
                          np.repeat(np.arange(200), [len(f[0]) for f in found]).tobytes())], columns=["anchors", "contents", "ids"])
    assert compare_runs(MOST_RUNS)(keys).empty


def test_repeated_lines(docs, rows):
    whole = {i: [] if t is None else re.split(SENTENCE_END, t) for i, t, *_ in rows}
    bare = {i: [re.sub(r"\n$|(?<=[.!?]) $", "", s) for s in own] for i, own in whole.items()}
    first = {}
    for i, own in bare.items():
        for k in range(len(own) - 2):
            first.setdefault(tuple(own[k:k + 3]), (i, k))
    got = _by_id(without_repeated_lines(docs))
    for i, own in bare.items():
        gone = {k + j for k in range(len(own) - 2) for j in range(3)
                if first[tuple(own[k:k + 3])] < (i, k) and "".join(own[k:k + 3]).strip()}
        assert (got[i]["n_sentences"], got[i]["n_removed"]) == (len(own), len(gone))
        assert (got[i]["text"] or "") == "".join(s for k, s in enumerate(whole[i]) if k not in gone)


def test_repeated_passage_within_lines_goes(spark):
    passage = "The first stays. So does the next! And the last?"
    texts = spark.createDataFrame([(1, f"Before it. {passage} After it."), (2, f"Another start. {passage}\nAnother end.")], "doc_id long, text string")
    got = _by_id(without_repeated_lines(texts))
    assert (got[1]["n_removed"], got[2]["text"]) == (0, "Another start. Another end.")
    wide = spark.createDataFrame([(1, "一。二！三？四。"), (2, "五。二！三？四。六")], "doc_id long, text string")
    assert _by_id(without_repeated_lines(wide))[2]["text"] == "五。六"


def test_mix_comes_near_its_targets_and_texts_agree_with_the_plan(docs, rows):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = _by_id(mixing.plan_mix(sized, block=8).withColumn("taken", F.expr("whole * size + picked")))
    assert len(plan) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in plan.values())
    for source in {r["source"] for r in plan.values()}:
        own = [r for r in plan.values() if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 16
    words = Counter()
    for row in mixing.mixed_documents(docs, block=8).collect():
        words[row["doc_id"]] += len(row["text"].encode().split())
    assert words == Counter({i: r["taken"] for i, r in plan.items() if r["taken"]})


def test_blocks_go_to_the_highest_quotients(spark):
    draw = random.Random(3)
    cases = [[1.4, 1.4, 1.2], [0.0, 0.0], [0.3, 0.3, 0.3, 0.3], [5.0, 5.0, 1.0], [7.5]]
    cases += [[draw.choice((0.4, 3, 50)) * draw.random() for _ in range(draw.randint(1, 12))] for _ in range(12)]
    for votes in cases:
        wanted = math.floor(sum(votes) + 0.5)
        quotients = sorted((-v / (2 * k - 1), i) for i, v in enumerate(votes) if v for k in range(1, wanted + 2))[:wanted]
        sources = spark.createDataFrame([(f"{i:02}", v, 1000) for i, v in enumerate(votes)], "source string, votes double, most long")
        won = {int(r["source"]): r["won"] for r in mixing.apportion(sources.coalesce(1)).collect()}
        assert won == {i: sum(at == i for _, at in quotients) for i in range(len(votes))}, votes


def test_source_targets_follow_the_weights_up_to_three_times_a_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 90}
    weights, left, expected = dict(zip(sizes, (5, 2, 1, 5))), 1600.0, {}
    while True:  # fill sources one after the other until none is above its limit
        rest = {s: left * w / sum(w for s, w in weights.items() if s not in expected) for s, w in weights.items() if s not in expected}
        over = [s for s, t in rest.items() if t > 3 * sizes[s]]
        if not over:
            break
        expected.update({s: 3.0 * sizes[s] for s in over})
        left = 1600 - sum(expected.values())
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(expected | rest)


def test_packing_is_gapless_and_tokens_are_those_of_the_whole_text(docs, rows):
    from tokenizers import Tokenizer

    texts = [t for _, t, *_ in rows if t is not None] + ["Don't. x<|ENDOFTEXT|> É., !. 10.5"]
    whole = Tokenizer.from_file(vocabulary_path()).encode_batch(texts, add_special_tokens=False)
    own = WordEncoder(vocabulary_path()).encode(pa.array([*texts, None]))
    assert [*(e.ids for e in whole), []] == [ids.tolist() for ids in own]
    forgetful = WordEncoder(vocabulary_path(), most_bytes=500)  # words are forgotten and learnt again
    assert [e.ids for e in whole] == [forgetful.encode(pa.array([t]))[0].tolist() for t in texts]
    placed = packed_sequences(docs, room=64).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 64
    assert set(placed["doc_id"]) == {r[0] for r in rows}
    assert list(best_fit([5, 4, 3, 2, 1], room=8, most_open=1)) == [(0, 0), (1, 0), (1, 4), (2, 0), (2, 2)]
    assert list(best_fit([5, 4, 3, 2, 1], room=8, most_open=2)) == [(0, 0), (1, 0), (0, 5), (1, 4), (1, 6)]


def test_new_words_are_encoded_in_small_calls(monkeypatch):
    words, encode, sizes = [f"w{i:05d}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(5000)], WordEncoder._encode, []
    monkeypatch.setattr(WordEncoder, "_encode", lambda self, texts: sizes.extend(t.count(" 0 ") for t in texts) or encode(self, texts))
    ids = WordEncoder(vocabulary_path()).encode(pa.array([" ".join(words), words[-1]]))
    assert max(sizes) < 2000 and len(ids[1]) and ids[0].tolist()[-len(ids[1]):] == ids[1].tolist()


def test_repetition_of_one_text():
    line = "one two three four five six seven eight\n"
    n_words, chars, symbols, dup_lines, repeated, _, failed, kept = judge((line * 3 + "é #$").encode())
    assert (n_words, chars, symbols, dup_lines, repeated, failed, kept) == (26, 3 * 32 + 3, 2, 2, 24, True, False)
    assert judge(" ".join(map(str, range(50))).encode())[-1] and judge(None)[-2:] == (True, False)


def test_small_structures():
    keys = np.arange(1, 3000, dtype=np.uint64) * np.uint64(977)
    made = binary_fuse.build(keys)
    assert made.may_contain(keys).all() and made.may_contain(keys + np.uint64(1)).mean() < 0.01
    counts = np.random.default_rng(1).poisson(0.4, (6, 6, 6))
    assert np.allclose(kneser_ney.probabilities(counts).sum(axis=-1), 1)
    data = np.random.default_rng(2).integers(97, 99, 200).astype(np.uint8)
    bucket, text = suffix_buckets.suffix_buckets(data, 20), data.tobytes()
    runs = [text[i:i + 20] for i in range(181)]
    assert all((bucket[i] < bucket[j]) == (runs[i] < runs[j]) for i in range(181) for j in range(181))


def test_language_stage_without_labels_keeps_texts_with_letters(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, "élan"), (3, "12 34 ..."), (4, None)], "doc_id long, text string").selectExpr(
        "doc_id", "text", "cast(null as string) lang", "'s' source")
    kept = corpus_pipeline.language_stage(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_copy_stages_judge_rows_that_share_an_id_by_their_own_texts(spark):
    copied, other = (" ".join(f"{kind}{i}" for i in range(60)) for kind in "ab")
    near = copied + " more"
    texts = [(1, copied), (2, copied), (1, other), (3, near), (3, "alone here"), (4, "twice"), (4, "twice"), (None, "twice")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.exact_copies_stage(spark, docs, "")
    assert left.columns == docs.columns
    expected = {(2, copied), (1, other), (3, near), (3, "alone here"), (4, "twice"), (None, "twice")}
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in left.collect()))) == sorted(map(str, expected))
    left = corpus_pipeline.near_copies_stage(spark, left, "")
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == expected - {(3, near)}
